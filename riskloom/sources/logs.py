"""Append-only tables with idempotent batch writes whose cost does not grow with table history."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import ConflictingBatchError
from riskloom.functions.expressions import add_columns, alias_expressions, quoted
from riskloom.operators.skew import LookupTable
from riskloom.runtime import run_concurrently, materialize
from riskloom.sources.folders import Commit, StoredTable, get_read_schema
from riskloom.storage import HadoopPath

# Number of small segments at one level that triggers compaction into one segment at the next
# level. Each row is therefore rewritten only a few times, and never once its segment is large.
PARTS_PER_MERGE = 16
_LARGE_PART_ROWS = 1_000_000

_LEDGER = "_key BIGINT, _rows BIGINT, _checksum DECIMAL(30)"
_NULL_KEY = f"{-(2**63) + 1}L"

Totals = Mapping[str, Any]


@dataclass(frozen=True)
class _LogSegment:
    """Metadata for a data subdirectory (absent if it has no records) and its key ledger."""

    name: str
    records: int
    keys: int
    lowest: int
    highest: int
    level: int = 0


class IdempotentLog:
    """An append-only table that deduplicates writes on an integer idempotency ``key``.

    The key identifies a unit that arrives complete, such as a batch or a request. A ledger stores
    the row count and checksum per key, so replays are detected and skipped. Different rows under
    an existing key, such as the rest of a split batch, are quarantined in :meth:`conflicts`. A
    ``strict`` log also raises when it first quarantines them; a retry then proceeds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        schema: str | None = None,
        strict: bool = True,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._strict = strict
        self._key_name = key
        self._key = f"nvl(bigint({key}), {_NULL_KEY})"
        self._table = StoredTable(spark, folder, schema)

    def append(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        tally: Callable[[Totals, DataFrame], Totals] = lambda totals, _: totals,
        identity: Sequence[str] | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to the rows with new keys, then append and return the result.

        ``tally`` updates the :meth:`totals` from the appended records in the same commit.
        The checksum covers the ``identity`` columns, or all columns by default.
        """
        commit = self._compacted(self._last())
        row_hash = (
            f"xxhash64({', '.join(map(quoted, identity or sorted(rows.columns)))})"
        )
        keyed_df = add_columns(rows, {"_key": self._key})
        agg_exprs = {
            "_rows": "count(*)",
            "_checksum": f"sum(CAST({row_hash} AS DECIMAL(20)))",
        }
        ledger_df = materialize(
            keyed_df.groupBy("_key").agg(*alias_expressions(agg_exprs))
        )
        (key_count, min_key, max_key), segment_filters = _build_segment_filters(
            ledger_df, _get_segments(commit)
        )
        if segment_filters:
            keyed_df, ledger_df = self._unseen(keyed_df, ledger_df, segment_filters)
            (key_count, min_key, max_key), _ = _build_segment_filters(ledger_df, [])
        if not key_count:
            if commit.schema is None:
                commit.follow(
                    self._spark, self._folder, schema=get_read_schema(transform(rows))
                )
            return self._table.read([])

        records = transform(keyed_df.drop("_key"))
        name = commit.new_name()
        segment = _LogSegment(
            name, self._write(name, records, ledger_df), key_count, min_key, max_key
        )
        schema = get_read_schema(records)
        totals = commit.notes.get("totals", {})
        appended_df = StoredTable(self._spark, self._folder, schema).read(
            self._paths([segment])
        )
        self._commit(
            commit,
            [*_get_segments(commit), segment],
            tally(totals, appended_df),
            schema,
        )
        return appended_df

    def read(self) -> DataFrame:
        return self._table.read()

    def records_of(self, rows: DataFrame) -> DataFrame:
        """Return the stored records whose key appears in ``rows``."""
        keys = materialize(
            rows.selectExpr(f"{self._key} AS _key", "true AS _wanted").distinct()
        )
        _, segment_filters = _build_segment_filters(keys, _get_segments(self._last()))
        candidates_df = add_columns(
            self._table.read(self._paths(segment_filters)), {"_key": self._key}
        )
        flagged_df = LookupTable.measure(keys).attach(candidates_df, ["_key"])
        return flagged_df.where("_wanted").drop("_key", "_wanted")

    def totals(self) -> Totals:
        """Return the running totals from the last committed ``tally``."""
        return self._last().notes.get("totals", {})

    def is_new(self) -> bool:
        return self._last().number == 0

    def conflicts(self) -> DataFrame:
        """Return the quarantined rows. Raises if no conflict has ever been recorded."""
        return self._conflicts().read().drop("_conflict")

    def _conflicts(self) -> IdempotentLog:
        return IdempotentLog(self._spark, f"{self._folder}/conflicts", "_conflict")

    def _last(self) -> Commit:
        return Commit.last(self._spark, self._folder)

    def _unseen(
        self,
        keyed_df: DataFrame,
        ledger_df: DataFrame,
        segment_filters: Mapping[_LogSegment, str],
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows and ledger entries for new keys, and quarantine conflicting rows."""
        segment_ledgers = (
            self._ledger(segment).where(predicate)
            for segment, predicate in segment_filters.items()
        )
        stored_ledger_df = reduce(DataFrame.union, segment_ledgers).toDF(
            "_key", "_had_rows", "_had_checksum"
        )
        joined_df = materialize(ledger_df.join(stored_ledger_df, "_key", "left"))
        matched_df = joined_df.where("_had_rows IS NOT NULL").selectExpr(
            "_key",
            "_rows = _had_rows AND _checksum = _had_checksum AS _same",
            "xxhash64(_key, _rows, _checksum) AS _conflict",
        )
        counts_df = ledger_df.selectExpr("_key", "_rows AS count")
        flagged_df = LookupTable.measure(matched_df).attach_counted(
            keyed_df, ["_key"], counts_df
        )
        conflicting_key = matched_df.selectExpr("min(IF(_same, NULL, _key))").first()[0]
        if conflicting_key is not None:
            quarantined_df = self._conflicts().append(
                flagged_df.where("NOT _same").drop("_key", "_same")
            )
            if self._strict and not quarantined_df.isEmpty():
                raise ConflictingBatchError(
                    f"{self._key_name} {conflicting_key} came again with other rows, so it was changed "
                    f"or cut in two. The rows are set aside in {self._folder}/conflicts."
                )
        new_rows_df = flagged_df.where("_same IS NULL").drop("_same", "_conflict")
        return new_rows_df, joined_df.where("_had_rows IS NULL").select(
            *ledger_df.columns
        )

    def _write(self, name: str, records: DataFrame, ledger_df: DataFrame) -> int:
        """Write a segment and return its record count, deleting the data directory if empty."""
        path = f"{self._folder}/{name}"
        run_concurrently(
            self._spark,
            partial(records.write.parquet, path),
            partial(
                ledger_df.sortWithinPartitions("_key").write.parquet, f"{path}-keys"
            ),
        )
        count = self._spark.read.schema(records.schema).parquet(path).count()
        if not count:
            HadoopPath(self._spark, path).discard()
        return count

    def _compacted(self, commit: Commit) -> Commit:
        segments = _get_segments(commit)
        small_segments = [
            segment
            for segment in segments
            if max(segment.records, segment.keys) < _LARGE_PART_ROWS
        ]
        for level in sorted({segment.level for segment in small_segments}):
            to_compact = [
                segment for segment in small_segments if segment.level == level
            ]
            if len(to_compact) >= PARTS_PER_MERGE:
                name = commit.new_name()
                records = self._table.read(self._paths(to_compact)).hint("rebalance")
                segment = _LogSegment(
                    name,
                    records=self._write(
                        name, records, self._ledger(*to_compact).hint("rebalance")
                    ),
                    keys=sum(segment.keys for segment in to_compact),
                    lowest=min(segment.lowest for segment in to_compact),
                    highest=max(segment.highest for segment in to_compact),
                    level=level + 1,
                )
                remaining_segments = [
                    other for other in segments if other not in to_compact
                ]
                return self._commit(
                    commit,
                    [*remaining_segments, segment],
                    commit.notes["totals"],
                    commit.schema,
                )
        return commit

    def _commit(
        self, commit: Commit, parts: Sequence[_LogSegment], totals: Totals, schema: str
    ) -> Commit:
        metadata = {"parts": list(map(asdict, parts)), "totals": totals}
        subdirs = [segment.name for segment in parts if segment.records]
        return commit.follow(
            self._spark, self._folder, writes=subdirs, schema=schema, notes=metadata
        )

    def _paths(self, parts: Iterable[_LogSegment]) -> list[str]:
        return [
            f"{self._folder}/{segment.name}" for segment in parts if segment.records
        ]

    def _ledger(self, *parts: _LogSegment) -> DataFrame:
        paths = (f"{self._folder}/{segment.name}-keys" for segment in parts)
        return self._spark.read.schema(_LEDGER).parquet(*paths)


def _get_segments(commit: Commit) -> list[_LogSegment]:
    return [_LogSegment(**segment) for segment in commit.notes.get("parts", ())]


def _build_segment_filters(
    keys: DataFrame, parts: Sequence[_LogSegment]
) -> tuple[list[int], dict[_LogSegment, str]]:
    """Return the key count, min and max, and a range predicate for each segment that may match."""
    range_exprs = [
        f"IF(_key BETWEEN {segment.lowest}L AND {segment.highest}L, _key, NULL)"
        for segment in parts
    ]
    key_stats, *segment_stats = keys.selectExpr(
        *(
            f"array(count({key}), min({key}), max({key}))"
            for key in ["_key", *range_exprs]
        )
    ).first()
    return key_stats, {
        segment: f"_key BETWEEN {min_key}L AND {max_key}L"
        for segment, (count, min_key, max_key) in zip(parts, segment_stats)
        if count
    }
