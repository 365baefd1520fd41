"""Transactional output directories that stay readable when a job fails midway or is rerun.

Each write goes to a new subdirectory and becomes visible once a numbered commit in ``_commits``
references it. The latest commit lists every subdirectory in the current snapshot, so reads and
appends need no directory listing, however long the history. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import run_concurrently
from riskloom.storage import HadoopPath


def write_settings(spark: SparkSession, path: str, settings: Mapping[str, Any]) -> None:
    """Write a small settings mapping to a JSON file."""
    HadoopPath(spark, path).write_text(json.dumps(settings, indent=2))


def read_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by :func:`write_settings`."""
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"Nothing found at {path}")
    return json.loads(HadoopPath(spark, path).read_text())


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it matches nothing."""
    if not HadoopPath(spark, path).matches():
        raise FileNotFoundError(f"Nothing found at {path}")
    return str(path)


def read_completed_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet directory, requiring a ``_SUCCESS`` marker and at least one data file."""
    require_existing_path(spark, f"{path}/_SUCCESS")
    require_existing_path(spark, f"{path}/*.parquet")
    return spark.read.load(path, "parquet", schema)


@dataclass(frozen=True)
class Commit:
    """A snapshot's subdirectories, oldest first, with their schema and writer metadata."""

    number: int = 0
    writes: Sequence[str] = ()
    schema: str | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def last(cls, spark: SparkSession, folder: str) -> Commit:
        """Find the latest commit by binary search, or return an empty commit if none exists."""

        def is_missing(version: int) -> bool:
            return not HadoopPath(spark, _commit_path(folder, version)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return (
            cls(**read_settings(spark, _commit_path(folder, version)))
            if version
            else cls()
        )

    def new_name(self) -> str:
        """Generate a subdirectory name for the next commit, unique across failed attempts."""
        return f"{self.number + 1:08d}-{uuid.uuid4().hex[:12]}"

    def follow(self, spark: SparkSession, folder: str, **changes: Any) -> Commit:
        """Atomically write the next commit with ``changes`` applied, and return it."""
        next_commit = replace(self, number=self.number + 1, **changes)
        temp_path = f"{folder}/_commits/_draft-{self.new_name()}"
        write_settings(spark, temp_path, asdict(next_commit))
        HadoopPath(spark, temp_path).move_to(_commit_path(folder, next_commit.number))
        return next_commit


def _commit_path(folder: str, version: int) -> str:
    return f"{folder}/_commits/{version:08d}.json"


def get_read_schema(rows: DataFrame) -> str:
    """Return the DDL schema of ``rows`` as read back from files, with every field nullable."""
    return rows.schema.toNullable().toDDL()


def list_committed_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the subdirectory paths in the current snapshot, oldest first."""
    return [f"{folder}/{name}" for name in Commit.last(spark, folder).writes]


def get_latest_committed_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the most recently committed subdirectory."""
    paths = list_committed_paths(spark, folder)
    if not paths:
        raise FileNotFoundError(f"{folder} is missing or holds no finished output")
    return paths[-1]


@contextmanager
def new_write(
    spark: SparkSession, folder: str, replaces: bool = True, schema: str | None = None
) -> Iterator[str]:
    """Yield a new subdirectory path to write to, and commit it if the block succeeds."""
    commit = Commit.last(spark, folder)
    name = commit.new_name()
    yield f"{folder}/{name}"
    commit.follow(
        spark,
        folder,
        writes=[name] if replaces else [*commit.writes, name],
        schema=schema,
    )


@dataclass(frozen=True)
class StoredTable:
    """A table backed by a commit log. With a declared schema, it reads as empty until written."""

    spark: SparkSession
    folder: str
    schema: str | None = None

    def writes(self) -> list[str]:
        return list_committed_paths(self.spark, self.folder)

    def replace(self, rows: DataFrame) -> str:
        """Overwrite the table with ``rows`` and return the path written."""
        return self._write(rows, replaces=True)

    def append(self, rows: DataFrame) -> str:
        """Atomically append ``rows`` and return the path written."""
        return self._write(rows, replaces=False)

    def read(self, subdirs: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given subdirectory paths."""
        schema = self.schema or Commit.last(self.spark, self.folder).schema
        if schema is None:
            raise FileNotFoundError(
                f"{self.folder} is missing or holds no finished output"
            )
        paths = self.writes() if subdirs is None else subdirs
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, replaces: bool) -> str:
        with new_write(
            self.spark, self.folder, replaces, get_read_schema(rows)
        ) as path:
            rows.write.parquet(path)
        return path


def publish(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Write each table to ``<folder>/<name>``, overwriting any previous output."""
    run_concurrently(
        spark,
        *(
            partial(StoredTable(spark, f"{folder}/{name}").replace, df)
            for name, df in tables.items()
        ),
    )


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table that a job published to its output directory."""
    return StoredTable(spark, f"{folder}/{name}").read()
