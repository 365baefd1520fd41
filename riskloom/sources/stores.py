"""State persisted across runs: the score history, the alert store and the location profile.

All updates are idempotent, so a job that failed at any point can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.risk import DEFAULT_POLICY, RiskPolicy
from riskloom.operators import alerts, locations, scores
from riskloom.operators.cleaning import fill_missing_names
from riskloom.runtime import run_concurrently, materialize
from riskloom.sources.folders import Commit, StoredTable
from riskloom.sources.logs import IdempotentLog, Totals
from riskloom.sources.schemas import SCHEMAS

# State stored as a changelog is compacted into a single write after this many writes.
WRITES_BEFORE_FOLDING = 16


def append_changes(
    table: StoredTable, changes_df: DataFrame, fold: Callable[[DataFrame], DataFrame]
) -> None:
    """Append the changed rows, periodically compacting earlier writes with ``fold``."""
    if len(table.writes()) >= WRITES_BEFORE_FOLDING:
        table.replace(fold(table.read()))
    table.append(changes_df)


class ScoreHistory:
    """Score records for all processed batches, with running totals."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.log = IdempotentLog(spark, folder, "batch_id")

    def add(
        self, batches_df: DataFrame, score: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Score and append batches not yet in the history. Each batch must be complete."""

        def update_totals(totals: Totals, added: DataFrame) -> Totals:
            return scores.running_totals(totals, scores.score_totals(added))

        self.log.append(batches_df, score, update_totals)

    def statistics(self) -> DataFrame:
        """Compute overall score statistics from the running totals, without a table scan."""
        return scores.totals_to_statistics(self._spark, self.log.totals())


class AlertStore:
    """Raised alerts and analyst updates, stored in separate tables.

    Stored alerts are never modified; :meth:`current` merges the updates on read.
    """

    _UPDATES = "alert_id STRING, feedback_no BIGINT, status STRING, notes_no BIGINT, notes STRING"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        schema = f"{SCHEMAS['alerts']}, batch_id BIGINT, row_key BIGINT"
        self._raised = IdempotentLog(spark, f"{folder}/raised", "batch_id", schema)
        self._updates = StoredTable(spark, f"{folder}/updates", self._UPDATES)
        self._unmatched, self._rejected = (
            IdempotentLog(
                spark,
                f"{folder}/{name}",
                "feedback_no",
                SCHEMAS["alert_feedback"],
                strict=False,
            )
            for name in ("unmatched_feedback", "rejected_feedback")
        )

    def start_from(self, existing_alerts_df: DataFrame) -> None:
        """Seed a new store with existing alerts. Does nothing if it is already initialised."""
        if self._raised.is_new():
            null_lineage_exprs = ("bigint(NULL) AS batch_id", "bigint(NULL) AS row_key")
            seed_df = existing_alerts_df.selectExpr(
                *alerts.ALERT_COLUMNS, *null_lineage_exprs
            )
            self._raised.append(
                seed_df, tally=_get_last_number_totals, identity=["alert_id"]
            )

    def raise_alerts(
        self, scored_df: DataFrame, row_key: str, policy: RiskPolicy = DEFAULT_POLICY
    ) -> DataFrame:
        """Append alerts for complete batches of scores and return only the new alerts.

        Alert numbers continue from the highest stored one, ordered by ``batch_id`` and then the
        integer ``row_key`` column. ``created_at`` comes from ``scored_at`` if that column exists,
        and is the current UTC time otherwise. Replayed batches are skipped.
        """
        created_at = (
            "scored_at" if "scored_at" in scored_df.columns else alerts.utc_now()
        )

        def build_alerts(new_scores_df: DataFrame) -> DataFrame:
            next_number = self._raised.totals().get("last_number", 0) + 1
            with_ids_df = alerts.with_alert_ids(
                new_scores_df, ["batch_id", row_key], policy, next_number
            )
            keyed_df = with_ids_df.withColumn(
                "row_key", with_ids_df[row_key].cast("bigint")
            )
            return alerts.create_alerts(
                keyed_df, created_at, keep=["batch_id", "row_key"]
            )

        new_alerts_df = self._raised.append(
            scored_df,
            build_alerts,
            _get_last_number_totals,
            [row_key, "transaction_id"],
        )
        return new_alerts_df.select(*alerts.ALERT_COLUMNS)

    def merge_feedback(self, feedback: DataFrame) -> None:
        """Record analyst updates, tolerating duplicate and out-of-order delivery.

        An update with no matching alert is logged as unmatched and takes effect if that alert is
        raised later. An update with an unknown status is rejected without blocking the others.
        """
        has_known_status = alerts.HAS_KNOWN_STATUS
        valid_df = feedback.where(has_known_status)
        min_alert_id, max_alert_id, has_valid_rows, has_invalid_rows = (
            feedback.selectExpr(
                "min(alert_id)",
                "max(alert_id)",
                f"any({has_known_status})",
                f"any(NOT {has_known_status})",
            ).first()
        )

        def write_updates() -> None:
            append_changes(
                self._updates, alerts.latest_updates(valid_df), alerts.latest_updates
            )

        def write_unmatched() -> None:
            alerts_df = self._raised.read()
            candidates_df = alerts_df.where(
                alerts_df["alert_id"].between(min_alert_id, max_alert_id)
            )
            self._unmatched.append(
                materialize(alerts.unmatched_feedback(candidates_df, valid_df))
            )

        if has_invalid_rows:
            self._rejected.append(feedback.where(f"NOT {has_known_status}").distinct())
        if has_valid_rows:
            run_concurrently(self._spark, write_updates, write_unmatched)

    def current(self) -> DataFrame:
        """Return every alert with its latest status, notes and ``last_feedback_no``."""
        return self._current().drop("batch_id", "row_key")

    def beside(self, scored_df: DataFrame, row_key: str) -> DataFrame:
        """Left join each score to the ID, status and notes of the alert it raised, if any."""
        alerts_df = self._current().where("batch_id IS NOT NULL")
        select_exprs = (
            "batch_id",
            f"row_key AS {row_key}",
            "alert_id",
            "status",
            "analyst_notes",
        )
        return scored_df.join(
            alerts_df.selectExpr(*select_exprs), [row_key, "batch_id"], "left"
        )

    def unmatched_feedback(self) -> DataFrame:
        """Return the feedback that still has no matching alert."""
        return alerts.unmatched_feedback(self._raised.read(), self._unmatched.read())

    def rejected_feedback(self) -> DataFrame:
        """Return the feedback rejected for having an unknown status."""
        return self._rejected.read()

    def _current(self) -> DataFrame:
        return alerts.apply_feedback(self._raised.read(), self._updates.read())


def _get_last_number_totals(totals: Totals, added: DataFrame) -> Totals:
    max_alert_number = added.selectExpr(f"max({alerts.ALERT_NUMBER})").first()[0]
    return totals if max_alert_number is None else {"last_number": max_alert_number}


class LocationStore:
    """The persisted profile of each customer's payment locations.

    A refit appends locations only for the customers in its input, and reads use the latest fit
    for each customer.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "customer_id STRING, location STRING, fit_no BIGINT"
        self._table = StoredTable(spark, folder, schema)

    def fit(self, history_df: DataFrame) -> None:
        """Rebuild the entire profile from the payment history."""
        self._table.replace(self._fitted(history_df))

    def refit(self, payments: DataFrame) -> None:
        """Upsert the location set of each customer in ``payments``, leaving others unchanged."""
        append_changes(self._table, self._fitted(payments), locations.latest_fits)

    def read(self) -> DataFrame:
        """Return one row per customer and location, with that customer's last-fit ``outcome``."""
        paths = self._table.writes()
        earlier_fits_df = self._table.read(paths[:-1])
        latest_fit_df = self._table.read(paths[-1:])
        previous_profile_df = (
            locations.latest_fits(earlier_fits_df)
            if len(paths) > 2
            else earlier_fits_df
        )
        return locations.upsert_location_profile(previous_profile_df, latest_fit_df)

    def _fitted(self, payments: DataFrame) -> DataFrame:
        fit_no = Commit.last(self._table.spark, self._table.folder).number
        return locations.known_locations(fill_missing_names(payments)).selectExpr(
            "*", f"{fit_no}L fit_no"
        )
