"""Compute blended scores, risk levels and summary statistics from raw model outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.functions.expressions import (
    add_columns,
    array,
    double,
    alias_expressions,
    records,
    text,
)
from riskloom.functions.numeric import round_half_even
from riskloom.functions.risk import (
    DEFAULT_POLICY,
    RISK_LEVELS,
    RiskPolicy,
    anomaly_score,
)
from riskloom.operators.ordering import top_n_rows, with_running_totals
from riskloom.operators.skew import GroupAggregates

SCORE_COLUMNS = ("fraud_probability", "anomaly_score", "hybrid_score")
SCORE_RECORD_COLUMNS = (
    "transaction_id",
    *SCORE_COLUMNS,
    "risk_level",
    "contributing_factors",
)
PUBLISHED_DECIMALS = 4

_LEVEL_COUNT_COLUMNS = tuple(f"{level}_count" for level in RISK_LEVELS)
_POLICIES_PER_PASS = 64


def with_anomaly_score(outputs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Min-max scale ``raw_anomaly`` within each batch, so the most anomalous row scores 1."""
    bounds = {"_lowest": "min(raw_anomaly)", "_highest": "max(raw_anomaly)"}
    batch_bounds = GroupAggregates(
        outputs.groupBy(*by).agg(*alias_expressions(bounds)), by
    )
    rescaled = {"anomaly_score": anomaly_score("raw_anomaly", *bounds)}
    return add_columns(batch_bounds.attach(outputs), rescaled).drop(*bounds)


def with_fixed_anomaly_score(
    outputs: DataFrame, raw_min: float, raw_max: float
) -> DataFrame:
    """Rescale with fixed bounds and clamp to [0, 1], so each row is scored independently."""
    rescaled = anomaly_score("raw_anomaly", double(raw_min), double(raw_max))
    return add_columns(
        outputs, {"anomaly_score": f"least(greatest({rescaled}, 0D), 1D)"}
    )


def with_risk(outputs: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Blend the probability and anomaly score into ``hybrid_score`` and add its ``risk_level``."""
    return add_columns(
        outputs,
        {"hybrid_score": policy.hybrid_score()},
        {"risk_level": policy.risk_level()},
    )


def blend_scores(
    outputs: DataFrame, by: Sequence[str] = (), policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the per-batch anomaly score, the hybrid score and the risk level."""
    return with_risk(with_anomaly_score(outputs, by), policy)


def with_rounded_scores(df: DataFrame) -> DataFrame:
    """Round any score columns present to the published precision."""
    columns = [name for name in SCORE_COLUMNS if name in df.columns]
    return add_columns(
        df, {name: round_half_even(name, PUBLISHED_DECIMALS) for name in columns}
    )


def score_totals(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute partial aggregates per group that :func:`combine_totals` can merge later."""
    totals = {
        "total": "count(*)",
        "score_sum": "sum(hybrid_score)",
        "highest": "max(hybrid_score)",
    }
    for level, name in zip(RISK_LEVELS, _LEVEL_COUNT_COLUMNS):
        totals[name] = f"count_if(risk_level = '{level}')"
    return scores.groupBy(*by).agg(*alias_expressions(totals))


def combine_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row: count, mean and max score, and risk level counts."""
    agg_exprs = {
        "total": "coalesce(sum(total), 0L)",
        "mean_score": "try_divide(sum(score_sum), sum(total))",
        "max_score": "max(highest)",
        **{name: f"coalesce(sum({name}), 0L)" for name in _LEVEL_COUNT_COLUMNS},
    }
    return totals.agg(*alias_expressions(agg_exprs))


def running_totals(earlier: Mapping[str, float], totals: DataFrame) -> dict[str, float]:
    """Merge :func:`score_totals` rows into a previous result of this function, or into ``{}``."""
    sum_exprs = {
        name: f"sum({name})" for name in ("total", "score_sum", *_LEVEL_COUNT_COLUMNS)
    }
    combined_df = totals.unionByName(
        _totals_to_df(totals.sparkSession, earlier), allowMissingColumns=True
    )
    return (
        combined_df.agg(*alias_expressions(sum_exprs | {"highest": "max(highest)"}))
        .first()
        .asDict()
    )


def totals_to_statistics(spark: SparkSession, totals: Mapping[str, float]) -> DataFrame:
    """Convert a :func:`running_totals` result to a :func:`combine_totals` summary row."""
    return combine_totals(_totals_to_df(spark, totals))


def _totals_to_df(spark: SparkSession, totals: Mapping[str, float]) -> DataFrame:
    count_literals = {
        name: f"{totals.get(name, 0)}L" for name in ("total", *_LEVEL_COUNT_COLUMNS)
    }
    score_literals = {
        name: double(totals.get(name)) for name in ("score_sum", "highest")
    }
    return spark.sql(f"SELECT {records([count_literals | score_literals])}")


def score_statistics(scores: DataFrame) -> DataFrame:
    """Compute the :func:`combine_totals` summary row for a table of scores."""
    return combine_totals(score_totals(scores))


def cumulative_batch_statistics(history: DataFrame) -> DataFrame:
    """Compute the cumulative row count and mean and max hybrid score as of each batch."""
    batch_totals = score_totals(history, ["batch_id"]).withColumnRenamed(
        "total", "batch_rows"
    )
    running_aggs = {
        "total": ("sum", "batch_rows"),
        "running_sum": ("sum", "score_sum"),
        "max_score": ("max", "highest"),
    }
    return with_running_totals(
        batch_totals.drop(*_LEVEL_COUNT_COLUMNS), ["batch_id"], running_aggs
    ).selectExpr(
        "batch_id",
        "batch_rows",
        "total",
        "running_sum / total AS mean_score",
        "max_score",
    )


def top_scored(scores: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` hybrid scores and their first two factors. Lower ``key`` breaks ties."""
    output_columns = dict.fromkeys(
        [key, "transaction_id", "hybrid_score", "risk_level"]
    )
    factors = "array_join(slice(contributing_factors, 1, 2), ', ') AS factors"
    top_df = top_n_rows(scores, [scores["hybrid_score"].desc(), key], n)
    return top_df.selectExpr("rank_no", *output_columns, factors)


def count_risk_levels_by_policy(outputs: DataFrame, policies: DataFrame) -> DataFrame:
    """Count the rows and alerts that each policy would assign to each risk level.

    ``outputs`` must have an anomaly score. Policies are configuration, so they are inlined as
    expressions rather than joined. Each batch of policies is evaluated in a single scan.
    """
    policy_batches = batched(policies.toLocalIterator(), _POLICIES_PER_PASS)
    count_dfs = [_count_levels_for_policies(outputs, batch) for batch in policy_batches]
    if not count_dfs:
        schema = "policy_name STRING, risk_level STRING, row_count BIGINT, alert_count BIGINT"
        return outputs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, count_dfs)


def _count_levels_for_policies(
    outputs: DataFrame, policy_rows: Sequence[Row]
) -> DataFrame:
    policies = [RiskPolicy.from_settings(row.asDict()) for row in policy_rows]
    policy_results_expr = records(
        {
            "policy_no": str(policy_no),
            "risk_level": policy.risk_level(policy.hybrid_score()),
            "alerts": policy.raises_alert(policy.hybrid_score()),
        }
        for policy_no, policy in enumerate(policies)
    )
    all_levels_expr = records(
        {
            "policy_no": str(policy_no),
            "risk_level": text(level),
            "alerts": "boolean(NULL)",
        }
        for policy_no in range(len(policy_rows))
        for level in RISK_LEVELS
    )
    names = array(text(row.policy_name) for row in policy_rows)
    return (
        outputs.selectExpr(policy_results_expr)
        .union(outputs.sparkSession.sql(f"SELECT {all_levels_expr}"))
        .groupBy("policy_no", "risk_level")
        .agg(
            *alias_expressions(
                {"row_count": "count(alerts)", "alert_count": "count_if(alerts)"}
            )
        )
        .selectExpr(
            f"{names}[policy_no] AS policy_name",
            "risk_level",
            "row_count",
            "alert_count",
        )
    )
