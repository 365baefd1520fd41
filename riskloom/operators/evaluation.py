"""Classification and ranking metrics for fraud scores.

Inputs must have an ``is_fraud`` label. Rows with a null label are unresolved and are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from riskloom.functions.expressions import (
    add_columns,
    array,
    double,
    alias_expressions,
    records,
    text,
)
from riskloom.functions.numeric import share
from riskloom.functions.risk import RiskPolicy, predicted_label
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.quantiles import coalesce_for_sketch, quantile_sketch
from riskloom.operators.sampling import class_counts
from riskloom.runtime import run_concurrently

# Display names for classes and models in reports.
CLASS_NAMES = ("Legitimate", "Fraud")
FOREST = "Random Forest"
ISOLATION = "Isolation Forest"
HYBRID = "Hybrid (RF+IF)"

FRAUD_METRICS = {
    "precision": share("tp", "tp + fp"),
    "recall": share("tp", "tp + fn"),
    "f1": share("2 * tp", "2 * tp + fp + fn"),
}
_LEGITIMATE_METRICS = {
    "precision": share("tn", "tn + fn"),
    "recall": share("tn", "tn + fp"),
    "f1": share("2 * tn", "2 * tn + fp + fn"),
}
_TOTAL_COUNT = "tp + fp + fn + tn"
_ACCURACY = share("tp + tn", _TOTAL_COUNT)

# Maps each confusion matrix cell to its (true label, predicted label).
_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

_SKETCH_STEPS = 1_000


def class_name(label: str = "is_fraud") -> str:
    """Return a SQL expression that maps a label to its display name."""
    return f"get({array(map(text, CLASS_NAMES))}, {label})"


def outcome_counts(scored: DataFrame) -> DataFrame:
    """Return one row of true/false positive and negative counts for ``fraud_probability``."""
    count_exprs = {
        name: f"count_if(is_fraud = {actual} AND {predicted_label()} = {predicted})"
        for name, (actual, predicted) in _OUTCOMES.items()
    }
    return scored.agg(*alias_expressions(count_exprs))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count rows for each of the four combinations of true and predicted label."""
    return outcome_counts(scored).selectExpr(
        records(
            {
                "true_label": str(actual),
                "predicted_label": str(predicted),
                "row_count": name,
            }
            for name, (actual, predicted) in sorted(
                _OUTCOMES.items(), key=lambda outcome: outcome[1]
            )
        )
    )


def class_report(scored: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    class_metrics = {
        name: (_LEGITIMATE_METRICS[name], FRAUD_METRICS[name]) for name in FRAUD_METRICS
    }
    macro_avg = {
        name: f"({legitimate} + {fraud}) / 2"
        for name, (legitimate, fraud) in class_metrics.items()
    }
    weighted_avg = {
        name: share(f"{legitimate} * (tn + fp) + {fraud} * (tp + fn)", _TOTAL_COUNT)
        for name, (legitimate, fraud) in class_metrics.items()
    }
    accuracy = {"precision": double(None), "recall": double(None), "f1": _ACCURACY}
    report_rows = [
        (CLASS_NAMES[0], _LEGITIMATE_METRICS, "tn + fp"),
        (CLASS_NAMES[1], FRAUD_METRICS, "tp + fn"),
        ("accuracy", accuracy, _TOTAL_COUNT),
        ("macro avg", macro_avg, _TOTAL_COUNT),
        ("weighted avg", weighted_avg, _TOTAL_COUNT),
    ]
    return outcome_counts(scored).selectExpr(
        records(
            {"report_row": text(name), **metric_exprs, "support": support}
            for name, metric_exprs, support in report_rows
        )
    )


@dataclass(frozen=True)
class Thresholds:
    """Per-class row counts at, and at or above, each distinct score threshold.

    Exact curves, AUCs and optimal thresholds are all derived from this table. Rows are aggregated
    by score before sorting, so ties add no sort cost, and multiple score ``series`` for the same
    rows share one pass.
    """

    rows: DataFrame
    series: tuple[str, ...]
    frauds: int
    legitimate: int

    @classmethod
    def of(cls, scored: DataFrame, score_exprs: str | Mapping[str, str]) -> Thresholds:
        """Build the table from one score column, or from expressions keyed by series name."""
        score_exprs = (
            {score_exprs: score_exprs} if isinstance(score_exprs, str) else score_exprs
        )
        labelled = scored.where("is_fraud IS NOT NULL")
        score_counts = (
            labelled.selectExpr(
                "is_fraud",
                f"posexplode({array(score_exprs.values())}) AS (series_no, threshold)",
            )
            .groupBy("series_no", "threshold")
            .agg(
                *alias_expressions(
                    {
                        "frauds": "count_if(is_fraud = 1)",
                        "others": "count_if(is_fraud = 0)",
                    }
                )
            )
        )
        running_aggs = {
            "point_no": ("sum", "1"),
            "caught": ("sum", "frauds"),
            "false_alerts": ("sum", "others"),
        }
        sort_keys = [score_counts["threshold"].desc()]
        cumulative, label_counts = run_concurrently(
            scored.sparkSession,
            partial(
                with_running_totals,
                score_counts,
                sort_keys,
                running_aggs,
                by=["series_no"],
            ),
            partial(class_counts, labelled),
        )
        return cls(
            cumulative,
            tuple(score_exprs),
            label_counts.get(1, 0),
            label_counts.get(0, 0),
        )

    def roc_curve(self) -> DataFrame:
        """Return the FPR and TPR at each threshold of a single series, starting from (0, 0)."""
        rate_exprs = {
            "false_positive_rate": f"try_divide(false_alerts, {self.legitimate}L)",
            "true_positive_rate": f"try_divide(caught, {self.frauds}L)",
        }
        return self._curve(rate_exprs, start=("0D", "0D"))

    def pr_curve(self) -> DataFrame:
        """Return precision and recall per threshold of a single series, starting from (1, 0)."""
        return self._curve(self._precision_and_recall(), start=("1D", "0D"))

    def summary(self) -> DataFrame:
        """Return one row per series: AUCs, confusion counts at 0.5, and the ``best`` F1 threshold.

        ``roc_auc`` gives ties half credit. ``pr_auc`` is average precision, not a trapezoidal area.
        Both are null if a class is absent. F1 ties resolve to the lowest threshold.
        """
        precision, recall = self._precision_and_recall().values()
        f1 = f"2 * {precision} * {recall} / ({precision} + {recall} + 1e-10)"
        has_both_classes = self.frauds and self.legitimate
        pair_count = double(self.frauds * self.legitimate if has_both_classes else None)
        fraud_count = double(self.frauds if has_both_classes else None)
        is_predicted_fraud = f"{predicted_label('threshold')} = 1"
        candidate = f"struct(threshold, {f1} AS f1, {precision} AS precision, {recall} AS recall)"
        agg_exprs = {
            "roc_auc": f"sum(others * (caught - frauds / 2)) / {pair_count}",
            "pr_auc": f"sum(frauds * {precision}) / {fraud_count}",
            "tp": f"sum(IF({is_predicted_fraud}, frauds, 0L))",
            "fp": f"sum(IF({is_predicted_fraud}, others, 0L))",
            "best": f"max_by({candidate}, struct({f1}, -threshold))",
        }
        if not self.frauds + self.legitimate:
            agg_exprs["best"] = (
                "struct(0.5D AS threshold, 0D AS f1, 0D AS precision, 0D AS recall)"
            )
        series_ids = self.rows.sparkSession.range(0, len(self.series), 1, 1).toDF(
            "series_no"
        )
        series_metrics = (
            self.rows.unionByName(series_ids, allowMissingColumns=True)
            .groupBy("series_no")
            .agg(*alias_expressions(agg_exprs))
        )
        return add_columns(
            series_metrics,
            {
                "series": f"{array(map(text, self.series))}[int(series_no)]",
                "fn": f"{self.frauds}L - tp",
                "tn": f"{self.legitimate}L - fp",
            },
        )

    def metrics(self) -> DataFrame:
        """Return counts, accuracy, fraud-class metrics and ROC/PR AUC for a fraud probability."""
        metric_exprs = {
            "row_count": _TOTAL_COUNT,
            "frauds": "tp + fn",
            "accuracy": _ACCURACY,
        }
        return self.summary().select(
            *alias_expressions(metric_exprs | FRAUD_METRICS), "roc_auc", "pr_auc"
        )

    def _precision_and_recall(self) -> dict[str, str]:
        recall = f"(caught / {self.frauds}L)" if self.frauds else "1D"
        return {"precision": "(caught / (caught + false_alerts))", "recall": recall}

    def _curve(self, coordinates: Mapping[str, str], start: Sequence[str]) -> DataFrame:
        start_point = self.rows.sparkSession.sql(
            f"SELECT 0L, {double(None)}, {', '.join(start)}"
        )
        return self.rows.select(
            "point_no", "threshold", *alias_expressions(coordinates)
        ).union(start_point)


def compare_models(scored: DataFrame, anomaly_expr: str = "anomaly_score") -> DataFrame:
    """Compare metrics for the supervised, anomaly and hybrid scores.

    Precision and recall are reported only for the probability, as the other scores have no natural
    threshold. The hybrid score reports its best F1 over all thresholds, and the anomaly score
    reports only ROC AUC and PR AUC.
    """
    score_exprs = {
        FOREST: "fraud_probability",
        ISOLATION: anomaly_expr,
        HYBRID: "hybrid_score",
    }
    is_forest = f"series = {text(FOREST)}"
    is_hybrid = f"series = {text(HYBRID)}"
    metric_exprs = {
        "model": "series",
        "roc_auc": "roc_auc",
        "pr_auc": "pr_auc",
        "f1": f"CASE WHEN {is_forest} THEN {FRAUD_METRICS['f1']} WHEN {is_hybrid} THEN best.f1 END",
        "precision": f"IF({is_forest}, {FRAUD_METRICS['precision']}, NULL)",
        "recall": f"IF({is_forest}, {FRAUD_METRICS['recall']}, NULL)",
        "best_threshold": f"IF({is_hybrid}, best.threshold, NULL)",
        "test_rows": _TOTAL_COUNT,
        "test_frauds": "tp + fn",
    }
    return (
        Thresholds.of(scored, score_exprs)
        .summary()
        .select(*alias_expressions(metric_exprs))
    )


def blend_weight_sweep(
    scored: DataFrame, percents: Sequence[int] = range(0, 101, 10)
) -> DataFrame:
    """Compute ROC and PR AUC for each random forest weight in a blend whose weights sum to 1."""
    blend_exprs = {
        str(percent): RiskPolicy(percent / 100, 1 - percent / 100).hybrid_score()
        for percent in percents
    }
    summary = Thresholds.of(scored, blend_exprs).summary()
    return summary.selectExpr("int(series) AS forest_percent", "roc_auc", "pr_auc")


def alert_threshold_sweep(
    scored: DataFrame, percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute alert volume, precision and recall for each alert threshold in a single pass."""
    predicates = [
        RiskPolicy(alert_threshold=percent / 100).raises_alert() for percent in percents
    ]
    count_exprs = {
        "alerts": array(f"count_if({predicate})" for predicate in predicates),
        "tp": array(
            f"count_if({predicate} AND is_fraud = 1)" for predicate in predicates
        ),
        "fp": array(
            f"count_if({predicate} AND is_fraud = 0)" for predicate in predicates
        ),
        "frauds": "count_if(is_fraud = 1)",
    }
    thresholds_expr = (
        f"posexplode({array(map(str, percents))}) AS (step, threshold_percent)"
    )
    metric_exprs = {
        "alert_count": "alerts[step]",
        "frauds_caught": "tp[step]",
        "false_alerts": "fp[step]",
        "precision": share("tp[step]", "tp[step] + fp[step]"),
        "recall": share("tp[step]", "frauds"),
    }
    threshold_counts = scored.agg(*alias_expressions(count_exprs)).selectExpr(
        "*", thresholds_expr
    )
    return threshold_counts.select(
        "threshold_percent", *alias_expressions(metric_exprs)
    )


def approximate_ranking_metrics(
    scored: DataFrame, score: str = "fraud_probability"
) -> DataFrame:
    """Estimate ROC AUC and PR AUC in two scans, shuffling only a few thousand counts.

    Bin edges are quantiles of the fraud-class scores, and a score equal to an edge gets its own
    bin. Ordering is therefore lost only between edges, for about 0.1% of the frauds per bin,
    regardless of ties or skew. This keeps ROC AUC within 0.001 and average precision within
    0.005 of the exact values.
    """
    labelled = scored.where("is_fraud IS NOT NULL")
    frauds = coalesce_for_sketch(labelled.where("is_fraud = 1"))
    quantiles = sorted(
        set(
            frauds.selectExpr(quantile_sketch(score, _SKETCH_STEPS)).first()[0] or [0.0]
        )
    )
    edges = array(map(double, quantiles))
    strides = array(
        str(2**power) for power in reversed(range(len(quantiles).bit_length()))
    )
    bin_index_expr = f"""aggregate({strides}, 0, (passed, stride) ->
        IF(get({edges}, passed + stride - 1) < {score}, passed + stride, passed))"""
    bins = (
        add_columns(
            labelled,
            {"bin": bin_index_expr},
            {"on_edge": f"get({edges}, bin) <=> {score}"},
        )
        .groupBy("bin", "on_edge")
        .agg(
            *alias_expressions(
                {"hits": "count_if(is_fraud = 1)", "others": "count_if(is_fraud = 0)"}
            )
        )
    )

    running_aggs = {"caught": ("sum", "hits"), "false_alerts": ("sum", "others")}
    cumulative = add_columns(
        with_running_totals(
            bins, [bins["bin"].desc(), bins["on_edge"].desc()], running_aggs
        ),
        {
            "caught_midway": "caught - IF(on_edge OR hits = 0, 0, (hits - 1) / 2)",
            "false_midway": "false_alerts - IF(on_edge, 0, others / 2)",
        },
    )
    precision = share("caught_midway", "caught_midway + false_midway")
    metric_exprs = {
        "row_count": "coalesce(sum(hits + others), 0L)",
        "frauds": "coalesce(sum(hits), 0L)",
        "roc_auc": "try_divide(sum(others * (caught - hits / 2)), double(sum(hits)) * sum(others))",
        "pr_auc": f"IF(sum(others) > 0, try_divide(sum(hits * {precision}), sum(hits)), NULL)",
    }
    return cumulative.agg(*alias_expressions(metric_exprs))
