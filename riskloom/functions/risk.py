"""Business rules for risk indicators, human-readable reasons, score blending and risk levels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields

from riskloom.functions.expressions import array, double, text
from riskloom.functions.numeric import round_half_even

RISK_LEVELS = ("low", "medium", "high", "critical")

# Weight of each risk indicator in the rule-based score.
INDICATOR_WEIGHTS = {
    "is_night_transaction": 0.15,
    "amount_above_p95": 0.25,
    "amount_is_round": 0.10,
    "is_new_location": 0.20,
    "rapid_succession": 0.15,
    "high_amount_night": 0.15,
}

# Reasons shown to analysts, in display order.
INDICATOR_REASONS = {
    "is_night_transaction": "Night-time transaction",
    "amount_above_p95": "Unusually high amount",
    "is_new_location": "New geographic location",
    "amount_is_round": "Round transaction amount",
    "rapid_succession": "Rapid transaction succession",
    "high_amount_night": "High amount during night hours",
}
DEVIATION_REASON = "Amount deviation from customer mean (%+.1f sigma)"
CATEGORY_REASON = "Amount %.1fx category average"
NO_REASON = "No significant risk factors identified"

# Thresholds above which an amount is reported as a reason: standard deviations from the customer
# mean, and ratio to the category mean.
DEVIATION_LIMIT = 2
CATEGORY_RATIO_LIMIT = 3

# Avoids division by zero in min-max scaling when all raw anomaly scores are equal.
_RANGE_EPSILON = 1e-10


@dataclass(frozen=True)
class RiskPolicy:
    """Weights for blending the two model scores, and thresholds for risk levels and alerts.

    Weights are not normalized. Thresholds need not be ascending: the highest matching level applies.
    """

    forest_weight: float = 0.7
    anomaly_weight: float = 0.3
    medium_from: float = 0.3
    high_from: float = 0.5
    critical_from: float = 0.7
    alert_threshold: float = 0.5

    @classmethod
    def from_settings(cls, settings: Mapping[str, float | None]) -> RiskPolicy:
        """Create a policy from settings, using defaults for missing or null values."""
        overrides = {field.name: settings.get(field.name) for field in fields(cls)}
        return cls(
            **{name: value for name, value in overrides.items() if value is not None}
        )

    def hybrid_score(
        self, probability: str = "fraud_probability", anomaly: str = "anomaly_score"
    ) -> str:
        return (
            f"({double(self.forest_weight)} * {probability}"
            f" + {double(self.anomaly_weight)} * {anomaly})"
        )

    def risk_level(self, score: str = "hybrid_score") -> str:
        return f"""CASE
            WHEN {score} >= {double(self.critical_from)} THEN 'critical'
            WHEN {score} >= {double(self.high_from)} THEN 'high'
            WHEN {score} >= {double(self.medium_from)} THEN 'medium'
            ELSE 'low'
        END"""

    def raises_alert(self, score: str = "hybrid_score") -> str:
        return f"({score} >= {double(self.alert_threshold)})"


DEFAULT_POLICY = RiskPolicy()


def anomaly_score(raw_score: str, raw_min: str, raw_max: str) -> str:
    """Min-max scale and invert a raw isolation score, so the lowest (most anomalous) maps to 1."""
    return f"(1 - ({raw_score} - {raw_min}) / ({raw_max} - {raw_min} + {double(_RANGE_EPSILON)}))"


def predicted_label(probability: str = "fraud_probability") -> str:
    """Return 1 if the fraud probability exceeds 0.5, 0 otherwise, or null if it is null."""
    return f"CAST({probability} > 0.5D AS INT)"


def heuristic_score() -> str:
    """Sum the weights of the triggered risk indicators, capped at 1."""
    terms = " + ".join(
        f"{flag} * {double(weight)}" for flag, weight in INDICATOR_WEIGHTS.items()
    )
    return f"least({terms}, 1D)"


def contributing_factors() -> str:
    """Build an ordered, non-empty array of risk reasons from a row's features."""
    deviation = "amount_deviation"
    ratio = "amount_ratio_to_category_mean"
    rules = {
        **{f"{flag} = 1": text(reason) for flag, reason in INDICATOR_REASONS.items()},
        f"abs({deviation}) > {DEVIATION_LIMIT}": _format_reason(
            DEVIATION_REASON, deviation
        ),
        f"{ratio} > {CATEGORY_RATIO_LIMIT}": _format_reason(CATEGORY_REASON, ratio),
    }
    reasons = array(f"IF({rule}, {reason}, NULL)" for rule, reason in rules.items())
    # concat_ws followed by split drops the nulls without breaking whole-stage code generation.
    joined_reasons = (
        f"IF({' OR '.join(rules)}, concat_ws(';', {reasons}), {text(NO_REASON)})"
    )
    return f"split({joined_reasons}, ';')"


def _format_reason(template: str, value: str) -> str:
    return f"format_string({text(template)}, {round_half_even(value, 1)})"
