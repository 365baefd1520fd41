from __future__ import annotations

import csv
import math
import random
from datetime import datetime

import pytest

from riskloom.functions import numeric, parsing
from riskloom.functions.expressions import double, text
from riskloom.functions.risk import RiskPolicy
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import collect_column, table


def evaluate(spark, expr, values, data_type):
    df = table(spark, enumerate(values), f"n INT, x {data_type}")
    return collect_column(df.selectExpr("n", f"{expr} AS y"), "y", order_by="n")


def test_sql_literals_round_trip(spark):
    values = [*EDGE_CASE_STRINGS[1:], "${env:HOME}", "100%_", "\\n"]
    assert list(spark.range(1).selectExpr(*map(text, values)).first()) == values
    numbers = [0.1, -1e-300, 1 / 3, math.inf, None]
    assert list(spark.range(1).selectExpr(*map(double, numbers)).first()) == numbers


@pytest.mark.parametrize("places", [1, 4])
def test_round_half_even_matches_python_on_exact_and_near_ties(spark, places):
    rng = random.Random(1)
    values = [(10 * n + 5) / 10 ** (places + 1) for n in range(-2000, 2000)]
    values += [rng.uniform(-50, 50) for _ in range(500)] + [0.0, 1e15]
    expr = numeric.round_half_even("x", places)
    assert evaluate(spark, expr, values, "DOUBLE") == [round(x, places) for x in values]


def test_null_and_non_finite_values_become_zero(spark):
    values = [None, math.nan, math.inf, -math.inf, -2.5]
    assert evaluate(spark, numeric.finite_or_zero("x"), values, "DOUBLE") == [
        0,
        0,
        0,
        0,
        -2.5,
    ]


def test_csv_fields_match_csv_module(spark):
    rng = random.Random(2)
    lines = ["".join(rng.choices('a,"\\ $', k=rng.randint(1, 10))) for _ in range(3000)]
    lines.append(",".join(['"' + 'x""' * 20_000 + '"'] * 2))

    def parse_with_stdlib(line):
        records = list(csv.reader([line, "next"]))
        return records[0] if len(records) == 2 else None

    assert evaluate(spark, parsing.csv_fields("x"), lines, "STRING") == list(
        map(parse_with_stdlib, lines)
    )


def test_parses_only_valid_timestamps_in_supported_format(spark):
    valid = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00.25": datetime(2025, 3, 9, 2, 30, 0, 250_000),
    }
    invalid = [
        "2025-02-29T00:00:00",
        "2025-01-01T00:00:60",
        "2025-01-01T00:00:00\n",
        "2025-1-1 0:0:0",
    ]
    parsed = evaluate(spark, parsing.parse_moment("x"), [*valid, *invalid], "STRING")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("policy", "levels"),
    [
        (
            RiskPolicy(),
            {
                "low": [0, 0.29],
                "medium": [0.3, 0.49],
                "high": [0.5, 0.69],
                "critical": [0.7, 1],
            },
        ),
        (
            RiskPolicy(medium_from=0.2, high_from=0.4, critical_from=0.6),
            {"low": [0.1], "medium": [0.3], "high": [0.5], "critical": [0.6]},
        ),
        (RiskPolicy(critical_from=0.45), {"medium": [0.44], "critical": [0.45, 0.6]}),
    ],
)
def test_score_at_threshold_gets_higher_risk_level(spark, policy, levels):
    expected = {
        float(score): level for level, scores in levels.items() for score in scores
    }
    assert evaluate(spark, policy.risk_level("x"), expected, "DOUBLE") == list(
        expected.values()
    )
