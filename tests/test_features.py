from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.ml import Pipeline

from riskloom.errors import MissingColumnsError, NotFittedError
from riskloom.models.card_features import CardFeatures
from riskloom.models.payment_features import (
    RULE_FEATURES,
    PaymentFeatureModel,
    PaymentFeatures,
)
from riskloom.operators.cleaning import clean_payments
from riskloom.operators.scaling import feature_matrix, feature_vectors
from riskloom.queries import features_sql
from riskloom.sources.requests import requests_to_payments, parse_requests
from riskloom.sources.schemas import load_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    configured,
    physical_plan,
    table,
    tuples,
)

COLUMNS = """transaction_id STRING, customer_id STRING, amount DOUBLE, merchant_category STRING,
    location STRING"""


@pytest.fixture(scope="module")
def state(spark):
    history = [
        ("1", "ann", 1.0, "b", "home"),
        ("2", "ann", 2.0, "a", None),
        ("3", "bo", 3.0, "B", "work"),
    ]
    return PaymentFeatures().fit(table(spark, history, COLUMNS))


def test_new_payment_features_use_fitted_state(spark, state):
    batch = [
        ("1", "ann", 3.0, "B", "home"),
        ("2", "ann", 500.0, "a", "work"),
        ("3", "cy", 37.5, "b", "work"),
        ("4", "ann", 40.0, "z", None),
        ("5", None, 0.0, "z", "moon"),
        ("6", "bo", -5.0, "z", None),
    ]
    features = (
        state.transform(table(spark, batch, COLUMNS))
        .orderBy("transaction_id")
        .toArrow()
    )
    assert features["merchant_category_encoded"].to_pylist() == [0, 1, 2, -1, -1, -1]
    assert features["amount_ratio_to_category_mean"].to_pylist() == [
        1,
        250,
        37.5,
        1,
        0,
        0,
    ]
    assert features["is_new_location"].to_pylist() == [0, 1, 0, 0, 0, 1]
    assert features["amount_is_round"].to_pylist() == [0, 1, 0, 0, 1, 0]
    assert features["transaction_frequency"].to_pylist() == [3, 3, 1, 3, None, 1]
    assert features["channel_encoded"].to_pylist() == [0] * 6
    assert features["amount_normalized"][0].as_py() == pytest.approx(1.224745)


def test_calendar_flags_from_timestamp_strings(spark):
    timestamps = [
        "2024-06-15T22:59",
        "2024-06-14T23:00",
        "2024-06-16 05:59",
        "2024-06-17 06:00",
        "no",
    ]
    df = table(
        spark, zip("abcde", timestamps), "transaction_id STRING, txn_time STRING"
    )
    _, features_df = PaymentFeatures().fit_transform(df)
    assert collect_column(features_df, "is_night_transaction", "transaction_id") == [
        0,
        1,
        1,
        0,
        0,
    ]
    assert collect_column(features_df, "is_weekend", "transaction_id") == [
        1,
        0,
        1,
        0,
        0,
    ]
    assert collect_column(features_df, "day_of_week", "transaction_id") == [
        5,
        4,
        6,
        0,
        None,
    ]


def test_window_frame_sizes_and_percentile_are_configurable(spark):
    payments = [("c", 10.0 * n, datetime(2025, 1, n)) for n in (3, 1, 4, 2)]
    df = table(
        spark, payments, "customer_id STRING, amount DOUBLE, txn_time TIMESTAMP_NTZ"
    )
    model, features_df = PaymentFeatures(
        frame_sizes=[2, 7], percentile=50
    ).fit_transform(df)
    assert (
        "velocity_3_mean" not in features_df.columns
        and len(model.feature_columns) == 29
    )
    assert collect_column(features_df, "velocity_2_mean", "txn_time") == [
        10,
        15,
        25,
        35,
    ]
    assert collect_column(features_df, "velocity_7_std", "txn_time")[
        :3
    ] == pytest.approx([0, 50**0.5, 10])
    assert collect_column(features_df, "amount_above_p95", "txn_time") == [0, 0, 1, 1]


@pytest.mark.parametrize(
    "fields",
    [
        {
            "customer_id": "bo",
            "amount": 300.0,
            "timestamp": "2025-01-04T01:00:00",
            "location": "x",
        },
        {
            "customer_id": "bo",
            "amount": None,
            "merchant_category": None,
            "location": None,
        },
        {
            "customer_id": None,
            "amount": 9.0,
            "timestamp": "2025-01-04T12:00:00",
            "location": "x",
        },
        {"amount": 9.0, "timestamp": "2025-01-04T12:00:00", "merchant_category": "a"},
        {"customer_id": "ann", "channel": "web"},
    ],
)
def test_request_features_match_single_row_batch(spark, state, fields):
    schema = ", ".join(
        f"{key} {'DOUBLE' if key == 'amount' else 'STRING'}" for key in fields
    )
    batch_df = table(spark, [fields.values()], schema)
    payload_expr = "to_json(struct(*), map('ignoreNullFields', 'false')) AS payload"
    request_df = requests_to_payments(
        parse_requests(batch_df.selectExpr("1L AS request_id", payload_expr))
    )
    request_features_df = state.transform_alone(request_df)
    batch_features_df = state.transform(
        batch_df.withColumnRenamed("timestamp", "txn_time")
    )
    matrices = [
        feature_matrix(df, state.feature_columns, [])
        for df in (request_features_df, batch_features_df)
    ]
    assert_same_rows(*map(tuples, matrices))


def test_transform_batches_computes_each_batch_independently(spark, odd_data):
    model = PaymentFeatures().fit(load_table(spark, odd_data, "transactions"))
    payments_df = load_table(spark, odd_data, "new_transactions")
    features_df = model.transform_batches(payments_df, ["batch_id"])
    matrix_df = feature_matrix(features_df, model.feature_columns, ["arrival_no"])
    assert_matches_sql(matrix_df, features_sql.PER_BATCH_SCORING_MATRIX, odd_data)


def test_feature_plan_has_one_shuffle_and_no_python_udfs(spark, tiny_data):
    model = PaymentFeatures().fit(load_table(spark, tiny_data, "transactions"))
    plan = physical_plan(
        model.transform(load_table(spark, tiny_data, "new_transactions"))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    for unwanted in ("Python", "SinglePartition", "Cartesian", "NestedLoop"):
        assert unwanted not in plan


def test_codegen_methods_stay_within_jit_size_limit(spark, tiny_data):
    model = PaymentFeatures().fit(load_table(spark, tiny_data, "transactions"))
    features_df = model.transform(load_table(spark, tiny_data, "new_transactions"))
    vectors_df = feature_vectors(
        features_df, model.feature_columns, ["transaction_id", *RULE_FEATURES]
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", physical_plan(vectors_df, "codegen")
        )
    assert max(map(int, method_sizes)) <= 8000


def test_clean_payments_is_idempotent(spark, odd_data):
    cleaned_df = clean_payments(load_table(spark, odd_data, "transactions"))
    assert_same_rows(tuples(clean_payments(cleaned_df)), tuples(cleaned_df))


@pytest.mark.parametrize("estimator", [PaymentFeatures, CardFeatures])
def test_transform_before_fit_raises(spark, estimator):
    with pytest.raises(NotFittedError):
        estimator().transform(spark.range(1))


def test_load_raises_on_incomplete_saved_state(spark, state, tmp_path):
    state.save(spark, str(tmp_path / "state"))
    (tmp_path / "state" / "known_locations" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        PaymentFeatureModel.load(spark, str(tmp_path / "state"))


def test_card_features_require_first_ten_components_and_include_optional_ones(
    spark, tiny_data
):
    cards_df = load_table(spark, tiny_data, "card_transactions")
    pipeline_model = Pipeline(stages=[CardFeatures()]).fit(cards_df.drop("v11", "v28"))
    assert len(pipeline_model.stages[0].feature_columns) == 30
    assert (
        pipeline_model.transform(cards_df)
        .where("time_hour < 0 OR time_hour >= 24")
        .isEmpty()
    )
    with pytest.raises(MissingColumnsError, match="v7"):
        CardFeatures().fit(cards_df.drop("v7"))
