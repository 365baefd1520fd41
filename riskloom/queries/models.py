"""Model training, evaluation and scoring queries over a data directory."""

from __future__ import annotations

from functools import partial, reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.card_features import CardFeatures
from riskloom.models.detectors import CardDetector, PaymentDetector
from riskloom.models.hybrid import TOP_FEATURES, rank_features, training_examples
from riskloom.models.isolation_forest import IsolationForest, IsolationTrees
from riskloom.models.random_forest import RandomForest, cross_validate
from riskloom.models.training_settings import DEFAULT_TRAINING, TrainingSettings
from riskloom.operators.ordering import build_range_predicates
from riskloom.operators.sampling import split_at_time
from riskloom.operators.scaling import feature_vectors
from riskloom.operators.scores import (
    SCORE_RECORD_COLUMNS,
    SCORE_COLUMNS,
    blend_scores,
    with_anomaly_score,
)
from riskloom.plans import backtesting, detection, diagnostics, training
from riskloom.queries.cards import load_cards
from riskloom.runtime import run_concurrently, new_output_path
from riskloom.sources.schemas import load_table, table_path
from riskloom.sources.stores import AlertStore

# Feature columns requested for the custom model. Card tables end at v28, so v29 is absent.
CUSTOM_FEATURES = ("amount", *(f"v{number}" for number in range(1, 21)), "v29")


def train_and_save_payment_model(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> PaymentDetector:
    """Train a detector on historical transactions and save it to ``folder`` without a report."""
    detector = training.train_payment_detector(
        _load_history(spark, data_dir), settings
    ).detector
    detector.save(spark, folder)
    return detector


def train_transaction_model(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Train and save a model with a report; return each row's split and test-set predictions."""
    source = table_path(data_dir, "transactions")
    folder = output or new_output_path(spark, "model")
    run = training.train_payment_model(spark, source, folder, settings)
    columns = ("transaction_id", "is_fraud", "split")
    return run.held_out.select(
        *columns, "fraud_probability", "predicted_label"
    ).unionByName(
        run.rows.where("split = 'train'").select(*columns), allowMissingColumns=True
    )


def score_and_alert(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Train on historical data, then score new payments, raise alerts and write a report."""
    output = output or new_output_path(spark, "scoring")
    train_and_save_payment_model(spark, data_dir, f"{output}/model", settings)
    source = table_path(data_dir, "new_transactions")
    scores = detection.score_and_alert(spark, source, f"{output}/model", output)
    return scores.select("arrival_no", *SCORE_RECORD_COLUMNS, "alert_id")


def score_into_alert_store(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Score new payments into one score history and alert store over several incremental runs.

    Each run processes the next range of batches and the next range of analyst feedback. Returns
    every score record with the current state of its alert.
    """
    output = output or new_output_path(spark, "scoring")
    model_path = f"{output}/model"
    store_path = f"{output}/store"
    train_and_save_payment_model(spark, data_dir, model_path, settings)
    AlertStore(spark, store_path).start_from(load_table(spark, data_dir, "alerts"))
    payments = load_table(spark, data_dir, "new_transactions")
    feedback = load_table(spark, data_dir, "alert_feedback")
    for batch_filter, feedback_filter in zip_longest(
        build_range_predicates(
            payments.select("batch_id").distinct(), "batch_id", runs
        ),
        build_range_predicates(feedback, "feedback_no", runs),
        fillvalue="false",
    ):
        records = detection.score_into_store(
            spark,
            payments.where(batch_filter),
            model_path,
            store_path,
            feedback=feedback.where(feedback_filter),
        )
    return records


def score_csv_feed(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Train on historical data, then score each file in the unlabelled CSV feed."""
    output = output or new_output_path(spark, "feed-scores")
    train_and_save_payment_model(spark, data_dir, f"{output}/model", settings)
    lines = load_table(spark, data_dir, "feed_lines")
    return detection.score_feed(spark, lines, f"{output}/model", output)


def detect_end_to_end(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Train on historical transactions, then score all of them and raise alerts."""
    source = table_path(data_dir, "transactions")
    folder = output or new_output_path(spark, "detection")
    return detection.detect_end_to_end(spark, source, folder, settings)


def transaction_diagnostics(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Return the diagnostic chart data for a model trained on historical transactions."""
    source = table_path(data_dir, "transactions")
    folder = output or new_output_path(spark, "charts")
    return diagnostics.diagnose_payments(spark, source, folder, settings)


def backtest_transaction_model(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Score the latest 20% of historical transactions with a model trained only on the rest."""
    source = table_path(data_dir, "transactions")
    folder = output or new_output_path(spark, "backtest")
    scores = backtesting.backtest_payments(spark, source, folder, settings)
    return scores.select("transaction_id", "is_fraud", *SCORE_COLUMNS)


def model_save_and_reload(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Return scores for new payments before and after a model save/load round trip."""
    folder = output or new_output_path(spark, "model")
    detector = train_and_save_payment_model(spark, data_dir, folder, settings)
    payments = load_table(spark, data_dir, "new_transactions")
    before, after = run_concurrently(
        spark,
        partial(detector.score, payments),
        lambda: PaymentDetector.load(spark, folder).score(payments),
    )
    return (
        before.alias("before")
        .join(after.alias("after"), "arrival_no")
        .selectExpr(
            "arrival_no",
            "before.transaction_id",
            "before.fraud_probability AS probability_before",
            "after.fraud_probability AS probability_after",
            "before.anomaly_score AS anomaly_before",
            "after.anomaly_score AS anomaly_after",
        )
    )


def cross_validate_forest(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Return the random forest's fraud-class F1 for each stratified fold of historical data."""
    _, features_df = training.prepare_payments(_load_history(spark, data_dir), settings)
    return cross_validate(features_df, settings)


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    top: int = TOP_FEATURES,
) -> DataFrame:
    """Return the ``top`` features ranked by random forest importance."""
    state, features_df = training.prepare_payments(
        _load_history(spark, data_dir), settings
    )
    forest = RandomForest(settings).fit(training_examples(features_df, settings))
    return rank_features(spark, state.feature_columns, forest, top)


def isolation_scores(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Return an unsupervised anomaly score for each historical transaction."""
    _, features_df = training.prepare_unlabelled(
        _load_history(spark, data_dir), keep=["is_fraud"]
    )
    _, scored_df = IsolationForest(settings).fit_transform(
        features_df, ["transaction_id", "is_fraud"]
    )
    return with_anomaly_score(scored_df)


def isolation_forest_nodes(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Fit an isolation forest on card payments and return one row per tree node."""
    cards = load_cards(spark, data_dir)
    state = CardFeatures().fit(cards)
    features_df = feature_vectors(
        state.transform(cards), state.feature_columns, ["row_id"]
    )
    return IsolationTrees.grow(features_df, settings).named_nodes(state.feature_columns)


def train_card_model(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Train and save a card model with a report; return predictions for the time-based test set."""
    folder = output or new_output_path(spark, "card-model")
    run = training.train_card_model(
        spark, load_cards(spark, data_dir), folder, settings
    )
    return run.held_out.select(
        "row_id", "is_fraud", "fraud_probability", "predicted_label"
    )


def train_card_model_oversampled(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = backtesting.BENCHMARK_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Train a card model with synthetic fraud oversampling and score the time-based test set."""
    folder = output or new_output_path(spark, "card-model")
    run = training.train_card_model(
        spark, load_cards(spark, data_dir), folder, settings
    )
    return blend_scores(run.held_out).select("row_id", "is_fraud", *SCORE_COLUMNS)


def score_cards(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Train and save a card model; return scores and risk levels for the time-based test set."""
    cards = load_cards(spark, data_dir)
    folder = output or new_output_path(spark, "card-model")
    training.train_card_detector(cards, settings).detector.save(spark, folder)
    split_df = split_at_time(cards, "elapsed_seconds", "row_id", settings.test_share)
    return CardDetector.load(spark, folder).score(split_df.where("split = 'test'"))


def score_card_files(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Train on card payments, then score each uploaded card file, labelled or unlabelled."""
    output = output or new_output_path(spark, "card-scores")
    model_path = f"{output}/model"
    lines = load_table(spark, data_dir, "upload_lines")
    training.train_card_detector(load_cards(spark, data_dir), settings).detector.save(
        spark, model_path
    )
    return detection.score_cards(spark, lines, model_path, output).drop("is_fraud")


def train_custom_model(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Train on selected raw card columns with each split method and predict on the test sets."""
    source, output = table_path(
        data_dir, "card_transactions"
    ), output or new_output_path(spark, "model")

    def train_with_split(method: str) -> DataFrame:
        run = training.train_custom_model(
            spark,
            source,
            f"{output}/{method}",
            CUSTOM_FEATURES,
            split_method=method,
            time_column="elapsed_seconds",
            settings=settings,
        )
        columns = (
            f"'{method}' AS split_method",
            "row_id",
            "is_fraud AS label",
            "split",
        )
        return run.held_out.selectExpr(
            *columns, "fraud_probability", "predicted_label"
        ).unionByName(
            run.rows.where("split = 'train'").selectExpr(*columns),
            allowMissingColumns=True,
        )

    return reduce(DataFrame.union, map(train_with_split, training.SPLIT_METHODS))


def card_diagnostics(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Return the data for the card model's four diagnostic charts."""
    folder = output or new_output_path(spark, "card-charts")
    return diagnostics.diagnose_cards(
        spark, load_cards(spark, data_dir), folder, settings
    )


def card_benchmark(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = backtesting.BENCHMARK_TRAINING,
    output: str | None = None,
) -> DataFrame:
    """Benchmark the three models on the time-based test set of card payments."""
    folder = output or new_output_path(spark, "card-benchmark")
    return backtesting.benchmark_cards(
        spark, load_cards(spark, data_dir), folder, settings
    )


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "transactions")
