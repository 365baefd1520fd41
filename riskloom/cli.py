"""Command-line interface with one subcommand per batch job."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from riskloom.functions.risk import DEFAULT_POLICY, RiskPolicy
from riskloom.models.detectors import (
    CardDetector,
    Detector,
    PaymentDetector,
    TableDetector,
)
from riskloom.models.training_settings import DEFAULT_TRAINING, TrainingSettings
from riskloom.plans import backtesting, detection, diagnostics, ingestion, training
from riskloom.runtime import build_session, scratch_scope
from riskloom.sources.folders import list_committed_paths, read_published
from riskloom.sources.readers import (
    Files,
    read_raw_source,
    read_feedback,
    detect_source_layout,
)
from riskloom.sources.uploads import CARD_LAYOUT

Arguments = argparse.Namespace

_SCORING_REPORT_TABLES = ("score_statistics", "alert_summary", "top_alerts")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its main tables. Return 1 on invalid input or configuration."""
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"riskloom {arguments.command}"
    )
    arguments.data = Files(
        arguments.data, arguments.quoted_line_breaks, arguments.output
    )
    try:
        with scratch_scope():
            arguments.job(spark, arguments)
    except (FileNotFoundError, ValueError) as error:
        print(f"riskloom {arguments.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Sort a landing folder of mixed CSV files into typed payment and card tables."""
    raw_df = read_raw_source(spark, arguments.data)
    ingestion.ingest_payment_files(spark, raw_df, f"{arguments.output}/payments")
    ingestion.ingest_card_files(spark, raw_df, f"{arguments.output}/cards")
    _show_tables(
        spark, arguments.output, "payments/class_balance", "cards/class_balance"
    )


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Train and save a model on payments, on card payments, or on the named columns of a table."""
    if arguments.features:
        options = ("features", "label", "split_method", "time_column")
        job = partial(
            training.train_custom_model, **{n: getattr(arguments, n) for n in options}
        )
    elif _is_card_source(spark, arguments):
        job = training.train_card_model
    else:
        job = training.train_payment_model
    job(
        spark,
        arguments.data,
        arguments.output,
        settings=_build_training_settings(arguments),
    )
    tables = (
        "class_balance",
        "oversampling",
        "metrics",
        "class_report",
        "cross_validation",
    )
    _show_tables(spark, f"{arguments.output}/report", *tables)


def _score(spark: SparkSession, arguments: Arguments) -> None:
    """Score rows with a saved model of any kind. Payments also get reasons and raise alerts."""
    jobs = {
        PaymentDetector: detection.score_and_alert,
        CardDetector: detection.score_cards,
        TableDetector: detection.score_table,
    }
    job = jobs[Detector.kind_in(spark, arguments.model)]
    job(
        spark,
        arguments.data,
        arguments.model,
        arguments.output,
        _build_risk_policy(arguments),
    )
    _show_tables(spark, arguments.output, *_SCORING_REPORT_TABLES)


def _feed(spark: SparkSession, arguments: Arguments) -> None:
    """Score payment CSV files that may lack any column, each file as its own batch."""
    policy = _build_risk_policy(arguments)
    detection.score_feed(
        spark, arguments.data, arguments.model, arguments.output, policy
    )
    _show_tables(spark, arguments.output, *_SCORING_REPORT_TABLES)


def _store(spark: SparkSession, arguments: Arguments) -> None:
    """Score payments into the lasting history and alert store in the output folder."""
    feedback = None
    if arguments.feedback:
        feedback = read_feedback(
            spark, Files(arguments.feedback, arguments.quoted_line_breaks)
        )
    detection.score_into_store(
        spark,
        arguments.data,
        arguments.model,
        arguments.output,
        _build_risk_policy(arguments),
        feedback,
    )
    _show_tables(spark, f"{arguments.output}/report", *_SCORING_REPORT_TABLES)


def _detect(spark: SparkSession, arguments: Arguments) -> None:
    """Train on labelled payments, then score all of them and raise alerts."""
    policy = _build_risk_policy(arguments)
    detection.detect_end_to_end(
        spark,
        arguments.data,
        arguments.output,
        _build_training_settings(arguments),
        policy,
        arguments.charts,
    )
    _show_tables(
        spark,
        arguments.output,
        "report/metrics",
        "spot_check/top_scored",
        "alert_summary",
    )


def _diagnose(spark: SparkSession, arguments: Arguments) -> None:
    """Train a model and write the tables behind its diagnostic charts."""
    is_card_source = _is_card_source(spark, arguments)
    job = (
        diagnostics.diagnose_cards if is_card_source else diagnostics.diagnose_payments
    )
    job(spark, arguments.data, arguments.output, _build_training_settings(arguments))
    _show_tables(spark, arguments.output, "confusion", "importance")


def _backtest(spark: SparkSession, arguments: Arguments) -> None:
    """Test the payment model on payments later than all it was fitted on."""
    backtesting.backtest_payments(
        spark, arguments.data, arguments.output, _build_training_settings(arguments)
    )
    _show_tables(spark, arguments.output, "class_balance", "metrics")


def _benchmark(spark: SparkSession, arguments: Arguments) -> None:
    """Compare the supervised, the unsupervised and the blended model on card payments."""
    backtesting.benchmark_cards(
        spark, arguments.data, arguments.output, _build_training_settings(arguments)
    )
    _show_tables(spark, arguments.output, "class_balance", "comparison")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Payment fraud jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add(
        name: str, job: Callable[[SparkSession, Arguments], None]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument(
            "--data", required=True, help="CSV or Parquet path, or a table name"
        )
        command.add_argument("--output", required=True, help="folder for the results")
        command.add_argument(
            "--quoted-line-breaks",
            action="store_true",
            help="CSV fields may run across lines",
        )
        command.set_defaults(job=job)
        return command

    add("ingest", _ingest)
    train = add("train", _train)
    score = add("score", _score)
    detect = add("detect", _detect)
    diagnose = add("diagnose", _diagnose)
    backtest = add("backtest", _backtest)
    benchmark = add("benchmark", _benchmark)
    feed = add("feed", _feed)
    store = add("store", _store)

    for command in (train, detect, diagnose, backtest, benchmark):
        command.add_argument(
            "--trees", type=int, default=DEFAULT_TRAINING.trees, help="per forest"
        )
        command.add_argument("--seed", type=int, default=DEFAULT_TRAINING.seed)
        command.add_argument(
            "--test-share", type=float, default=DEFAULT_TRAINING.test_share
        )
        command.add_argument(
            "--contamination", type=float, default=DEFAULT_TRAINING.contamination
        )
        command.add_argument(
            "--most-rows",
            type=int,
            default=DEFAULT_TRAINING.most_rows,
            help="grow the random forest on a sample of about this many rows if there are more",
        )
        command.add_argument(
            "--balance-classes",
            action=argparse.BooleanOptionalAction,
            default=DEFAULT_TRAINING.balance_classes,
            help="give both classes the same total weight",
        )
        command.add_argument(
            "--oversample",
            action=argparse.BooleanOptionalAction,
            default=command is benchmark,
            help="balance the training side with synthetic frauds",
        )
        command.add_argument(
            "--exact-neighbours",
            action=argparse.BooleanOptionalAction,
            default=DEFAULT_TRAINING.exact_neighbours,
            help="oversample between exact nearest frauds; turn off for millions of frauds",
        )
        command.set_defaults(folds=DEFAULT_TRAINING.folds)
    for command in (train, detect):
        command.add_argument(
            "--folds", type=int, help="cross-validation folds; 0 skips it"
        )
    for command in (score, feed, store, detect):
        command.add_argument(
            "--threshold",
            type=float,
            default=DEFAULT_POLICY.alert_threshold,
            help="the lowest hybrid score that raises an alert",
        )
    for command in (score, feed, store):
        command.add_argument("--model", required=True, help="folder of a saved model")
    store.add_argument(
        "--feedback", help="analysts' updates to merge, given like the data"
    )
    custom_group = train.add_argument_group("to train on any table")
    custom_group.add_argument(
        "--features", nargs="+", help="the columns to use as they are"
    )
    custom_group.add_argument(
        "--label", default="is_fraud", help="the column that holds 0 or 1"
    )
    custom_group.add_argument(
        "--split-method", choices=training.SPLIT_METHODS, default=training.STRATIFIED
    )
    custom_group.add_argument("--time-column", help="what a temporal split goes by")
    detect.add_argument(
        "--charts", action="store_true", help="also write the chart tables"
    )
    return parser


def _build_training_settings(arguments: Arguments) -> TrainingSettings:
    setting_names = vars(arguments).keys() & vars(DEFAULT_TRAINING).keys()
    return TrainingSettings(
        **{name: getattr(arguments, name) for name in setting_names}
    )


def _build_risk_policy(arguments: Arguments) -> RiskPolicy:
    return RiskPolicy(alert_threshold=arguments.threshold)


def _is_card_source(spark: SparkSession, arguments: Arguments) -> bool:
    return detect_source_layout(spark, arguments.data) == CARD_LAYOUT.name


def _show_tables(spark: SparkSession, folder: str, *table_names: str) -> None:
    for name in table_names:
        if list_committed_paths(spark, f"{folder}/{name}"):
            print(name)
            read_published(spark, folder, name).show(truncate=False)
