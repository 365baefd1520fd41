"""Payment fraud detection on Apache Spark: features, models, scoring, alerts and evaluation."""

from riskloom.errors import ConflictingBatchError, MissingColumnsError, NotFittedError
from riskloom.functions.risk import RiskPolicy
from riskloom.models.card_features import CardFeatures
from riskloom.models.detectors import CardDetector, PaymentDetector, TableDetector
from riskloom.models.payment_features import PaymentFeatures
from riskloom.models.training_settings import TrainingSettings
from riskloom.plans.backtesting import backtest_payments, benchmark_cards
from riskloom.plans.detection import (
    detect_end_to_end,
    score_and_alert,
    score_cards,
    score_feed,
    score_into_store,
    score_table,
)
from riskloom.plans.diagnostics import diagnose_cards, diagnose_payments
from riskloom.plans.ingestion import ingest_card_files, ingest_payment_files
from riskloom.plans.training import (
    train_card_model,
    train_custom_model,
    train_payment_model,
)
from riskloom.runtime import build_session, scratch_scope
from riskloom.sources.folders import read_published
from riskloom.sources.readers import Files, read_cards, read_payments
from riskloom.sources.stores import AlertStore, ScoreHistory

__all__ = [
    "AlertStore",
    "CardDetector",
    "CardFeatures",
    "ConflictingBatchError",
    "Files",
    "MissingColumnsError",
    "NotFittedError",
    "PaymentDetector",
    "PaymentFeatures",
    "RiskPolicy",
    "ScoreHistory",
    "TableDetector",
    "TrainingSettings",
    "backtest_payments",
    "benchmark_cards",
    "build_session",
    "detect_end_to_end",
    "diagnose_cards",
    "diagnose_payments",
    "ingest_card_files",
    "ingest_payment_files",
    "read_cards",
    "read_payments",
    "read_published",
    "score_and_alert",
    "score_cards",
    "score_feed",
    "score_into_store",
    "score_table",
    "scratch_scope",
    "train_card_model",
    "train_custom_model",
    "train_payment_model",
]
