"""Training and batch-scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import model as M
from cardwatch.operators import payments as P
from cardwatch.plans.tables import table
from cardwatch.schemas import PAYMENT_COLUMNS
from cardwatch.session import fresh_folder

TRAINING_INPUT = [
    "trx_id", "trx_datetime", "client_id", "terminal_id", "trx_amount", "trx_seconds", "is_fraud", "on_weekend", "on_night",
]


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    # the simulator-only columns (day number, scenario) are never trained on
    return table(spark, tables_dir, "training_history").select(*TRAINING_INPUT)


def run_assemble_features(
    spark: SparkSession, tables_dir: str, features: list[str] | None = None, quarantine: str | None = None
) -> DataFrame:
    """Feature vectors of the training rows; rows with a null feature are stored in ``quarantine``."""
    assembled, incomplete = M.assemble_features(_training(spark, tables_dir), features)
    incomplete.write.mode("overwrite").parquet(quarantine or fresh_folder(spark, "incomplete-rows"))
    return M.features_as_array(assembled.select("trx_id", "features"))


def run_fit_logistic(spark: SparkSession, tables_dir: str, features: list[str] | None = None) -> DataFrame:
    """Coefficients of the unregularised logistic fit and the number of rows fitted."""
    model, fitted, _rejected = M.fit_logistic(_training(spark, tables_dir), features)
    return M.coefficients_frame(model, fitted.count())


def train_fraud_model(
    spark: SparkSession, tables_dir: str, model_dir: str, features: list[str] | None = None
) -> tuple[object, DataFrame]:
    """Fit on the labelled history, save the model to ``model_dir``; returns the model and rejected rows."""
    model, _fitted, rejected = M.fit_logistic(_training(spark, tables_dir), features)
    M.save_model(model, model_dir)
    return model, rejected


def run_train_fraud_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None, features: list[str] | None = None) -> DataFrame:
    """Train and save the model, then score the training rows with the saved model."""
    model_dir = model_dir or fresh_folder(spark, "fraud-model")
    _model, rejected = train_fraud_model(spark, tables_dir, model_dir, features)
    rejected.select("trx_id").write.mode("overwrite").parquet(f"{model_dir}-rejected")
    saved = M.load_model(model_dir)
    rows, _bad = M.split_complete(_training(spark, tables_dir), M.model_features(saved))
    return M.score(saved, rows).select("trx_id", "probability", "prediction")


def run_score_batch(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the distinct payments with the model fitted on the labelled history."""
    model_dir = model_dir or fresh_folder(spark, "fraud-model")
    train_fraud_model(spark, tables_dir, model_dir)
    model = M.load_model(model_dir)
    payments = P.distinct_payments(table(spark, tables_dir, "payments").select(*PAYMENT_COLUMNS))
    rows = payments.where(F.col("trx_amount").isNotNull())
    return M.score(model, rows).select("payment_id", "probability", "prediction")
