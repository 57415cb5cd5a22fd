"""Linear baseline jobs: fit, validate on the tail of the rows, save and score.

Fits run on one weighted row per bucket (and side of the split), which gives
exactly the least-squares optimum of the repeated trade-grain rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.ml import linear as LIN
from tickvol.ml.rows import WEIGHT, collapse_rows
from tickvol.operators import book as B
from tickvol.operators import labels as L
from tickvol.operators import splits as S
from tickvol.operators.scoring import regression_report
from tickvol.plans.features import write_table
from tickvol.plans.training import shared_training_table
from tickvol.session import new_work_dir
from tickvol.sources.sinks import append_metrics, read_predictions, write_predictions
from tickvol.sources.tables import Dataset


def fit_on_rows(rows: DataFrame) -> PipelineModel:
    """Exact least squares of ``target`` on ``vol, vol2`` over (possibly repeated) rows."""
    return LIN.fit_linear(collapse_rows(rows), weight=WEIGHT)


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients over all training rows, with the row count."""
    table = shared_training_table(spark, data_dir)
    model = fit_on_rows(table)
    return LIN.coefficients(spark, model, rows=table.count())


def weighted_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares at bucket grain with trade counts as weights."""
    ds = Dataset(spark, data_dir)
    buckets = L.training_table_bucket_grain(B.book_features(ds.book_train()), ds.trades(), ds.targets())
    stored = write_table(buckets, f"{new_work_dir(spark, 'buckets')}/training_buckets.parquet")
    model = LIN.fit_linear(stored, weight="n_trades")
    return LIN.coefficients(spark, model, rows=stored.count())


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row with the least-squares prediction."""
    table = shared_training_table(spark, data_dir)
    model = fit_on_rows(table)
    return model.transform(table).select("stock_id", "time_id", "dup", "prediction")


@dataclass
class LinearRun:
    model_path: str
    metrics_path: str
    metrics: DataFrame


def run_linear_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, valid_fraction: float = 0.3) -> LinearRun:
    """Fits on the first 70% of rows in stock then bucket order, reports both parts, saves the model."""
    out_dir = out_dir or new_work_dir(spark, "linear")
    table = shared_training_table(spark, data_dir)
    split = S.tail_split(table, valid_fraction).withColumn(
        "part", F.when(F.col("is_validation"), F.lit("validation")).otherwise(F.lit("train"))
    )
    model = fit_on_rows(split.where(F.col("part") == "train"))
    model_path = f"{out_dir}/model"
    model.write().save(model_path)
    scored = model.transform(split)
    report = regression_report(scored, group_by=["part"], metrics=["mae", "mse", "mape", "r2_epsilon"])
    metrics = report.select(
        "part", F.col("rows").cast("long"), "mae", "mse", "mape", F.col("r2_epsilon").alias("r2")
    )
    metrics_path = f"{out_dir}/metrics"
    stored = append_metrics(metrics.withColumn("job", F.lit("linear")), metrics_path)
    return LinearRun(model_path, metrics_path, stored.drop("job"))


def linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear baseline: train and validation metrics of the tail split."""
    return run_linear_job(spark, data_dir).metrics


def score_with_model(spark: SparkSession, book: DataFrame, model: PipelineModel, out_path: str) -> DataFrame:
    """Predicts every bucket of a book and writes ``row_id,target`` as CSV; returns it read back."""
    features = B.book_features(book)
    preds = model.transform(features).select("row_id", F.col("prediction").alias("target"))
    write_predictions(preds, out_path)
    return read_predictions(spark, out_path)


def forecast_with_saved(spark: SparkSession, book: DataFrame, models: dict[str, str], out_path: str) -> DataFrame:
    """Scores every bucket of a book with models saved earlier; ``models`` maps forecast names to model paths.

    The forecast named ``target`` is written as ``row_id,target`` CSV to ``out_path``.
    """
    scored = B.book_features(book)
    for name, path in models.items():
        scored = PipelineModel.load(path).transform(scored).select(*scored.columns, F.col("prediction").alias(name))
    out = write_table(scored.select("row_id", *models), f"{new_work_dir(spark, 'forecast')}/forecast.parquet")
    write_predictions(out, out_path)
    return out


def score_book_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every test bucket with the saved linear baseline and writes the predictions file."""
    run = run_linear_job(spark, data_dir)
    model = PipelineModel.load(run.model_path)
    out = f"{new_work_dir(spark, 'predictions')}/predictions.csv"
    return score_with_model(spark, Dataset(spark, data_dir).book_test(), model, out)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted linear model and of its copy loaded in a new session."""
    out_dir = new_work_dir(spark, "roundtrip")
    table = shared_training_table(spark, data_dir)
    split = S.tail_split(table)
    model = fit_on_rows(split.where(~F.col("is_validation")))
    path = f"{out_dir}/model"
    model.write().save(path)
    other = spark.newSession()
    loaded = PipelineModel.read().session(other).load(path)
    features = write_table(B.book_features(Dataset(spark, data_dir).book_test()), f"{out_dir}/test_features.parquet")
    before = model.transform(features).select("row_id", F.col("prediction").alias("before"))
    after = loaded.transform(other.read.parquet(f"{out_dir}/test_features.parquet")).select(
        "row_id", F.col("prediction").alias("after")
    )
    return before.join(after, "row_id", "inner")
