"""Scores of the naive forecast "next volatility equals this bucket's vol".

The persistence forecast is the yardstick every model is compared with. It is
scored on the training rows (trade grain, so a bucket counts once per trade),
per stock and overall, with every regression metric of the training jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.operators import book as B
from tickvol.operators import labels as L
from tickvol.operators.scoring import regression_report as report
from tickvol.sources.tables import Dataset


def naive_forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with ``prediction = vol``."""
    ds = Dataset(spark, data_dir)
    t = L.training_table(B.book_features(ds.book_train()), ds.trades(), ds.targets())
    return t.withColumn("prediction", F.col("vol"))


def naive_vol_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSPE of the naive forecast per stock, plus a row with stock_id NULL for all rows."""
    r = report(naive_forecast_rows(spark, data_dir), group_by=["stock_id"], with_total=True, metrics=["rmspe"])
    return r.select("stock_id", F.col("rows").cast("long"), "rmspe")


def _per_stock(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    r = report(naive_forecast_rows(spark, data_dir), group_by=["stock_id"], metrics=[metric])
    return r.select("stock_id", metric)


def rmspe(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSPE of the naive forecast per stock."""
    return _per_stock(spark, data_dir, "rmspe")


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the naive forecast per stock."""
    return _per_stock(spark, data_dir, "mae")


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the naive forecast per stock."""
    return _per_stock(spark, data_dir, "mse")


def r2_epsilon(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 with the 1e-7 denominator floor of the naive forecast per stock."""
    return _per_stock(spark, data_dir, "r2_epsilon")


def mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute percentage error of the naive forecast per stock."""
    return _per_stock(spark, data_dir, "mape")


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric of the naive forecast per stock and overall, in one pass."""
    r = report(naive_forecast_rows(spark, data_dir), group_by=["stock_id"], with_total=True)
    return r.select("stock_id", F.col("rows").cast("long"), "mae", "mse", "r2", "r2_epsilon", "rmspe", "mape")
