"""Backtest of the forecasts over time: fit on earlier windows, test on the next block of windows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.ml.boosting import BoostingParams, fit_rounds
from tickvol.ml.linear import expanding_fits
from tickvol.ml.rows import WEIGHT, collapse_rows
from tickvol.operators.splits import block_of, time_blocks
from tickvol.plans.features import write_table
from tickvol.plans.training import shared_training_table
from tickvol.schemas import FEATURE_COLUMNS
from tickvol.session import new_work_dir

N_BLOCKS = 5
ROUNDS = 50
FORECASTS = ("naive", "linear", "boosted")


def _linear_forecast(fits: dict[int, tuple[list[float], float]]) -> Column:
    """Each row's prediction by the fit of its own block."""
    forecast = F.lit(None).cast("double")
    for number, (slopes, intercept) in fits.items():
        value = sum((F.col(c) * s for c, s in zip(FEATURE_COLUMNS, slopes)), F.lit(intercept))
        forecast = F.when(F.col("block") == number, value).otherwise(forecast)
    return forecast


def _errors(name: str) -> list[Column]:
    """Mean squared error over all rows, and root mean squared percentage error over those with a label other than 0."""
    y, w = F.col("target"), F.col(WEIGHT)
    gap = F.col(name) - y
    relative = F.when(y != 0, w * F.pow(gap / F.when(y != 0, y), 2))
    return [
        (F.sum(w * gap * gap) / F.sum(w)).alias(f"{name}_mse"),
        F.sqrt(F.sum(relative) / F.sum(F.when(y != 0, w))).alias(f"{name}_rmspe"),
    ]


def forecast_blocks(rows: DataFrame, firsts: dict[int, int], params: BoostingParams, rounds: int) -> DataFrame:
    """Every row behind the first block with the three forecasts of models fitted to all earlier blocks.

    ``rows`` are weighted rows with their ``block``. All linear fits come from one pass; the
    boosted ones run side by side, each on the blocks before its own.
    """
    tested = [number for number in firsts if number != min(firsts)]
    linear = _linear_forecast(expanding_fits(rows, "block", WEIGHT))

    def boosted(number: int) -> DataFrame:
        model = fit_rounds(rows.where(F.col("block") < number), params, rounds)
        return model.transform(rows.where(F.col("block") == number)).select(*rows.columns, F.col("prediction").alias("boosted"))

    with ThreadPoolExecutor(max_workers=len(tested)) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(boosted, tested))
    return scored.withColumns({"naive": F.col("vol"), "linear": linear})


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, n_blocks: int = N_BLOCKS, params: BoostingParams = BoostingParams(), rounds: int = ROUNDS
) -> DataFrame:
    """Errors of the naive, linear and boosted forecasts on each block of windows, learned from the windows before it.

    A shuffled split tests on windows that lie between those of the training rows; here every
    window of a fit lies before every window of its test. Percentage errors leave out rows with
    label 0, which would make them infinite.
    """
    table = shared_training_table(spark, data_dir)
    firsts = time_blocks(table, n_blocks)
    weighted = collapse_rows(table).withColumn("block", block_of(F.col("time_id"), firsts))
    rows = write_table(weighted, f"{new_work_dir(spark, 'backtest')}/rows.parquet")
    sizes = {r["block"]: int(r["n"]) for r in rows.groupBy("block").agg(F.sum(WEIGHT).alias("n")).collect()}
    columns = ["block", "first_time_id", "n_train", "n_test", *(f"{f}_{e}" for e in ("mse", "rmspe") for f in FORECASTS)]
    if len(firsts) < 2:
        kinds = {"block": "int", "first_time_id": "int", "n_train": "long", "n_test": "long"}
        return spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'double')}" for c in columns))
    before = F.lit(0)
    for number in firsts:
        before = F.when(F.col("block") == number, sum(n for b, n in sizes.items() if b < number)).otherwise(before)
    scored = forecast_blocks(rows, firsts, params, rounds).groupBy("block").agg(
        F.min("time_id").alias("first_time_id"), F.sum(WEIGHT).cast("long").alias("n_test"), *[e for f in FORECASTS for e in _errors(f)]
    )
    return scored.withColumn("n_train", before.cast("long")).select(*columns)
