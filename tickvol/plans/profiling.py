"""Table compaction jobs: profile, sentinel fill, integral detection and narrow types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.operators import profile as P
from tickvol.session import new_work_dir
from tickvol.sources.tables import Dataset


def _plan_rows(df: DataFrame) -> list[dict]:
    """The narrowing plan, one small row per column, as plain values."""
    return [r.asDict() for r in P.narrow_plan(P.column_profile(df)).collect()]


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and missing or non-finite values of every column of the snapshot table."""
    return P.profile_columns(P.column_profile(Dataset(spark, data_dir).book_train()))


def sentinel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade table with missing numeric values replaced by the column minimum minus one."""
    trades = Dataset(spark, data_dir).trades()
    return P.sentinel_fill(trades, _plan_rows(trades))


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    ds = Dataset(spark, data_dir)
    return {"book_train": ds.book_train(), "trade_train": ds.trades()}


def detect_integral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each numeric column of the book and trade tables holds only whole numbers."""
    out = None
    for name, df in _tables(spark, data_dir).items():
        part = P.detect_integral(P.column_profile(df)).select(F.lit(name).alias("table"), "column", "integral")
        out = part if out is None else out.unionByName(part)
    return out


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest Spark type of each numeric column after the sentinel fill."""
    out = None
    for name, df in _tables(spark, data_dir).items():
        part = P.narrow_plan(P.column_profile(df)).select(F.lit(name).alias("table"), "column", "spark_type", "flagged")
        out = part if out is None else out.unionByName(part)
    return out


def compact_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes the compact copy of the trade table and returns the per-column plan."""
    trades = Dataset(spark, data_dir).trades()
    plan = _plan_rows(trades)
    out_path = out_path or f"{new_work_dir(spark, 'compact')}/trade_train.parquet"
    P.compact(trades, plan).write.mode("errorifexists").parquet(out_path)
    rows = [(r["column"], r["spark_type"], bool(r["flagged"]), int(r["n_filled"])) for r in plan]
    return spark.createDataFrame(rows, "column string, spark_type string, flagged boolean, n_filled bigint")
