"""Sinks: prediction files, metrics and parameter tables, the per-stock book layout.

Labels and predictions travel as CSV with a header; metrics, trial and
parameter tables are Parquet tables that runs append to, so one scan compares
every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol import schemas
from tickvol.sources.tables import check_schema, normalise_nan, read_csv, with_sequence


def write_predictions(preds: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes ``row_id,target`` as CSV with a header and no index column.

    Several part files are written in parallel unless one file is asked for.
    """
    out = preds.select("row_id", "target")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", True).csv(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Reads a predictions file back as ``row_id STRING, target DOUBLE``."""
    return read_csv(spark, path, schemas.PREDICTIONS)


def write_labels_csv(labels: DataFrame, path: str) -> None:
    """Writes labels as CSV with the header ``stock_id,time_id,target``."""
    labels.select("stock_id", "time_id", "target").write.mode("errorifexists").option("header", True).csv(path)


def append_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Appends metrics rows to a stored table (earlier runs stay untouched) and returns the table."""
    metrics.write.mode("append").parquet(path)
    return metrics.sparkSession.read.parquet(path)


def write_book_by_stock(book: DataFrame, root: str, numbered: bool = True) -> None:
    """Writes a book as one folder per stock, ``stock_id=<n>``, the files lacking the column.

    Rows are dealt to the tasks by ranges of stock and bucket, so a stock gets files by its
    size, and every bucket lies in one file in the order of its snapshots. That order may
    stand for the publication number: without ``numbered`` the files lack ``seq``.
    """
    ordered = book.repartitionByRange("stock_id", "time_id").sortWithinPartitions("stock_id", "time_id", "seconds_in_bucket", "seq")
    (ordered if numbered else ordered.drop("seq")).write.mode("errorifexists").partitionBy("stock_id").parquet(root)


def read_book_by_stock(
    spark: SparkSession, root: str, stocks: list[str] | None = None, check: bool = True
) -> DataFrame:
    """Reads a per-stock book; ``stock_id`` is the integer after the last ``=`` of each folder.

    With ``stocks`` (folder paths or stock ids) only those folders are read; a missing
    one is an error. Files without ``seq`` are numbered by the place of their rows.
    ``check`` compares the stored column types with the declared ones first;
    a caller reading many stocks of one layout can check it once.
    """
    if stocks is not None and not stocks:
        raise ValueError("the list of stocks is empty")
    paths = [s if "/" in str(s) else f"{root.rstrip('/')}/stock_id={s}" for s in stocks or []] or [root]
    df = with_sequence(spark.read.option("basePath", root).parquet(*paths))
    if check:
        check_schema(df.schema, schemas.BOOK, root)
    return normalise_nan(df.select(*[f.name for f in schemas.BOOK.fields]))
