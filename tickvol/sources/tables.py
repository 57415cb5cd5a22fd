"""Scans of the input tables with declared schemas.

A dataset folder holds one Parquet table per name (``book_train.parquet``,
``book_test.parquet``, ``trade_train.parquet``, ``targets.parquet``). Every
scan checks the stored types against the declared schema and fails on a
mismatch instead of casting silently, keeps every stored row (repeats and
late rows too) and turns NaN in double columns into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvol import schemas
from tickvol.functions.prices import nan_to_null
from tickvol.session import path_exists


class SchemaMismatch(ValueError):
    """A stored column is missing or has another type than declared."""


def table_path(data_dir: str, name: str) -> str:
    """Path of the named table inside a dataset folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its declared type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name} is missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def normalise_nan(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every floating-point column."""
    cols = [
        nan_to_null(f.name).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else f.name
        for f in df.schema.fields
    ]
    return df.select(*cols)


def with_sequence(book: DataFrame) -> DataFrame:
    """A book read from files without ``seq`` gets each row's place in its file instead."""
    return book if "seq" in book.columns else book.withColumn("seq", F.col("_metadata.row_index"))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, check it against ``schema`` and keep the declared columns."""
    df = spark.read.parquet(path)
    df = with_sequence(df) if "seq" in schema.names else df
    check_schema(df.schema, schema, path)
    return normalise_nan(df.select(*[f.name for f in schema.fields]))


def scan_book(spark: SparkSession, path: str) -> DataFrame:
    """Order-book snapshots with the declared schema; NaN prices become NULL."""
    return scan_parquet(spark, path, schemas.BOOK)


def scan_trades(spark: SparkSession, path: str) -> DataFrame:
    """The whole trade table with the declared schema; NaN prices become NULL."""
    return scan_parquet(spark, path, schemas.TRADES)


def scan_targets(spark: SparkSession, path: str) -> DataFrame:
    """The label table with the declared schema; NaN targets become NULL."""
    return scan_parquet(spark, path, schemas.LABELS)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV with a header that must name the declared columns in order.

    ``enforceSchema=False`` makes Spark check every file's header against the
    schema and fail on a mismatch instead of reading columns by position.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """The label file: ``stock_id,time_id,target`` with a header; an empty target is NULL."""
    return normalise_nan(read_csv(spark, path, schemas.LABELS))


class Dataset:
    """The tables of one dataset folder.

    Books may be stored as one folder per stock and without ``seq``; labels may be the CSV
    file ``train.csv`` instead of the table ``targets.parquet``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def book_train(self) -> DataFrame:
        return scan_book(self.spark, self.path("book_train"))

    def book_test(self) -> DataFrame:
        return scan_book(self.spark, self.path("book_test"))

    def trades(self) -> DataFrame:
        return scan_trades(self.spark, self.path("trade_train"))

    def labels_path(self) -> str:
        table, file = self.path("targets"), f"{self.data_dir}/train.csv"
        return file if not path_exists(self.spark, table) and path_exists(self.spark, file) else table

    def targets(self) -> DataFrame:
        path = self.labels_path()
        return read_labels_csv(self.spark, path) if path.endswith(".csv") else scan_targets(self.spark, path)

    def training_inputs(self) -> list[str]:
        """Paths of everything that the training table is made from."""
        return [self.path("book_train"), self.path("trade_train"), self.labels_path()]
