"""Feature jobs over a dataset folder: snapshot-level tables and bucket features.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds the Parquet
tables ``book_train``, ``book_test``, ``trade_train`` and ``targets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.functions.prices import row_id as bucket_name
from tickvol.operators import book as B
from tickvol.operators import drift
from tickvol.session import matching_paths, new_work_dir
from tickvol.sources.sinks import read_book_by_stock
from tickvol.sources.tables import Dataset


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet and returns the stored table, cutting the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_features(spark: SparkSession, book: DataFrame, out_path: str | None = None, scope: str = "stock") -> DataFrame:
    """Computes bucket features of a book and stores them as the features table.

    Rows are sorted by stock and bucket within each written file (a local
    sort, no shuffle), so Parquet row-group statistics let later reads of one
    stock or one time range skip the rest.
    """
    out_path = out_path or f"{new_work_dir(spark, 'features')}/features.parquet"
    features = B.book_features(book, scope=scope).sortWithinPartitions("stock_id", "time_id")
    return write_table(features, out_path)


def book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One realized-volatility row per (stock, bucket) of the training book, stored as Parquet."""
    return build_features(spark, Dataset(spark, data_dir).book_train())


def book_features_bucket_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket features whose returns never span two buckets."""
    return B.book_features(Dataset(spark, data_dir).book_train(), scope="bucket")


def test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the unseen test book, by the same rules; the training book plays no part."""
    return B.book_features(Dataset(spark, data_dir).book_test())


def scan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training book with its declared schema, every stored row kept."""
    return Dataset(spark, data_dir).book_train()


def scan_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade table with its declared schema, every stored row kept."""
    return Dataset(spark, data_dir).trades()


def enrich_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot with WAPs, log returns and its bucket's volatilities."""
    return B.enrich_book(Dataset(spark, data_dir).book_train())


def wap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both levels' weighted average price for every snapshot."""
    w = B.with_wap(Dataset(spark, data_dir).book_train())
    return w.select("stock_id", "time_id", "seconds_in_bucket", "seq", "wap1", "wap2")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot table with every NULL and NaN replaced by 0."""
    return B.fill_missing(Dataset(spark, data_dir).book_train())


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched snapshot table reduced to keys and volatilities: a bucket's row once per snapshot."""
    return B.snapshot_volatilities(Dataset(spark, data_dir).book_train())


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text key of every bucket of the training book."""
    buckets = Dataset(spark, data_dir).book_train().select("stock_id", "time_id").distinct()
    return buckets.withColumn("row_id", bucket_name())


def _returns(spark: SparkSession, data_dir: str, scope: str) -> DataFrame:
    r = B.log_returns(Dataset(spark, data_dir).book_train(), scope=scope)
    return r.select("stock_id", "time_id", "seconds_in_bucket", "seq", "log_return1", "log_return2")


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-snapshot log returns of both WAPs, crossing bucket boundaries."""
    return _returns(spark, data_dir, "stock")


def log_return_bucket_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-snapshot log returns measured only within each bucket."""
    return _returns(spark, data_dir, "bucket")


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized volatility of both levels per bucket."""
    return B.book_features(Dataset(spark, data_dir).book_train()).select("stock_id", "time_id", "vol", "vol2")


def attach_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot with its own bucket's two volatilities.

    The volatility is a window sum over the bucket's rows, which are already
    partitioned by bucket for their returns, so no join back is needed.
    """
    out = B.enrich_book(Dataset(spark, data_dir).book_train())
    return out.select("stock_id", "time_id", "seconds_in_bucket", "seq", "vol", "vol2")


def bucket_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each snapshot column per bucket, with the bucket's volatilities."""
    book = Dataset(spark, data_dir).book_train()
    return B.bucket_mean(book, B.book_features(book))


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows numbered in stock then bucket order."""
    return B.order_features(B.book_features(Dataset(spark, data_dir).book_train()))


def book_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-stock quality report: repeats and rows with an undefined WAP."""
    return B.book_validation(Dataset(spark, data_dir).book_train())


def test_book_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-stock quality report of the test snapshot feed, checked before its buckets are scored."""
    return B.book_validation(Dataset(spark, data_dir).book_test())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the test buckets' volatilities have moved from the training buckets', per stock and overall."""
    ds = Dataset(spark, data_dir)
    return drift.feature_drift(B.book_features(ds.book_train()), B.book_features(ds.book_test()))


def stacked_stock_features(spark: SparkSession, root: str, branches: int = 8) -> DataFrame:
    """Features of a book in per-stock folders, computed for one range of stocks at a time and stacked.

    The plan has the same size for any number of stocks: each of its ``branches`` reads the
    folders of one range of stock ids, and every stock falls into one of them.
    """
    stocks = sorted(int(path.rsplit("=", 1)[1]) for path in matching_paths(spark, f"{root}/stock_id=*"))
    book = read_book_by_stock(spark, root) if stocks else None
    starts = sorted({len(stocks) * i // branches for i in range(branches)}) if stocks else []
    ranges = [(stocks[a], stocks[b - 1]) for a, b in zip(starts, [*starts[1:], len(stocks)])]
    return B.union_stocks([B.book_features(book.where(F.col("stock_id").between(*r)), materialize=False) for r in ranges])
