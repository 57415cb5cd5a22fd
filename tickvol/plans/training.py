"""Training-table jobs: labels, trades, the training table and its splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.operators import book as B
from tickvol.operators import labels as L
from tickvol.operators import splits as S
from tickvol.plans.features import build_features, write_table
from tickvol.session import complete_table, files_fingerprint, new_run, new_work_dir, shared_dir
from tickvol.sources.tables import Dataset


def build_training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, scope: str = "stock"
) -> DataFrame:
    """Builds the features and the training table once and stores both as Parquet.

    Every training job reads the stored table, so the features are computed
    once per run and the fits never recompute the book's lineage. ``scope``
    chooses whether returns cross bucket boundaries (see book_features).
    """
    out_dir = out_dir or new_work_dir(spark, "training")
    ds = Dataset(spark, data_dir)
    features = build_features(spark, ds.book_train(), f"{out_dir}/features.parquet", scope=scope)
    table = L.training_table(features, ds.trades(), ds.targets())
    return write_table(table, f"{out_dir}/training_table.parquet")


def shared_training_table(spark: SparkSession, data_dir: str, scope: str = "stock") -> DataFrame:
    """The stored training table of these inputs, built by the first job that asks for it."""
    ds = Dataset(spark, data_dir)
    inputs = files_fingerprint(spark, ds.training_inputs())
    store = f"{shared_dir(spark)}/training-{inputs}-{scope}"
    found = complete_table(spark, store, "training_table.parquet")
    return spark.read.parquet(found) if found else build_training_table(spark, data_dir, new_run(store), scope)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket features joined to labelled trades, one row per trade."""
    return shared_training_table(spark, data_dir)


def training_table_bucket_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled bucket with trades, with its trade count."""
    ds = Dataset(spark, data_dir)
    return L.training_table_bucket_grain(B.book_features(ds.book_train()), ds.trades(), ds.targets())


def label_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of a labelled bucket with its label."""
    ds = Dataset(spark, data_dir)
    return L.label_trades(ds.trades(), ds.targets()).select(
        "stock_id", "time_id", "seconds_in_bucket", "price", "size", "order_count", "target"
    )


def join_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored features table joined to labelled trades, one row per trade.

    Trades are counted per bucket before they meet the labels (Spark cannot
    move an aggregate below a join), so no trade-grain row is shuffled; the
    rows are the same as joining every labelled trade.
    """
    ds = Dataset(spark, data_dir)
    features = build_features(spark, ds.book_train())
    return L.training_table(features, ds.trades(), ds.targets())


def bucket_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and traded volume per bucket."""
    return L.bucket_trade_counts(Dataset(spark, data_dir).trades())


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How buckets match across snapshots, trades and labels."""
    ds = Dataset(spark, data_dir)
    return L.label_coverage(ds.book_train(), ds.trades(), ds.targets())


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return L.training_table(B.book_features(ds.book_train()), ds.trades(), ds.targets())


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible shuffled 70/30 split of the training rows."""
    return S.holdout_split(_table(spark, data_dir)).select("stock_id", "time_id", "dup", "is_test")


def shuffle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five independent shuffled 80/20 splits of the training rows."""
    out = S.shuffle_split(_table(spark, data_dir))
    return out.select("stock_id", "time_id", "dup", F.col("split_id").cast("int"), "is_test")


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled assignment of the training rows to five disjoint folds."""
    return S.kfold_split(_table(spark, data_dir)).select("stock_id", "time_id", "dup", "fold")


def select_fold(spark: SparkSession, data_dir: str, k: int = 0) -> DataFrame:
    """Train and test roles of one fold of the k-fold split."""
    out = S.select_fold(S.kfold_split(_table(spark, data_dir)), k)
    return out.select("stock_id", "time_id", "dup", "role")


def tail_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation on the last 30% of training rows in stock then bucket order."""
    out = S.tail_split(shared_training_table(spark, data_dir))
    return out.select("stock_id", "time_id", "dup", "is_validation")


def bucket_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free 70/30 split of labelled buckets."""
    out = S.bucket_holdout_split(training_table_bucket_grain(spark, data_dir))
    return out.select("stock_id", "time_id", "is_test")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows as a feature list ``[vol, vol2]`` and a label."""
    t = _table(spark, data_dir)
    return t.select("stock_id", "time_id", "dup", F.array("vol", "vol2").alias("features"), F.col("target").alias("label"))
