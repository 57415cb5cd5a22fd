"""Labels, trades and the training table.

The training table has one row per labelled trade: a bucket repeats once per
trade. Rather than joining every trade row to the features, trades are first
counted per bucket (a map-side partial aggregate, so only one row per bucket
and task is shuffled); the joins then run at bucket grain and the trade-grain
rows are generated last with ``explode(sequence(1, n_trades))``, which needs no
shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["stock_id", "time_id"]


def distinct_labels(targets: DataFrame) -> DataFrame:
    """One label per bucket: rows with a non-NULL target, repeated rows once."""
    labelled = targets.where(F.col("target").isNotNull())
    return labelled.groupBy(*KEYS).agg(F.first("target").alias("target"))


def bucket_trade_counts(trades: DataFrame) -> DataFrame:
    """Trades per bucket (repeated rows each count) and their total size as BIGINT."""
    return trades.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.coalesce(F.sum(F.col("size").cast("long")), F.lit(0)).cast("long").alias("volume"),
    )


def label_trades(trades: DataFrame, targets: DataFrame) -> DataFrame:
    """Every trade row (repeats kept) of a labelled bucket, with its ``target``."""
    return trades.join(distinct_labels(targets), KEYS, "inner")


def training_table_bucket_grain(features: DataFrame, trades: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per bucket with features, a label and at least one trade, with ``n_trades``."""
    counts = trades.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_trades"))
    out = features.join(distinct_labels(targets), KEYS, "inner").join(counts, KEYS, "inner")
    return out.select("time_id", "stock_id", "vol", "vol2", "row_id", "target", "n_trades")


def expand_trades(bucket_grain: DataFrame) -> DataFrame:
    """Trade-grain rows from a bucket-grain table: each bucket ``n_trades`` times with ``dup`` 1..n."""
    out = bucket_grain.withColumn("dup", F.explode(F.sequence(F.lit(1), F.col("n_trades").cast("int"))))
    return out.select("time_id", "stock_id", "vol", "vol2", "row_id", "target", "dup")


def training_table(features: DataFrame, trades: DataFrame, targets: DataFrame) -> DataFrame:
    """Features joined to labelled trades: one row per trade, ``dup`` numbering a bucket's trades."""
    return expand_trades(training_table_bucket_grain(features, trades, targets))


def join_features_labels(features: DataFrame, labelled_trades: DataFrame) -> DataFrame:
    """A stored features table joined to labelled trades, one row per trade with ``dup``."""
    per_bucket = labelled_trades.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_trades"), F.first("target").alias("target")
    )
    out = features.join(per_bucket, KEYS, "inner")
    return expand_trades(out.select("time_id", "stock_id", "vol", "vol2", "row_id", "target", "n_trades"))


def label_coverage(book: DataFrame, trades: DataFrame, targets: DataFrame) -> DataFrame:
    """How buckets match across snapshots, trades and labels, in one row of counts.

    The three key sets are stacked with presence flags and grouped once by
    bucket (partial aggregation on every task, so one small shuffle), instead
    of joining distinct key sets.
    """
    flags = ["in_book", "in_trades", "in_targets", "labelled"]

    def tagged(df: DataFrame, **on) -> DataFrame:
        return df.select(*KEYS, *[(on.get(f, F.lit(False))).alias(f) for f in flags])

    stacked = (
        tagged(book, in_book=F.lit(True))
        .unionByName(tagged(trades, in_trades=F.lit(True)))
        .unionByName(tagged(targets, in_targets=F.lit(True), labelled=F.col("target").isNotNull()))
    )
    per_bucket = stacked.groupBy(*KEYS).agg(*[F.max(f).alias(f) for f in flags])
    in_b, in_t, in_l = F.col("in_book"), F.col("in_trades"), F.col("labelled")
    null_only = F.col("in_targets") & ~F.col("labelled")

    def n(cond):
        return F.count_if(cond).cast("long")

    return per_bucket.agg(
        n(in_b).alias("book_buckets"),
        n(in_t).alias("trade_buckets"),
        n(in_l).alias("label_buckets"),
        n(in_b & in_t & in_l).alias("trained"),
        n(in_b & ~in_l).alias("book_no_label"),
        n(in_b & ~in_t).alias("book_no_trade"),
        n(in_l & ~in_b).alias("label_no_book"),
        n(in_t & ~in_b).alias("trade_no_book"),
        n(null_only).alias("null_labels"),
    )
