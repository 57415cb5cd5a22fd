"""How far the distribution of features has moved between two tables."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvol.schemas import FEATURE_COLUMNS

#: Ranges of values whose running counts are taken in tasks of their own.
RANGES = 200


def feature_drift(train: DataFrame, test: DataFrame, decimals: int = 12) -> DataFrame:
    """Per stock, and for all stocks together (``stock_id`` NULL), the largest gap between the distributions.

    A shift is the largest difference, over all values, between the shares of buckets up to
    that value (the two-sample Kolmogorov-Smirnov statistic); NULL if a side has no bucket.

    Equal values are counted before anything is ordered. Running counts are taken inside
    ranges of values, which continue from the totals of the ranges below, so the busiest
    stock and the row for all stocks are spread over many tasks.
    """
    sides = [df.select("stock_id", *FEATURE_COLUMNS, F.lit(i).alias("is_test")) for i, df in enumerate((train, test))]
    rows = sides[0].unionByName(sides[1])
    values = F.array(*(F.struct(F.lit(c).alias("feature"), F.round(c, decimals).alias("value")) for c in FEATURE_COLUMNS))
    counts = (
        rows.select("stock_id", "is_test", F.explode(values).alias("v")).groupBy("stock_id", "v.feature", "v.value")
        .agg(F.sum(1 - F.col("is_test")).alias("n_train"), F.sum("is_test").alias("n_test"))
    )
    groups = F.explode(F.array(F.struct(F.lit(False).alias("all"), "stock_id"), F.struct(F.lit(True).alias("all"), F.lit(0).alias("stock_id"))))
    counts = counts.select(groups.alias("g"), "feature", "value", "n_train", "n_test").groupBy("g.all", "g.stock_id", "feature", "value").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test")
    ).checkpoint()
    edges = sorted(set(counts.approxQuantile("value", [i / RANGES for i in range(1, RANGES)], 0.2 / RANGES)))
    ranges = Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol="value", outputCol="range")
    counts, group = ranges.transform(counts), ["all", "stock_id", "feature"]
    below = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    inside, whole = Window.partitionBy(*group, "range").orderBy("value"), Window.partitionBy(*group)
    sums = counts.groupBy(*group, "range").agg(F.sum("n_train").alias("a"), F.sum("n_test").alias("b")).select(
        *group, "range", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in "ab"), *(F.sum(c).over(whole).alias(f"{c}_all") for c in "ab")
    )
    running = counts.withColumns({"a": F.sum("n_train").over(inside), "b": F.sum("n_test").over(inside)}).join(sums, [*group, "range"])
    gap = F.abs(F.try_divide(F.col("a") + F.col("a_below"), "a_all") - F.try_divide(F.col("b") + F.col("b_below"), "b_all"))
    shifts = [F.max(F.when(F.col("feature") == c, gap)).alias(f"{c}_shift") for c in FEATURE_COLUMNS]
    return running.groupBy("all", "stock_id").agg(F.first("a_all").alias("train_buckets"), F.first("b_all").alias("test_buckets"), *shifts).select(
        F.when(~F.col("all"), F.col("stock_id")).alias("stock_id"), "train_buckets", "test_buckets", *(f"{c}_shift" for c in FEATURE_COLUMNS)
    )
