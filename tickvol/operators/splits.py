"""Reproducible dataset splits.

A random permutation cannot be reproduced in parallel, and ``rand`` or
``randomSplit`` change with the partitioning. Every split here is instead a
pure function of the seed and the row's key: the first 32 bits of an MD5 of
``seed:purpose:split:stock_id:time_id[:dup]`` scaled to ``[0, 1)``. The same
seed gives the same assignment on any cluster, in any file order, and the
assignment needs no shuffle at all. Shares are exact only in expectation
(binomial noise, well inside ``3 / sqrt(n)``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.operators.book import rank_by_stock_and_time

ROW_KEY = ["stock_id", "time_id", "dup"]
BUCKET_KEY = ["stock_id", "time_id"]
TWO_32 = float(2**32)


def unit_hash(seed: int, purpose: str, key_cols: list[str], split: Column | int | None = None) -> Column:
    """A uniform number in ``[0, 1)`` fixed by the seed, a purpose tag, a split index and the key."""
    parts = [F.lit(str(seed)), F.lit(purpose)]
    if split is not None:
        parts.append((split if isinstance(split, Column) else F.lit(split)).cast("string"))
    parts += [F.col(c).cast("string") for c in key_cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_32)


def holdout_split(df: DataFrame, test_size: float = 0.3, seed: int = 42, key_cols: list[str] | None = None) -> DataFrame:
    """Adds ``is_test``: a shuffled holdout with test share ``test_size``."""
    key_cols = key_cols or ROW_KEY
    return df.withColumn("is_test", unit_hash(seed, "holdout", key_cols) < F.lit(test_size))


def bucket_holdout_split(buckets: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Adds ``is_test`` from the bucket key alone, so all copies of a bucket share a side."""
    return holdout_split(buckets, test_size, seed, BUCKET_KEY)


def shuffle_split(
    df: DataFrame,
    n_splits: int = 5,
    train_size: float = 0.8,
    test_size: float = 0.2,
    seed: int = 42,
    key_cols: list[str] | None = None,
) -> DataFrame:
    """One row per (row, split) with ``split_id``, ``is_test`` and ``is_train``.

    The splits are drawn independently, so test sets may overlap. A row is in
    the test part if its draw is below ``test_size`` and in the train part if
    it is in the next ``train_size``; with sizes summing to 1 every row is one
    or the other.
    """
    key_cols = key_cols or ROW_KEY
    out = df.withColumn("split_id", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    u = unit_hash(seed, "shuffle", key_cols, F.col("split_id"))
    out = out.withColumn("_u", u)
    return out.withColumns(
        {
            "is_test": F.col("_u") < F.lit(test_size),
            "is_train": (F.col("_u") >= F.lit(test_size)) & (F.col("_u") < F.lit(test_size + train_size)),
        }
    ).drop("_u")


def kfold_split(df: DataFrame, n_folds: int = 5, seed: int = 42, key_cols: list[str] | None = None) -> DataFrame:
    """Adds ``fold`` in ``0..n_folds-1``: disjoint folds, each row tested exactly once."""
    key_cols = key_cols or ROW_KEY
    u = unit_hash(seed, "kfold", key_cols)
    return df.withColumn("fold", F.least(F.floor(u * n_folds), F.lit(n_folds - 1)).cast("int"))


def select_fold(folds: DataFrame, k: int) -> DataFrame:
    """Adds ``role``: 'test' for rows of fold ``k``, else 'train'."""
    return folds.withColumn("role", F.when(F.col("fold") == k, F.lit("test")).otherwise(F.lit("train")))


def tail_split(df: DataFrame, valid_fraction: float = 0.3) -> DataFrame:
    """Adds ``is_validation``: the last share of rows in stock then bucket order.

    Rows are ordered by ``stock_id``, ``time_id`` and ``dup``; those behind the first
    ``floor((1 - valid_fraction) * n)`` validate, so mostly whole stocks with the highest ids
    are held out, as a split taken before any shuffling does.

    Only buckets are ranked, by a running sum of their row counts. The cut splits at most one
    of them, and only that one's rows are put in order. The split itself is a comparison with
    the first row behind the cut and moves no row. The cut is found at once; pass a stored
    table to avoid computing ``df`` again.
    """
    buckets = df.groupBy(*BUCKET_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    ends = rank_by_stock_and_time(buckets, name="_end", with_total="_n_rows", weight="_rows")
    kept = F.floor(F.lit(Decimal(1) - Decimal(str(valid_fraction))) * F.col("_n_rows"))  # exact, unlike 1.0 - 0.3
    behind = ends.where(F.col("_end") > kept).select(*BUCKET_KEY, (kept - F.col("_end") + F.col("_rows")).cast("long").alias("kept"))
    cut = behind.agg(F.min(F.struct(*behind.columns)).alias("cut")).first()["cut"]
    if cut is None:
        return df.withColumn("is_validation", F.lit(False))
    stock, time = (F.col(c) for c in BUCKET_KEY)
    bucket = (stock == cut["stock_id"]) & (time == cut["time_id"])
    first = df.where(bucket).select("dup").orderBy("dup").offset(cut["kept"]).first()["dup"]
    later = (stock > cut["stock_id"]) | ((stock == cut["stock_id"]) & (time > cut["time_id"]))
    return df.withColumn("is_validation", later | (bucket & (F.col("dup") >= first)))


def time_blocks(df: DataFrame, n_blocks: int) -> dict[int, int]:
    """Cuts the time windows of ``df`` into blocks of equal number: each block's first ``time_id``.

    Window ``i`` of ``T``, counted from 0 in order of time, belongs to block ``floor(n_blocks * i / T)``;
    with fewer windows than blocks some blocks are missing.
    """
    windows = df.select(F.lit(0).alias("stock_id"), "time_id").distinct()
    ranked = rank_by_stock_and_time(windows, name="_rank", with_total="_total")
    block = F.expr(f"int((_rank - 1) * {int(n_blocks)} div _total)")
    firsts = ranked.groupBy(block.alias("block")).agg(F.min("time_id").alias("first")).collect()
    return {r["block"]: r["first"] for r in sorted(firsts)}


def block_of(time_id: Column, firsts: dict[int, int]) -> Column:
    """The block of a window, given the blocks' first windows (see :func:`time_blocks`)."""
    block = F.lit(None).cast("int")
    for number, first in firsts.items():
        block = F.when(time_id >= first, number).otherwise(block)
    return block
