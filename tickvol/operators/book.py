"""Order-book operators: WAPs, log returns and realized volatility.

Returns of a stock are measured from its previous snapshot in the order
``(time_id, seconds_in_bucket, seq)``. By default a bucket's first return is
taken from the last snapshot of the stock's previous bucket (``scope="stock"``);
``scope="bucket"`` starts every bucket afresh.

How the work is laid out, so that it scales with the number of time windows
and a busy stock never lands on one task:

1. A window partitioned by ``(stock_id, time_id)`` computes the returns inside
   each bucket. A bucket holds at most a few hundred snapshots, and the hash of
   both keys spreads even the busiest stock over all tasks.
2. The same partitioning feeds one aggregate per bucket (no second shuffle):
   the sum of squared inner returns and the first and last log-WAP.
3. Only the bucket summaries (one row per bucket) are linked to their
   predecessor in the stock. They are checkpointed to the shared folder
   first, so the link's two reads of them never rescan the snapshots, and
   the link itself is split into blocks of ``time_id`` so no task ever holds
   a whole stock's history (see :func:`previous_bucket`).

Row-level outputs (per-snapshot returns) shuffle the snapshots once for their
window and take each bucket's entry return from a partial aggregate of bucket
ends (:func:`bucket_ends`).

Repeated snapshots (same ``seq``) are exact copies and sort next to each
other, so a copy contributes a zero return and changes no volatility.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvol.functions.prices import log_price, row_id, wap_level
from tickvol.schemas import PRICE_COLUMNS, SIZE_COLUMNS
from tickvol.session import shared_dir
from tickvol.sources.tables import normalise_nan

KEYS = ["stock_id", "time_id"]
ORDER_IN_BUCKET = ["seconds_in_bucket", "seq"]
LEVELS = (1, 2)

# Width of the time_id blocks used to link buckets to their predecessor.
DEFAULT_BLOCK_WIDTH = 4096


def with_wap(book: DataFrame) -> DataFrame:
    """Adds ``wap1`` and ``wap2`` to every snapshot."""
    return book.withColumns({f"wap{k}": wap_level(k) for k in LEVELS})


def _bucket_window():
    return Window.partitionBy(*KEYS).orderBy(*ORDER_IN_BUCKET)


def with_inner_returns(book: DataFrame) -> DataFrame:
    """Adds ``lw{k}`` (log WAP, NULL if undefined) and ``inner_r{k}``.

    ``inner_r{k}`` is the return from the previous snapshot of the same bucket;
    it is NULL for the bucket's first snapshot and when either log-WAP is NULL.
    """
    w = _bucket_window()
    df = with_wap(book).withColumns({f"lw{k}": log_price(f"wap{k}") for k in LEVELS})
    df = df.withColumns({f"inner_r{k}": F.col(f"lw{k}") - F.lag(f"lw{k}").over(w) for k in LEVELS})
    return df.withColumns(
        {
            "_first_in_bucket": F.row_number().over(w) == 1,
            "_last_in_bucket": F.lead("seq").over(w).isNull(),
        }
    )


def bucket_summaries(book: DataFrame) -> DataFrame:
    """One row per bucket: what the bucket contributes to its volatility.

    Columns: keys, ``ss{k}`` (sum of squared inner returns), ``first_lw{k}``
    and ``last_lw{k}`` (log-WAP of the bucket's first and last snapshot, NULL
    if undefined) and ``n_rows``. These summaries are all that the link between
    buckets needs, and they are also the state kept by the streaming job.
    """
    df = with_inner_returns(book)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for k in LEVELS:
        r = F.coalesce(F.col(f"inner_r{k}"), F.lit(0.0))
        # Exactly one row of a bucket is first and one is last, so max() just picks its value;
        # plain double aggregates keep the hash aggregate (no sort-based min_by on structs).
        aggs += [
            F.sum(r * r).alias(f"ss{k}"),
            F.max(F.when(F.col("_first_in_bucket"), F.col(f"lw{k}"))).alias(f"first_lw{k}"),
            F.max(F.when(F.col("_last_in_bucket"), F.col(f"lw{k}"))).alias(f"last_lw{k}"),
        ]
    return df.groupBy(*KEYS).agg(*aggs)


def previous_bucket(buckets: DataFrame, cols: list[str], block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Adds ``prev_<c>``: the value of ``c`` in the stock's previous bucket.

    The previous bucket is the one with the largest smaller ``time_id`` of the
    same stock; the stock's first bucket gets NULL. Instead of one window over
    each stock's whole series (one task per stock, unbounded as time windows
    accumulate), buckets are grouped into blocks of ``block_width`` consecutive
    ``time_id`` values. A window inside each block links all but the block's
    first bucket; a per-stock window over the much smaller table of block
    endings carries the last value of the previous non-empty block to it.
    """
    blk = F.floor(F.col("time_id") / F.lit(block_width)).cast("long")
    w_in = Window.partitionBy("stock_id", "_blk").orderBy("time_id")
    b = buckets.withColumn("_blk", blk)
    b = b.withColumns({f"_in_prev_{c}": F.lag(c).over(w_in) for c in cols}).withColumns(
        {"_blk_first": F.row_number().over(w_in) == 1, "_blk_last": F.lead("time_id").over(w_in).isNull()}
    )
    ends = b.where(F.col("_blk_last")).select("stock_id", "_blk", F.struct(*[F.col(c) for c in cols]).alias("_end"))
    w_blk = Window.partitionBy("stock_id").orderBy("_blk")
    carry = ends.select("stock_id", "_blk", F.lag("_end").over(w_blk).alias("_carry"))
    out = b.join(carry, ["stock_id", "_blk"], "left")
    out = out.withColumns(
        {
            f"prev_{c}": F.when(F.col("_blk_first"), F.col("_carry")[c]).otherwise(F.col(f"_in_prev_{c}"))
            for c in cols
        }
    )
    return out.drop("_blk", "_blk_first", "_blk_last", "_carry", *[f"_in_prev_{c}" for c in cols])


def return_between(current: str, previous: str) -> Column:
    """A return of 0 whenever either log price is undefined."""
    return F.coalesce(F.col(current) - F.col(previous), F.lit(0.0))


def linked_summaries(
    book: DataFrame, scope: str = "stock", block_width: int = DEFAULT_BLOCK_WIDTH, materialize: bool = True
) -> DataFrame:
    """Bucket summaries plus ``entry_r{k}``, the return into the bucket's first snapshot.

    The link reads the summaries twice (the buckets themselves and the block
    endings that carry values across blocks). With ``materialize`` the
    summaries are computed once and written with a reliable ``checkpoint()``
    to the shared checkpoint folder, so the snapshot table is scanned and
    shuffled once; without it both branches recompute them from the book.
    """
    if scope not in ("stock", "bucket"):
        raise ValueError(f"scope must be 'stock' or 'bucket', not {scope!r}")
    s = bucket_summaries(book)
    if scope == "bucket":
        return s.withColumns({f"entry_r{k}": F.lit(0.0) for k in LEVELS})
    if materialize:
        shared_dir(book.sparkSession)
        s = s.checkpoint(eager=True)
    s = previous_bucket(s, [f"last_lw{k}" for k in LEVELS], block_width)
    return s.withColumns({f"entry_r{k}": return_between(f"first_lw{k}", f"prev_last_lw{k}") for k in LEVELS})


def volatility_from_summaries(linked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bucket features from linked summaries: ``time_id, stock_id, vol, vol2, row_id`` and the columns to ``keep``."""
    vol = {k: F.sqrt(F.col(f"ss{k}") + F.col(f"entry_r{k}") * F.col(f"entry_r{k}")) for k in LEVELS}
    return linked.select(
        "time_id",
        "stock_id",
        vol[1].alias("vol"),
        vol[2].alias("vol2"),
        row_id().alias("row_id"),
        *(keep or []),
    )


def book_features(
    book: DataFrame, scope: str = "stock", block_width: int = DEFAULT_BLOCK_WIDTH, materialize: bool = True
) -> DataFrame:
    """One feature row per bucket with a snapshot: realized volatility of both levels.

    ``vol = sqrt(sum r1^2)`` and ``vol2 = sqrt(sum r2^2)`` over the bucket's
    snapshots, without demeaning or annualising. ``materialize`` is passed to
    :func:`linked_summaries`; leave it on for large books.
    """
    return volatility_from_summaries(linked_summaries(book, scope, block_width, materialize))


def bucket_ends(book: DataFrame) -> DataFrame:
    """Per bucket the log-WAP of its first and last snapshot, straight from the snapshots.

    ``min_by``/``max_by`` aggregate partially on every task, so only one row
    per bucket and task is shuffled: no window over the snapshots is needed.
    """
    df = with_wap(book).withColumns({f"lw{k}": log_price(f"wap{k}") for k in LEVELS})
    # One decimal orders by second and then seq; unlike a struct it keeps the aggregate hash-based.
    order = F.col("seconds_in_bucket").cast("decimal(10,0)") * F.lit(Decimal(10**20)) + F.col("seq").cast("decimal(20,0)")
    aggs = []
    for k in LEVELS:
        aggs += [
            F.min_by(F.col(f"lw{k}"), order).alias(f"first_lw{k}"),
            F.max_by(F.col(f"lw{k}"), order).alias(f"last_lw{k}"),
        ]
    return df.groupBy(*KEYS).agg(*aggs)


def log_returns(book: DataFrame, scope: str = "stock", block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Every snapshot (repeats kept) with ``wap{k}``, ``log_return{k}`` and the link columns.

    ``log_return{k}`` is never NULL: 0 for a stock's (or with
    ``scope="bucket"`` a bucket's) first snapshot and whenever either WAP is
    NULL or not positive. The first snapshot of a bucket takes its return from
    the link of the bucket ends (:func:`bucket_ends`), joined back on the
    bucket key; the snapshots are already partitioned by that key for their
    window, so only the small link side moves and the snapshots are shuffled
    once.
    """
    rows = with_inner_returns(book)
    if scope not in ("stock", "bucket"):
        raise ValueError(f"scope must be 'stock' or 'bucket', not {scope!r}")
    if scope == "bucket":
        entry = {k: F.lit(0.0) for k in LEVELS}
        out = rows
    else:
        shared_dir(book.sparkSession)
        ends = bucket_ends(book).checkpoint(eager=True)
        ends = previous_bucket(ends, [f"last_lw{k}" for k in LEVELS], block_width)
        link = ends.select(
            *KEYS, *[return_between(f"first_lw{k}", f"prev_last_lw{k}").alias(f"entry_r{k}") for k in LEVELS]
        )
        out = rows.join(link, KEYS, "inner")
        entry = {k: F.col(f"entry_r{k}") for k in LEVELS}
    out = out.withColumns(
        {
            f"log_return{k}": F.when(F.col("_first_in_bucket"), entry[k]).otherwise(
                F.coalesce(F.col(f"inner_r{k}"), F.lit(0.0))
            )
            for k in LEVELS
        }
    )
    return out


def enrich_book(book: DataFrame, scope: str = "stock", block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Every snapshot with its WAPs, log returns and its own bucket's ``vol`` and ``vol2``.

    The bucket volatility is a window sum over the bucket, so no join back to
    an aggregated table is needed.
    """
    r = log_returns(book, scope, block_width)
    bucket = Window.partitionBy(*KEYS)
    r = r.withColumns(
        {
            "vol": F.sqrt(F.sum(F.col("log_return1") * F.col("log_return1")).over(bucket)),
            "vol2": F.sqrt(F.sum(F.col("log_return2") * F.col("log_return2")).over(bucket)),
        }
    )
    snapshot_cols = ["stock_id", "time_id", "seconds_in_bucket", "seq"]
    return r.select(
        *snapshot_cols,
        *[c for c in book.columns if c not in snapshot_cols],
        "wap1",
        "wap2",
        "log_return1",
        "log_return2",
        "vol",
        "vol2",
    )


def attach_volatility(book: DataFrame, features: DataFrame) -> DataFrame:
    """Every snapshot with its own bucket's ``vol`` and ``vol2``, matched on both keys."""
    return book.join(features.select(*KEYS, "vol", "vol2"), KEYS, "inner")


def fill_missing(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Every NULL and NaN in every column becomes ``value``; infinities stay."""
    return normalise_nan(df).fillna(value)


def snapshot_volatilities(book: DataFrame) -> DataFrame:
    """Keys and volatilities of every snapshot's bucket, one row per snapshot.

    Snapshots of a bucket are alike here, so they are counted with its summary and
    repeated last instead of being carried along.
    """
    linked = linked_summaries(book)
    rows = volatility_from_summaries(linked, keep=["n_rows"])
    repeated = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))))
    return repeated.select("time_id", "stock_id", "vol", "vol2")


def bucket_mean(book: DataFrame, features: DataFrame) -> DataFrame:
    """Average of every snapshot column per bucket (sizes averaged as doubles), with its volatilities."""
    means = book.groupBy(*KEYS).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in PRICE_COLUMNS + SIZE_COLUMNS])
    return means.join(features.select(*KEYS, "vol", "vol2"), KEYS)


def rank_by_stock_and_time(
    df: DataFrame,
    tiebreak: list[str] | None = None,
    name: str = "pos",
    with_total: str | None = None,
    within_stock: bool = False,
    block_width: int = DEFAULT_BLOCK_WIDTH,
    weight: str | None = None,
) -> DataFrame:
    """Adds ``name``: the 1-based rank of each row ordered by ``stock_id``, ``time_id``, then ``tiebreak``.

    Rows are ranked inside blocks of (stock, time_id range), which spreads the
    work over many tasks. A per-stock window over the table of block sizes
    gives each block its offset within the stock, and one window over the
    per-stock totals (one row per stock) gives each stock its offset, so no
    window ever orders more than one stock's blocks or the short stock list.
    With ``within_stock`` the rank restarts at 1 for every stock.
    ``with_total`` names an optional column holding the total row count.
    With ``weight`` a row stands for that many rows, and its rank is that of the last of them.
    """
    order = ["time_id", *(tiebreak or [])]
    blk = F.floor(F.col("time_id") / F.lit(block_width)).cast("long")
    f = df.withColumn("_blk", blk)
    in_block = Window.partitionBy("stock_id", "_blk").orderBy(*order)
    if weight:
        f = f.withColumn("_rank_in_block", F.sum(weight).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    else:
        f = f.withColumn("_rank_in_block", F.row_number().over(in_block))
    sizes = f.groupBy("stock_id", "_blk").agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    earlier_blocks = Window.partitionBy("stock_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0)))
    if not within_stock or with_total:
        stocks = sizes.groupBy("stock_id").agg(F.sum("_n").alias("_stock_n"))
        earlier_stocks = Window.orderBy("stock_id").rowsBetween(Window.unboundedPreceding, -1)
        cols = [F.coalesce(F.sum("_stock_n").over(earlier_stocks), F.lit(0)).alias("_stock_offset")]
        if with_total:
            cols.append(F.sum("_stock_n").over(Window.partitionBy()).alias(with_total))
        stocks = stocks.select("stock_id", *cols)
        sizes = sizes.join(stocks, "stock_id", "inner")
        if not within_stock:
            sizes = sizes.withColumn("_offset", F.col("_offset") + F.col("_stock_offset"))
        sizes = sizes.drop("_stock_offset")
    out = f.join(sizes.drop("_n"), ["stock_id", "_blk"], "inner")
    out = out.withColumn(name, (F.col("_offset") + F.col("_rank_in_block")).cast("long"))
    return out.drop("_blk", "_rank_in_block", "_offset")


def order_features(features: DataFrame) -> DataFrame:
    """Feature rows with ``pos``, their 1-based rank by ``stock_id`` then ``time_id``."""
    return rank_by_stock_and_time(features).select("pos", "time_id", "stock_id", "vol", "vol2", "row_id")


def book_validation(book: DataFrame) -> DataFrame:
    """Per-stock feed quality: rows, distinct snapshots, repeats and undefined WAPs.

    A WAP that is NULL or not positive zeroes the return into and out of that
    snapshot; those rows are counted here, never dropped.
    """
    w = with_wap(book)
    per_seq = w.groupBy("stock_id", "seq").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.sum(F.when(~(F.col("wap1") > 0) | F.col("wap1").isNull(), 1).otherwise(0)).alias("_m1"),
        F.sum(F.when(~(F.col("wap2") > 0) | F.col("wap2").isNull(), 1).otherwise(0)).alias("_m2"),
    )
    return per_seq.groupBy("stock_id").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("snapshots"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.sum("_m1").cast("long").alias("wap1_missing"),
        F.sum("_m2").cast("long").alias("wap2_missing"),
    )


def union_stocks(per_stock_features: list[DataFrame]) -> DataFrame:
    """Stacks feature tables of different stocks by column name, keeping duplicates."""
    if not per_stock_features:
        raise ValueError("no stock tables to stack")
    return reduce(DataFrame.unionByName, per_stock_features)
