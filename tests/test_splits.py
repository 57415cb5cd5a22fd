"""Dataset splits: reproducible, independent of partitioning, with the promised shares."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickvol.operators import splits as S


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(20000).select(
        (F.col("id") % 97).cast("int").alias("stock_id"),
        (F.col("id") / 97).cast("int").alias("time_id"),
        F.lit(1).alias("dup"),
    )


def test_holdout_share_and_partition_independence(rows):
    a = S.holdout_split(rows)
    n = rows.count()
    share = a.where("is_test").count() / n
    assert abs(share - 0.3) <= 3 / math.sqrt(n)
    b = S.holdout_split(rows.repartition(7).orderBy(F.rand(3)))
    diff = a.join(b, ["stock_id", "time_id", "dup"]).where(a["is_test"] != b["is_test"]).count()
    assert diff == 0


def test_kfold_disjoint_and_complete(rows):
    f = S.kfold_split(rows, 5)
    counts = {r["fold"]: r["count"] for r in f.groupBy("fold").count().collect()}
    n = rows.count()
    assert set(counts) == set(range(5)) and sum(counts.values()) == n
    for c in counts.values():
        assert abs(c / n - 0.2) <= 3 / math.sqrt(n)
    roles = S.select_fold(f, 2)
    assert roles.where("role = 'test'").count() == counts[2]


def test_shuffle_splits_cover_every_row(rows):
    s = S.shuffle_split(rows, 5, 0.8, 0.2)
    n = rows.count()
    assert s.where(~(F.col("is_test") | F.col("is_train"))).count() == 0
    for r in s.groupBy("split_id").agg(F.avg(F.col("is_test").cast("double")).alias("share")).collect():
        assert abs(r["share"] - 0.2) <= 3 / math.sqrt(n)
    overlap = s.where("is_test").groupBy("stock_id", "time_id").count().where("count > 1").count()
    assert overlap > 0


def test_tail_split_takes_the_last_rows(spark):
    rows = spark.createDataFrame(
        [(s, t, d) for s in (3, 1, 2) for t in (10, 5) for d in (1, 2)], "stock_id int, time_id int, dup int"
    )
    out = S.tail_split(rows).orderBy("stock_id", "time_id", "dup").collect()
    n = len(out)
    assert [r["is_validation"] for r in out] == [i > math.floor(0.7 * n) for i in range(1, n + 1)]
    assert sum(r["is_validation"] for r in out) == n - math.floor(0.7 * n)
    assert all(r["stock_id"] == 3 for r in out if r["is_validation"])
    assert (out[0]["stock_id"], out[0]["time_id"]) == (1, 5)


@pytest.mark.parametrize("fraction", [0.0, 0.01, 0.3, 0.5, 0.995, 1.0])
def test_tail_split_cuts_inside_a_bucket(spark, fraction):
    # Made-up buckets of very uneven size, so that most cuts fall inside one.
    sizes = {(s, t): 1 + (7 * s + t) % 90 for s in (5, -2, 11) for t in range(-9000, 9000, 2999)}
    rows = [(s, t, d) for (s, t), n in sizes.items() for d in range(1, n + 1)]
    out = S.tail_split(spark.createDataFrame(rows, "stock_id int, time_id int, dup int"), fraction)
    kept = math.floor((1 - Decimal(str(fraction))) * len(rows))
    assert {tuple(r)[:3] for r in out.where("is_validation").collect()} == set(sorted(rows)[kept:])
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()  # the split moves no row


def test_bucket_split_keeps_copies_together(spark):
    rows = spark.createDataFrame([(1, t, d) for t in range(200) for d in (1, 2, 3)], "stock_id int, time_id int, dup int")
    b = S.bucket_holdout_split(rows.select("stock_id", "time_id").distinct())
    joined = rows.join(b, ["stock_id", "time_id"])
    sides = joined.groupBy("stock_id", "time_id").agg(F.countDistinct("is_test").alias("n"))
    assert sides.where("n > 1").count() == 0


@pytest.mark.parametrize("within_stock", [False, True])
def test_blocked_rank_equals_plain_rank(spark, within_stock):
    from pyspark.sql import Window

    from tickvol.operators.book import rank_by_stock_and_time

    # Made-up keys for the test: uneven stocks, gaps in time_id, negative ids and ties broken by dup.
    rows = [(s, t, d) for s in (4, 0, 9) for t in range(-7, 60, 3 + s) for d in (1, 2)]
    df = spark.createDataFrame(rows, "stock_id int, time_id int, dup int")
    got = rank_by_stock_and_time(df, ["dup"], within_stock=within_stock, block_width=5, with_total="n")
    spec = Window.partitionBy("stock_id") if within_stock else Window.partitionBy()
    plain = df.withColumn("want", F.row_number().over(spec.orderBy("stock_id", "time_id", "dup")))
    joined = got.join(plain, ["stock_id", "time_id", "dup"])
    assert joined.where(F.col("pos") != F.col("want")).count() == 0
    assert joined.where(F.col("n") != len(rows)).count() == 0


def test_split_hash_matches_plain_md5(spark):
    import hashlib

    # Made-up keys for the test, negative ones included.
    keys = [(s, t, d) for s in (0, 7, 112) for t in (-3, 1, 5001) for d in (1, 2)]
    df = spark.createDataFrame(keys, "stock_id int, time_id int, dup int")
    got = {(r["stock_id"], r["time_id"], r["dup"]): (r["is_test"], r["fold"]) for r in S.kfold_split(S.holdout_split(df)).collect()}

    def u(purpose, key):
        digest = hashlib.md5(":".join(["42", purpose, *map(str, key)]).encode()).hexdigest()
        return int(digest[:8], 16) / 2**32

    for key in keys:
        assert got[key] == (u("holdout", key) < 0.3, min(int(u("kfold", key) * 5), 4))
