"""Bucket features: hand-worked cases, a brute-force check on generated books, and laws."""

import math

import pytest
from books import brute_force_features, hand_book
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickvol import schemas
from tickvol.operators import book as B
from tickvol.sources.tables import Dataset, normalise_nan


def _features(df):
    return {(r["stock_id"], r["time_id"]): (r["vol"], r["vol2"], r["row_id"]) for r in df.collect()}


def test_hand_cases_stock_scope(spark):
    f = _features(B.book_features(hand_book(spark)))
    assert f[(0, 5)][0] == pytest.approx(math.sqrt(2) * math.log(1.015), rel=1e-12)
    assert f[(0, 5)][1] == pytest.approx(0.0, abs=1e-15)
    assert f[(0, 11)][0] == pytest.approx(math.log(1.1), rel=1e-12)
    assert f[(0, 11)][1] == pytest.approx(math.log(1.1), rel=1e-12)
    assert f[(1, 5)][:2] == (0.0, 0.0)
    assert f[(2, 5)][0] == 0.0
    assert f[(2, 5)][1] == pytest.approx(math.log(1.05), rel=1e-12)
    assert {v[2] for v in f.values()} == {"0-5", "0-11", "1-5", "2-5"}


def test_hand_cases_bucket_scope(spark):
    f = _features(B.book_features(hand_book(spark), scope="bucket"))
    assert f[(0, 11)][:2] == (0.0, 0.0)
    assert f[(0, 5)][0] == pytest.approx(math.sqrt(2) * math.log(1.015), rel=1e-12)


def test_unknown_scope_is_rejected(spark):
    with pytest.raises(ValueError):
        B.book_features(hand_book(spark), scope="day")


price = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.floats(0.5, 2.0))
size = st.one_of(st.none(), st.just(0), st.integers(1, 500), st.just(2**31 - 1))
snapshot = st.tuples(
    st.integers(0, 2), st.integers(-3, 9), st.integers(0, 5), price, price, price, price, size, size, size, size
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(snapshot, min_size=1, max_size=40), st.sampled_from([1, 2, 4096]), st.integers(0, 3))
def test_matches_brute_force_on_generated_books(spark, rows, block_width, n_copies):
    """Odd books (NaN, NULL, zero prices and sizes, overflowing sizes, negative keys, copies)."""
    cols = [f.name for f in schemas.BOOK.fields]
    records = [dict(zip(cols, (*r, i + 1))) for i, r in enumerate(rows)]
    records += records[:n_copies]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in records], schemas.BOOK)
    for scope in ("stock", "bucket"):
        got = _features(B.book_features(normalise_nan(df), scope=scope, block_width=block_width))
        expected = brute_force_features(records, scope)
        assert set(got) == set(expected)
        for k, (v1, v2) in expected.items():
            assert got[k][0] == pytest.approx(v1, rel=1e-9, abs=1e-15)
            assert got[k][1] == pytest.approx(v2, rel=1e-9, abs=1e-15)
            assert got[k][2] == f"{k[0]}-{k[1]}"


@pytest.fixture(scope="module")
def book(spark, data_root):
    return Dataset(spark, f"{data_root}/sf0.01").book_train().cache()


def _sorted(df):
    return sorted((r["stock_id"], r["time_id"], r["vol"], r["vol2"]) for r in df.collect())


def _close_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        assert x[2] == pytest.approx(y[2], rel=1e-9, abs=1e-15)
        assert x[3] == pytest.approx(y[3], rel=1e-9, abs=1e-15)


def test_partitioning_and_file_order_do_not_matter(spark, book):
    base = _sorted(B.book_features(book))
    shuffled = book.orderBy(F.xxhash64("seq")).repartition(13)
    _close_rows(_sorted(B.book_features(shuffled)), base)
    _close_rows(_sorted(B.book_features(book, block_width=3)), base)


def test_repeated_rows_change_nothing(spark, book):
    base = _sorted(B.book_features(book))
    doubled = book.unionByName(book.limit(500))
    _close_rows(_sorted(B.book_features(doubled)), base)


def test_price_scale_leaves_volatility(spark, book):
    base = _sorted(B.book_features(book))
    scaled = book.withColumns(
        {c: F.when(F.col("stock_id") == 1, F.col(c) * 3.7).otherwise(F.col(c)) for c in schemas.PRICE_COLUMNS}
    )
    got = _sorted(B.book_features(scaled))
    for x, y in zip(got, base):
        assert x[2] == pytest.approx(y[2], rel=1e-6, abs=1e-12)


def test_stocks_do_not_affect_each_other(spark, book):
    base = [r for r in _sorted(B.book_features(book)) if r[0] == 1]
    alone = _sorted(B.book_features(book.where("stock_id = 1")))
    _close_rows(alone, base)


def test_enrich_keeps_every_row_and_bucket_values(spark, book):
    e = B.enrich_book(book)
    assert e.count() == book.count()
    per_bucket = e.groupBy("stock_id", "time_id").agg(F.countDistinct("vol", "vol2").alias("n"))
    assert per_bucket.where("n != 1").count() == 0
    assert e.where(F.col("log_return1").isNull() | F.col("log_return2").isNull()).count() == 0


def test_join_and_window_forms_of_attach_agree(spark, book):
    joined = B.attach_volatility(book, B.book_features(book)).select("seq", "vol", "vol2")
    window = B.enrich_book(book).select("seq", F.col("vol").alias("w_vol"), F.col("vol2").alias("w_vol2"))
    both = joined.distinct().join(window.distinct(), "seq")
    assert both.count() == book.select("seq").distinct().count()
    bad = both.where((F.abs(F.col("vol") - F.col("w_vol")) > 1e-12) | (F.abs(F.col("vol2") - F.col("w_vol2")) > 1e-12))
    assert bad.count() == 0
