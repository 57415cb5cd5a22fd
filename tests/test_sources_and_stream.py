"""Scans, sinks and the incremental feature stream."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickvol.operators import book as B
from tickvol.plans.features import stacked_stock_features
from tickvol.sources.sinks import (
    read_book_by_stock,
    read_predictions,
    write_book_by_stock,
    write_labels_csv,
    write_predictions,
)
from tickvol.sources.tables import read_labels_csv, Dataset, SchemaMismatch, scan_book
from tickvol.streaming.bucket_stream import BucketFeatureStream


@pytest.fixture(scope="module")
def ds(spark, data_root):
    return Dataset(spark, f"{data_root}/sf0.001")


def test_scan_rejects_wrong_types(spark, ds, tmp_path):
    bad = ds.book_train().withColumn("seq", F.col("seq").cast("int"))
    path = str(tmp_path / "bad.parquet")
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_book(spark, path)


def test_per_stock_layout_round_trip(spark, ds, tmp_path):
    root = str(tmp_path / "by_stock")
    book = ds.book_train()
    write_book_by_stock(book, root)
    back = read_book_by_stock(spark, root)
    assert back.schema == book.schema
    a = {r["stock_id"]: r["count"] for r in book.groupBy("stock_id").count().collect()}
    b = {r["stock_id"]: r["count"] for r in back.groupBy("stock_id").count().collect()}
    assert a == b
    some = sorted(a)[:2]
    chosen = read_book_by_stock(spark, root, [str(s) for s in some])
    assert {r["stock_id"] for r in chosen.select("stock_id").distinct().collect()} == set(some)


def test_labels_csv_round_trip_and_header_check(spark, ds, tmp_path):
    path = str(tmp_path / "train.csv")
    targets = ds.targets()
    write_labels_csv(targets, path)
    back = read_labels_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, targets.collect()), key=str)
    wrong = str(tmp_path / "wrong.csv")
    targets.select("time_id", "stock_id", "target").write.option("header", True).csv(wrong)
    with pytest.raises(Exception):
        read_labels_csv(spark, wrong).collect()


def test_predictions_csv_round_trip(spark, ds, tmp_path):
    preds = B.book_features(ds.book_test()).select("row_id", F.col("vol").alias("target"))
    path = str(tmp_path / "preds.csv")
    write_predictions(preds, path, single_file=True)
    header = next(p for p in (tmp_path / "preds.csv").iterdir() if p.name.endswith(".csv")).read_text().splitlines()[0]
    assert header == "row_id,target"
    back = read_predictions(spark, path)
    assert sorted(back.collect()) == sorted(preds.collect())


@pytest.mark.parametrize("block_width,compact", [(4096, False), (300, False), (300, True), (300, "every")])
def test_stream_equals_batch_with_restarts(spark, ds, tmp_path, block_width, compact):
    book = ds.book_train()
    staging = str(tmp_path / "staging")
    book.repartition(6, F.xxhash64("seq")).write.parquet(staging)
    files = sorted(p for p in (tmp_path / "staging").iterdir() if p.name.endswith(".parquet"))
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    state = str(tmp_path / "state")
    for stage in (files[:2], files[2:4], files[4:] + files[:1]):
        for f in stage:
            target = incoming / f"{len(list(incoming.iterdir()))}-{f.name}"
            target.write_bytes(f.read_bytes())
        stream = BucketFeatureStream(
            spark,
            str(incoming),
            state,
            block_width=block_width,
            max_files_per_trigger=1,
            compact_every=1 if compact == "every" else None,
        )
        stream.run_available()
        if compact is True:
            stream.compact()
    got = BucketFeatureStream(spark, str(incoming), state, block_width=block_width).features()
    expected = B.book_features(book)
    a = sorted((r["stock_id"], r["time_id"], r["vol"], r["vol2"], r["row_id"]) for r in got.collect())
    b = sorted((r["stock_id"], r["time_id"], r["vol"], r["vol2"], r["row_id"]) for r in expected.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and x[4] == y[4]
        assert x[2] == pytest.approx(y[2], rel=1e-9, abs=1e-15)
        assert x[3] == pytest.approx(y[3], rel=1e-9, abs=1e-15)


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Dataset(spark, str(tmp_path)).book_train()


def test_empty_stock_list_is_an_error():
    with pytest.raises(ValueError):
        B.union_stocks([])


def test_shared_dir_registers_the_checkpoint_folder(spark):
    from tickvol.session import new_work_dir, shared_dir

    base = shared_dir(spark)
    assert spark.sparkContext.getCheckpointDir()
    assert new_work_dir(spark, "x").startswith(base)
    assert new_work_dir(spark, "x") != new_work_dir(spark, "x")


def test_replayed_batch_changes_nothing(spark, ds, tmp_path):
    """A batch processed twice with the same id (a replay after a crash) is stored once."""
    book = ds.book_train()
    stream = BucketFeatureStream(spark, str(tmp_path / "unused"), str(tmp_path / "state"))
    stream.process_batch(book, 0)
    stream.process_batch(book, 0)
    stored = spark.read.parquet(str(tmp_path / "state" / "snapshots"))
    assert stored.count() == book.count()
    got = sorted((r["stock_id"], r["time_id"], r["vol"]) for r in stream.features().collect())
    expected = sorted((r["stock_id"], r["time_id"], r["vol"]) for r in B.book_features(book).collect())
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert all(g[2] == pytest.approx(e[2], rel=1e-9, abs=1e-15) for g, e in zip(got, expected))


def test_running_stream_picks_up_new_files(spark, ds, tmp_path):
    book = ds.book_train()
    staging = tmp_path / "staging"
    book.repartition(4, F.xxhash64("seq")).write.parquet(str(staging))
    files = sorted(p for p in staging.iterdir() if p.name.endswith(".parquet"))
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    (incoming / files[0].name).write_bytes(files[0].read_bytes())
    stream = BucketFeatureStream(spark, str(incoming), str(tmp_path / "state"))
    query = stream.start(available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        for f in files[1:]:
            (incoming / f.name).write_bytes(f.read_bytes())
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r["stock_id"], r["time_id"], r["vol"]) for r in stream.features().collect())
    expected = sorted((r["stock_id"], r["time_id"], r["vol"]) for r in B.book_features(book).collect())
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert all(g[2] == pytest.approx(e[2], rel=1e-9, abs=1e-15) for g, e in zip(got, expected))


def _features(stream):
    return sorted((r["stock_id"], r["time_id"], r["row_id"], round(r["vol"], 12), round(r["vol2"], 12)) for r in stream.features().collect())


def test_compaction_moves_snapshots_once(spark, ds, tmp_path):
    incoming, book = f"{tmp_path}/incoming", ds.book_train()
    book.unionByName(book.where("seq % 5 = 0")).write.parquet(incoming)  # some of them twice
    stream = BucketFeatureStream(spark, incoming, f"{tmp_path}/state", block_width=300)
    stream.run_available()
    plan = stream._current("snapshots", 0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    stream.compact()
    assert stream.versions("snapshots").count() == book.select("seq").distinct().count()


def test_compaction_stopped_midway_loses_nothing(spark, ds, tmp_path, monkeypatch):
    """Stops a compaction before each of its writes, goes on with later files, and compacts twice at the end."""
    book = ds.book_train()
    share = F.pmod(F.xxhash64("seq"), F.lit(3))
    incoming, state = f"{tmp_path}/incoming", f"{tmp_path}/state"
    stream = BucketFeatureStream(spark, incoming, state, block_width=300)
    book.where(share == 0).write.parquet(incoming)
    stream.run_available()
    before = _features(stream)

    class Stop(Exception):
        pass

    def stop_at(name):
        def current(self, table, upto, plain=BucketFeatureStream._current):
            if table == name:
                raise Stop
            return plain(self, table, upto)

        return current

    for name in ("snapshots", "summaries", "features"):
        with monkeypatch.context() as patch:
            patch.setattr(BucketFeatureStream, "_current", stop_at(name))
            with pytest.raises(Stop):
                stream.compact()
        assert stream._base() == (None, -1) and _features(stream) == before
    stream.compact()
    base = stream._base()
    assert base[1] == 0 and _features(stream) == before

    book.where((share == 1) | (F.col("seq") % 50 == 0)).write.mode("append").parquet(incoming)  # some of them again
    book.where("false").write.mode("append").parquet(incoming)
    BucketFeatureStream(spark, incoming, state, block_width=300).run_available()
    with monkeypatch.context() as patch:
        patch.setattr(BucketFeatureStream, "_current", stop_at("blocks"))
        with pytest.raises(Stop):
            stream.compact()
    assert stream._base() == base
    book.where(share == 2).write.mode("append").parquet(incoming)
    stream.run_available()
    before = _features(stream)
    stream.compact()
    base = stream._base()
    stream.compact()
    assert stream._base() == base and base[1] == 2

    for name in ("features", "summaries"):
        stored = stream.versions(name)
        assert stored.count() == stored.select("stock_id", "time_id").distinct().count()
    assert stream.versions("snapshots").count() == book.select("seq").distinct().count()
    expected = sorted((r["stock_id"], r["time_id"], r["row_id"], round(r["vol"], 12), round(r["vol2"], 12)) for r in B.book_features(book).collect())
    assert _features(stream) == before == expected


def test_stacked_stocks_equal_the_whole_book_by_a_plan_of_fixed_size(spark, ds, tmp_path):
    write_book_by_stock(ds.book_train(), f"{tmp_path}/book")
    got = stacked_stock_features(spark, f"{tmp_path}/book", branches=3)
    rounded = lambda df: sorted((r["stock_id"], r["time_id"], r["row_id"], round(r["vol"], 12), round(r["vol2"], 12)) for r in df.collect())
    assert rounded(got) == rounded(B.book_features(ds.book_train()))
    # Ten times the stocks, made up by numbering copies anew.
    copies = ds.book_train().withColumn("stock_id", F.explode(F.expr("transform(sequence(0, 9), i -> int(stock_id + 1000 * i))")))
    write_book_by_stock(copies, f"{tmp_path}/copies")
    size = lambda df: len(df._jdf.queryExecution().optimizedPlan().toString().splitlines())
    assert size(stacked_stock_features(spark, f"{tmp_path}/copies", branches=3)) == size(got)
    with pytest.raises(ValueError, match="no stock tables"):
        stacked_stock_features(spark, f"{tmp_path}/nothing")
