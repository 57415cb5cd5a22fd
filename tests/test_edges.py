"""Edge cases: constant labels, exact cuts, wide sentinels, empty files and interrupted runs."""

import pytest
from pyspark.sql import functions as F

from tickvol.functions import metrics
from tickvol.ml.boosting import BoostingParams, fit_rounds
from tickvol.ml.rows import WEIGHT
from tickvol.operators import profile
from tickvol.operators import splits as S
from tickvol.plans import boosting, training
from tickvol.session import complete_table, new_work_dir
from tickvol.sources.sinks import read_book_by_stock
from tickvol.streaming.bucket_stream import BucketFeatureStream


def test_r2_of_a_constant_label_is_zero_on_any_partitioning(spark):
    rows = spark.range(1000, numPartitions=7).select(F.lit(0.0031).alias("target"), (F.col("id") * 1e-6).alias("prediction"))
    assert rows.agg(metrics.r2()).first()[0] == 0.0


@pytest.mark.parametrize("n", [10, 90, 110, 1990])
def test_tail_split_cuts_exactly(spark, n):
    rows = spark.range(n).select(F.lit(1).alias("stock_id"), F.col("id").cast("int").alias("time_id"), F.lit(0).alias("dup"))
    assert S.tail_split(rows).where("is_validation").count() == n - 7 * n // 10


@pytest.mark.parametrize(("least", "leaves"), [(10, 2), (11, 1)])
def test_leaf_minimum_is_exact_at_half_the_rows(spark, least, leaves):
    rows = spark.range(20).select((F.col("id") >= 10).cast("double").alias("vol"), F.lit(0.0).alias("vol2"), F.lit(1.0).alias(WEIGHT))
    train = rows.withColumn("target", F.col("vol"))
    model = fit_rounds(train, BoostingParams(min_data_in_leaf=least, max_depth=1), 1)
    assert model.transform(train).select("prediction").distinct().count() == leaves


def test_large_whole_doubles_are_integral(spark):
    rows = spark.createDataFrame([(1e19,), (3.0,)], "x double")
    assert profile.detect_integral(profile.column_profile(rows)).first()["integral"]


def test_a_sentinel_below_the_old_type_widens_the_column(spark):
    rows = spark.createDataFrame([(-(2**31),), (None,), (5,)], "x int")
    plan = [r.asDict() for r in profile.narrow_plan(profile.column_profile(rows)).collect()]
    assert sorted(r["x"] for r in profile.compact(rows, plan).collect()) == [-(2**31) - 1, -(2**31), 5]


def test_an_empty_list_of_stocks_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="empty"):
        read_book_by_stock(spark, str(tmp_path), [])


def test_stream_passes_over_empty_files(spark, data_root, tmp_path):
    book = spark.read.parquet(f"{data_root}/sf0.001/book_train.parquet")
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    stream = BucketFeatureStream(spark, source, state)
    for part in (book.limit(0), book.where("time_id % 2 = 0"), book.limit(0), book.where("time_id % 2 = 1")):
        part.coalesce(1).write.mode("append").parquet(source)
        stream.run_available()
    assert stream.features().count() == book.select("stock_id", "time_id").distinct().count()


def test_second_training_job_reads_the_stored_table(spark, data_root):
    first = training.shared_training_table(spark, f"{data_root}/sf0.001")
    second = training.shared_training_table(spark, f"{data_root}/sf0.001")
    assert first.inputFiles() == second.inputFiles()


def test_unfinished_tables_are_passed_over(spark):
    store = new_work_dir(spark, "store")
    spark.range(3).write.parquet(f"{store}/run-b/table")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/run-a/table")
    assert complete_table(spark, store, "table").endswith("run-b/table")
    assert complete_table(spark, store, "other") is None


def test_interrupted_search_goes_on_where_it_stopped(spark, data_root, monkeypatch):
    calls, fold = [], boosting.run_folds

    def stop_after_two(*args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("interrupted")
        return fold(*args, **kwargs)

    monkeypatch.setattr(boosting, "run_folds", stop_after_two)
    monkeypatch.setattr(boosting, "TRIAL_THREADS", 1)
    with pytest.raises(RuntimeError, match="interrupted"):
        boosting.run_search(spark, f"{data_root}/sf0.001", n_trials=3, seed=11)
    assert boosting.run_search(spark, f"{data_root}/sf0.001", n_trials=3, seed=11).scores.select("trial_id").distinct().count() == 3
    assert len(calls) == 4


def test_stored_results_of_another_version_or_input_are_not_reused(spark, tmp_path, monkeypatch):
    from tickvol import session

    (tmp_path / "part").write_text("1")
    paths = [str(tmp_path)]
    own = session.files_fingerprint(spark, paths)
    assert session.files_fingerprint(spark, paths) == own
    monkeypatch.setattr(session, "RESULTS_VERSION", session.RESULTS_VERSION + 1)
    assert session.files_fingerprint(spark, paths) != own
    monkeypatch.undo()
    (tmp_path / "part").write_text("12")
    assert session.files_fingerprint(spark, paths) != own
