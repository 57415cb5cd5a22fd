"""Boosted-tree jobs on the smallest tables: the laws their results must keep."""

import math

import pytest
from pyspark.sql import functions as F

from tickvol.ml import boosting
from tickvol.ml.boosting import BoostingParams, fit_rounds
from tickvol.ml.rows import collapse_rows
from tickvol.operators import splits as S
from tickvol.plans import boosting as PB
from tickvol.plans.training import build_training_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return build_training_table(spark, data_dir)


def test_holdout_sizes_and_curve(spark, data_dir, table):
    run = PB.run_train_holdout(spark, data_dir)
    m = run.metrics.first()
    assert m["n_train"] + m["n_test"] == table.count()
    assert m["r2"] > 0
    rmse = [c[1] for c in run.fit.curves]
    assert all(b <= a + 1e-15 for a, b in zip(rmse, rmse[1:]))
    assert len(run.fit.curves) >= run.fit.stop_round
    preds = run.predictions.select("vol", "vol2", "prediction").distinct()
    assert preds.groupBy("vol", "vol2").count().where("count > 1").count() == 0


def test_stopping_on_test_rows_reads_their_error_from_sums(spark, data_dir):
    # With 4 ranges for each feature, even the smallest table has more rows than combinations of ranges.
    params = BoostingParams(max_bins=4, max_rounds=6)
    run = PB.run_train_holdout(spark, data_dir, params=params, patience=3, validate_on="test", metrics=("rmse",))
    assert len(run.fit.model.stages) == 3
    assert run.fit.curves[run.fit.kept_rounds - 1][1] == pytest.approx(math.sqrt(run.metrics.first()["mse"]), rel=1e-9)


def test_stopping_rules_share_one_chain_of_rounds(spark, data_dir, monkeypatch):
    asked, fit_trees = [], boosting._fit_trees

    def few_trees(rows, params, rounds, label, after):  # two trees stand for all rounds asked for, so nothing stops early
        asked.append(rounds)
        return fit_trees(rows, params, 2, label, after)

    monkeypatch.setattr(boosting, "_fit_trees", few_trees)
    either, rmse = PB.holdout_test_stopping(spark, data_dir).orderBy("stop_metric").collect()
    assert (either["stop_metric"], rmse["stop_metric"]) == ("either", "rmse") and either[1:] == rmse[1:]
    assert sum(asked) == PB.HOLDOUT_PARAMS.max_rounds


def test_trials_share_the_summed_rows_of_a_split(spark, data_dir, monkeypatch):
    read, stages = [], boosting.input_stages
    monkeypatch.setattr(boosting, "input_stages", lambda *args: read.append(1) or stages(*args))
    search = PB.run_search(spark, data_dir, n_trials=2)
    assert search.scores.count() == 10 and len(read) == 5


def test_fit_beats_the_mean(spark, table):
    rows = collapse_rows(table)
    model = fit_rounds(rows, BoostingParams(), 20)
    scored = model.transform(table)
    mean = table.agg(F.avg("target")).first()[0]
    fit_mse = scored.agg(F.avg(F.pow(F.col("target") - F.col("prediction"), 2))).first()[0]
    mean_mse = table.agg(F.avg(F.pow(F.col("target") - F.lit(mean), 2))).first()[0]
    assert fit_mse <= mean_mse


def test_cross_validation_counts(spark, data_dir, table):
    cv = {r["split_id"]: r["n_test"] for r in PB.cross_validate(spark, data_dir).collect()}
    splits = S.shuffle_split(table).where("is_test").groupBy("split_id").count().collect()
    assert cv == {r["split_id"]: r["count"] for r in splits}


def test_kfold_and_out_of_fold(spark, data_dir, table):
    run = PB.run_kfold(spark, data_dir, PB.HOLDOUT_PARAMS, table=table)
    folds = run.folds.collect()
    n = table.count()
    assert sum(r["n_test"] for r in folds) == n
    assert all(r["n_train"] + r["n_test"] == n for r in folds)
    oof = run.oof
    assert oof.count() == n
    assert oof.select("stock_id", "time_id", "dup").distinct().count() == n
    joined = oof.join(table.select("stock_id", "time_id", "dup", "target"), ["stock_id", "time_id", "dup"])
    per_fold = joined.groupBy("fold").agg(
        F.sqrt(F.avg(F.pow(F.try_divide(F.col("prediction") - F.col("target"), F.col("target")), 2))).alias("r"),
        F.count_if((F.col("target") == 0) & (F.col("prediction") != 0)).alias("blown"),
    )
    expected = {r["fold"]: r["rmspe"] for r in folds}
    for r in per_fold.collect():
        want = expected[r["fold"]]
        if r["blown"]:
            assert want == math.inf
        else:
            assert want == pytest.approx(r["r"], rel=1e-9)


def test_search_marks_one_best_and_resumes(spark, data_dir):
    first = PB.run_search(spark, data_dir, n_trials=3)
    marked = first.objectives.collect()
    assert len(marked) == 3 and sum(r["is_best"] for r in marked) == 1
    again = PB.run_search(spark, data_dir, n_trials=3)
    assert again.scores.count() == first.scores.count() == 3 * PB.N_SPLITS
    assert again.best == first.best


def test_score_book_uses_the_saved_model(spark, data_dir):
    from pyspark.ml import PipelineModel

    from tickvol.operators import book as B
    from tickvol.plans.linear import score_with_model
    from tickvol.sources.tables import Dataset

    run = PB.run_train_holdout(spark, data_dir)
    book = Dataset(spark, data_dir).book_test()
    written = score_with_model(spark, book, PipelineModel.load(run.model_path), f"{run.out_dir}/scored.csv")
    direct = run.fit.model.transform(B.book_features(book)).select("row_id", F.col("prediction").alias("direct"))
    joined = written.join(direct, "row_id")
    assert joined.count() == written.count() == book.select("stock_id", "time_id").distinct().count()
    assert joined.where(F.col("target") != F.col("direct")).count() == 0
    per_feature = run.fit.model.transform(B.book_features(book)).groupBy("vol", "vol2").agg(
        F.countDistinct("prediction").alias("n")
    )
    assert per_feature.where("n > 1").count() == 0


def test_leak_free_holdout_keeps_buckets_whole(spark, data_dir, table):
    params = BoostingParams(max_rounds=150)
    run = PB.run_train_holdout(spark, data_dir, params=params, leak_free=True, scope="bucket", validate_on="test")
    m = run.metrics.first()
    assert m["n_train"] + m["n_test"] == table.count()
    test_buckets = run.predictions.select("stock_id", "time_id").distinct()
    split = S.holdout_split(table, key_cols=S.BUCKET_KEY)
    sides = split.join(test_buckets, ["stock_id", "time_id"]).groupBy("is_test").count().collect()
    assert [r["is_test"] for r in sides] == [True]
