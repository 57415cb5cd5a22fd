"""The backtest over time, the running least squares behind it, and boosting that goes on from stored trees."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tickvol.ml.boosting import BoostingParams, first_rounds, fit_early_stopping, fit_rounds, validation_curves
from tickvol.ml.linear import expanding_fits
from tickvol.ml.rows import WEIGHT, collapse_rows
from tickvol.operators import splits as S
from tickvol.plans.backtest import forecast_blocks, walk_forward_backtest
from tickvol.plans.training import shared_training_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return shared_training_table(spark, data_dir)


@pytest.mark.parametrize(("n_windows", "n_blocks"), [(1, 5), (3, 5), (5, 5), (23, 5), (9000, 4)])
def test_blocks_share_the_windows_evenly(spark, n_windows, n_blocks):
    # Made-up windows with gaps and repeats.
    windows = spark.range(n_windows).select((F.col("id") * 7 - 50).cast("int").alias("time_id"))
    firsts = S.time_blocks(windows.unionAll(windows), n_blocks)
    got = windows.withColumn("block", S.block_of(F.col("time_id"), firsts)).orderBy("time_id").collect()
    assert [r["block"] for r in got] == [n_blocks * i // n_windows for i in range(n_windows)]


def test_running_fits_equal_direct_ones(spark):
    # Made-up rows: close features far from zero, one weight each, and a constant feature in the first two blocks.
    draw = np.random.default_rng(3)
    rows = [(b, 5 + x / 1000, 7.0 if b < 2 else 7 + z / 100, 3 + x / 500 + e / 1e4, w) for b, x, z, e, w in
            zip(draw.integers(0, 4, 400).tolist(), *draw.normal(size=(3, 400)).tolist(), draw.integers(1, 9, 400).astype(float).tolist())]
    df = spark.createDataFrame([*rows, (1, 1.0, 1.0, None, 3.0)], "block int, vol double, vol2 double, target double, w double")
    fits = expanding_fits(df, "block", "w")
    assert sorted(fits) == [1, 2, 3]
    for number, (slopes, intercept) in fits.items():
        x = np.array([[v, v2, 1.0] for b, v, v2, _, _ in rows if b < number])
        y, w = np.array([(t, wt) for b, _, _, t, wt in rows if b < number]).T
        want = x @ np.linalg.lstsq(x * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=None)[0]
        assert x[:, :2] @ slopes + intercept == pytest.approx(want, abs=1e-9)
    assert expanding_fits(df.where("false"), "block", "w") == {}


def test_backtest_learns_from_earlier_windows_only(spark, data_dir, table):
    got = {r["block"]: r for r in walk_forward_backtest(spark, data_dir, rounds=5).collect()}
    rows = [(r["time_id"], r["vol"], r["vol2"], r["target"]) for r in table.collect()]
    windows = sorted({r[0] for r in rows})
    block = {t: 5 * i // len(windows) for i, t in enumerate(windows)}
    assert sorted(got) == sorted(set(block.values()) - {0})
    for number, r in got.items():
        earlier, tested = ([x for x in rows if test(block[x[0]])] for test in (lambda b: b < number, lambda b: b == number))
        assert (r["n_train"], r["n_test"], r["first_time_id"]) == (len(earlier), len(tested), min(x[0] for x in tested))
        assert max(x[0] for x in earlier) < r["first_time_id"]
        x, y = np.array([[1, v, v2] for _, v, v2, _ in earlier]), np.array([t for *_, t in earlier])
        weights = np.linalg.lstsq(x, y, rcond=None)[0]
        at, label = np.array([[1, v, v2] for _, v, v2, _ in tested]), np.array([t for *_, t in tested])
        for name, forecast in (("naive", at[:, 1]), ("linear", at @ weights)):
            assert r[f"{name}_mse"] == pytest.approx(np.mean((forecast - label) ** 2), rel=1e-6)
            kept = label != 0
            assert r[f"{name}_rmspe"] == pytest.approx(math.sqrt(np.mean(((forecast - label)[kept] / label[kept]) ** 2)), rel=1e-6)
        assert 0 < r["boosted_mse"] < 1


def test_boosted_forecasts_are_those_of_a_direct_fit(spark, table):
    firsts = S.time_blocks(table, 3)
    rows = collapse_rows(table).withColumn("block", S.block_of(F.col("time_id"), firsts)).persist()
    got = {(r["stock_id"], r["time_id"]): r["boosted"] for r in forecast_blocks(rows, firsts, BoostingParams(), 4).where("block = 2").collect()}
    direct = fit_rounds(rows.where("block < 2"), BoostingParams(), 4).transform(rows.where("block = 2")).collect()
    assert got == {(r["stock_id"], r["time_id"]): pytest.approx(r["prediction"], rel=1e-12) for r in direct}


def test_no_windows_and_zero_labels(spark):
    # Made-up rows whose second block has labels of 0 only.
    rows = spark.createDataFrame([(1, t, 0.1 * t, 0.2, 0.0 if t > 5 else 0.3, 1.0) for t in range(10)],
                                 f"stock_id int, time_id int, vol double, vol2 double, target double, {WEIGHT} double")
    firsts = S.time_blocks(rows, 2)
    scored = forecast_blocks(rows.withColumn("block", S.block_of(F.col("time_id"), firsts)), firsts, BoostingParams(min_data_in_leaf=1), 2)
    assert scored.count() == 5 and scored.where("boosted is null or linear is null").count() == 0
    assert S.time_blocks(rows.where("false"), 5) == {}


def test_boosting_goes_on_from_stored_trees(spark, table, tmp_path):
    rows = collapse_rows(table).persist()
    whole = fit_rounds(rows, BoostingParams(), 12)
    part = fit_rounds(rows, BoostingParams(), 5)
    part.write().save(f"{tmp_path}/part")
    joined = fit_rounds(rows, BoostingParams(), 7, after=PipelineModel.load(f"{tmp_path}/part"))
    curve = validation_curves(whole, rows)
    assert np.array(validation_curves(joined, rows)) == pytest.approx(np.array(curve), rel=1e-9)
    assert np.array(validation_curves(first_rounds(joined, 3), rows)) == pytest.approx(np.array(curve[:3]), rel=1e-9)
    joined.write().save(f"{tmp_path}/joined")
    back = PipelineModel.load(f"{tmp_path}/joined").transform(rows)
    same = back.join(whole.transform(rows).select("stock_id", "time_id", F.col("prediction").alias("want")), ["stock_id", "time_id"])
    assert same.where(F.abs(F.col("prediction") - F.col("want")) > 1e-12).count() == 0
    with pytest.raises(ValueError, match="learning rate"):
        fit_rounds(rows, BoostingParams(learning_rate=0.5), 2, after=part)


def test_early_stopping_fits_no_round_twice(spark, table, monkeypatch):
    from tickvol.ml import boosting

    asked, plain = [], boosting.gbt_estimator
    monkeypatch.setattr(boosting, "gbt_estimator", lambda params, rounds, *a: asked.append(rounds) or plain(params, rounds, *a))
    rows = collapse_rows(table.where("target > 0")).persist()
    fit = fit_early_stopping(rows, None, BoostingParams(max_rounds=20), patience=3, metrics=("rmse",))
    assert sum(asked) == fit.fitted_rounds == len(fit.curves)
    assert fit.model.stages[-1].getNumTrees == fit.kept_rounds
    direct = fit_rounds(rows, BoostingParams(), fit.fitted_rounds)
    assert np.array(fit.curves) == pytest.approx(np.array(validation_curves(direct, rows)), rel=1e-9)
