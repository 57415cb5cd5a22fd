"""Boosting and linear fits: hand cases, early stopping, weighting and model round trips."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tickvol.ml.boosting import BoostingParams, choose_rounds, fit_rounds, patience_stop
from tickvol.ml.linear import coefficients, fit_linear
from tickvol.ml.rows import WEIGHT, collapse_rows
from tickvol.operators.scoring import early_stopping


def _weighted(spark, xs, ys):
    # Made-up rows for the test: feature x as vol, constant vol2, label y.
    rows = [(0, i, float(x), 0.0, float(y), 1.0) for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(rows, f"stock_id int, time_id int, vol double, vol2 double, target double, {WEIGHT} double")


def test_two_stumps_at_rate_one(spark):
    rows = _weighted(spark, [0, 0, 1, 2], [1, 1, 2, 6])
    model = fit_rounds(rows, BoostingParams(min_data_in_leaf=1), 2)
    preds = [r["prediction"] for r in model.transform(rows).orderBy("time_id").collect()]
    assert preds == pytest.approx([1, 1, 5 / 3, 19 / 3], abs=1e-9)


def test_weight_equals_repeated_rows_for_trees(spark):
    repeated = _weighted(spark, [0, 0, 0, 1, 2, 2], [1, 1, 1, 2, 6, 6])
    weighted = spark.createDataFrame(
        [(0, 0, 0.0, 0.0, 1.0, 3.0), (0, 1, 1.0, 0.0, 2.0, 1.0), (0, 2, 2.0, 0.0, 6.0, 2.0)],
        repeated.schema,
    )
    p = BoostingParams(min_data_in_leaf=1)
    a = [r["prediction"] for r in fit_rounds(repeated, p, 3).transform(weighted).orderBy("time_id").collect()]
    b = [r["prediction"] for r in fit_rounds(weighted, p, 3).transform(weighted).orderBy("time_id").collect()]
    assert a == pytest.approx(b, abs=1e-12)


def test_patience_rule():
    assert patience_stop([5, 4, 4.5, 4.2, 3], 2) == (4, 2)
    assert patience_stop([5, 4, 4.5, 4.2, 3], 3) == (None, 5)
    inf = float("inf")
    assert patience_stop([inf] * 30, 20) == (21, 1)
    curves = [(i + 1, 1.0 / (i + 1), inf) for i in range(150)]
    assert choose_rounds(curves, 100) == (101, 1)


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.floats(0, 10, allow_nan=False), min_size=1, max_size=40),
    st.integers(1, 6),
    st.sampled_from([1, 3, 4096]),
)
def test_dataframe_early_stopping_matches_rule(spark, losses, patience, block_rounds):
    curve = spark.createDataFrame([(0, i + 1, v) for i, v in enumerate(losses)], "c int, round int, loss double")
    r = early_stopping(curve, patience, ["c"], block_rounds=block_rounds).first()
    stop, best = patience_stop(losses, patience)
    assert r["stop_round"] == (stop if stop is not None else len(losses))
    assert r["best_round"] == best


def test_linear_weighted_equals_repeated(spark):
    random.seed(7)
    rows = []
    for i in range(40):
        v, v2 = random.random(), random.random()
        for d in range(1 + i % 4):
            rows.append((i % 5, i, v, v2, 0.3 * v - 0.1 * v2 + 0.01 * random.random(), d + 1))
    df = spark.createDataFrame(rows, "stock_id int, time_id int, vol double, vol2 double, target double, dup int")
    # the same bucket must carry one label; keep the first copy's label for all copies
    first = df.groupBy("stock_id", "time_id").agg(F.first("target").alias("t"))
    df = df.join(first, ["stock_id", "time_id"]).withColumn("target", F.col("t")).drop("t")
    a = coefficients(spark, fit_linear(df)).first()
    b = coefficients(spark, fit_linear(collapse_rows(df), weight=WEIGHT)).first()
    for k in ("w_vol", "w_vol2", "intercept"):
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-12)


def test_boosted_model_round_trip(spark, tmp_path):
    rows = _weighted(spark, [0, 0, 1, 2, 3, 4], [1, 1, 2, 6, 5, 7])
    model = fit_rounds(rows, BoostingParams(min_data_in_leaf=1), 5)
    path = str(tmp_path / "model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    a = [r["prediction"] for r in model.transform(rows).orderBy("time_id").collect()]
    b = [r["prediction"] for r in loaded.transform(rows).orderBy("time_id").collect()]
    assert a == b


def test_rmspe_evaluator(spark):
    from tickvol.ml.evaluation import RmspeEvaluator

    rows = spark.createDataFrame(
        [(0.002, 0.003, 3.0), (0.004, 0.003, 1.0), (0.0, 0.0, 1.0)], "target double, prediction double, w double"
    )
    assert RmspeEvaluator().evaluate(rows) == pytest.approx(math.sqrt((0.25 + 0.0625) / 2))
    assert RmspeEvaluator(weightCol="w").evaluate(rows) == pytest.approx(math.sqrt((3 * 0.25 + 0.0625) / 4))
    assert RmspeEvaluator().isLargerBetter() is False


def test_trials_are_reproducible_and_inside_the_space(spark):
    from tickvol.ml.tuning import SEARCH_SPACE, sample_trials, trial_params

    a = sample_trials(spark, 25, seed=42).orderBy("trial_id").collect()
    b = sample_trials(spark, 25, seed=42).orderBy("trial_id").collect()
    c = sample_trials(spark, 25, seed=7).orderBy("trial_id").collect()
    assert a == b and a != c
    for row in a:
        for name, kind, lo, hi in SEARCH_SPACE:
            v = row[name]
            if kind == "option":
                assert v in lo
            else:
                assert lo <= v < hi
        p = trial_params(row.asDict())
        assert p.learning_rate == 1.0 and p.seed == 42
        assert p.max_rounds == min(2000, row["n_estimators"])
        assert p.min_data_in_leaf == row["min_data_in_leaf"]
        assert set(p.not_applied) == {"reg_alpha", "reg_lambda"}


def test_estimator_mapping():
    from tickvol.ml.boosting import gbt_estimator

    e = gbt_estimator(BoostingParams(learning_rate=1.0, max_depth=3, num_leaves=5), 10, 1000.0)
    assert e.getStepSize() == 0.5 and e.getMaxDepth() == 2 and e.getMaxIter() == 10
    assert e.getMaxBins() == 255 and e.getMinWeightFractionPerNode() == pytest.approx(19.5 / 1000)
    stumpless = gbt_estimator(BoostingParams(min_data_in_leaf=600), 10, 1000.0)
    assert stumpless.getMaxDepth() == 0


def test_weighted_fit_equals_trade_grain_fit(spark, data_root):
    from tickvol.plans import linear

    data_dir = f"{data_root}/sf0.01"
    plain = linear.linear_fit(spark, data_dir).first()
    weighted = linear.weighted_linear_fit(spark, data_dir).first()
    for k in ("w_vol", "w_vol2", "intercept"):
        assert weighted[k] == pytest.approx(plain[k], rel=1e-8)


def test_validation_curves_match_direct_metrics(spark):
    from tickvol.functions.metrics import rmspe
    from tickvol.ml.boosting import validation_curves

    random.seed(3)
    # Made-up weighted rows for the test: two features, positive labels, uneven copy counts.
    rows = [
        (0, i, random.random(), random.random(), 0.001 + random.random() * 0.004, float(1 + i % 3))
        for i in range(60)
    ]
    df = spark.createDataFrame(rows, f"stock_id int, time_id int, vol double, vol2 double, target double, {WEIGHT} double")
    params = BoostingParams(min_data_in_leaf=1)
    curves = validation_curves(fit_rounds(df, params, 6), df)
    for r in (3, 6):
        scored = fit_rounds(df, params, r).transform(df)
        direct = scored.agg(
            F.sqrt(F.sum(F.col(WEIGHT) * F.pow(F.col("target") - F.col("prediction"), 2)) / F.sum(WEIGHT)).alias("rmse"),
            rmspe("target", "prediction", WEIGHT).alias("rmspe"),
        ).first()
        assert curves[r - 1][1] == pytest.approx(direct["rmse"], rel=1e-9)
        assert curves[r - 1][2] == pytest.approx(direct["rmspe"], rel=1e-9)


def test_early_stopping_fit_respects_the_round_cap(spark):
    from tickvol.ml.boosting import fit_early_stopping

    random.seed(5)
    # Made-up weighted rows for the test: a smooth label the stumps keep improving on.
    rows = [(0, i, random.random(), random.random(), 0.002 + 0.003 * (i / 80), 1.0) for i in range(80)]
    df = spark.createDataFrame(rows, f"stock_id int, time_id int, vol double, vol2 double, target double, {WEIGHT} double")
    fit = fit_early_stopping(df, None, BoostingParams(min_data_in_leaf=1, max_rounds=12), patience=5)
    assert fit.fitted_rounds in (6, 12)
    assert 1 <= fit.kept_rounds <= fit.stop_round <= fit.fitted_rounds
    assert len(fit.curves) == fit.fitted_rounds
    assert fit.model.stages[-1].getNumTrees == fit.kept_rounds


def test_tuned_parameters_round_trip(spark, tmp_path):
    from tickvol.ml.tuning import sample_trials, trial_params
    from tickvol.plans.boosting import PARAMS_SCHEMA, best_params_row, read_best_params

    row = sample_trials(spark, 3, seed=42).orderBy("trial_id").collect()[1].asDict()
    path = str(tmp_path / "best_params")
    spark.createDataFrame([best_params_row(row)], PARAMS_SCHEMA).write.parquet(path)
    stored = spark.read.parquet(path).first()
    assert stored["boosting"] == "gbdt" and stored["n_estimators"] == row["n_estimators"]
    assert read_best_params(spark, path) == trial_params(row)


def _grid(spark, copies):
    # Made-up rows for the test: a 5 x 3 grid of feature values, each with several labels, some of them 0.
    rows = [(0, i, float(i % 5), float(i % 3), float((i * i) % 7 + i % 5), 1.0 + i % 4) for i in range(15 * copies)]
    return spark.createDataFrame(rows, f"stock_id int, time_id int, vol double, vol2 double, target double, {WEIGHT} double")


def test_summed_rows_give_the_trees_and_curves_of_single_rows(spark):
    from tickvol.ml.boosting import fit_early_stopping, tree_rows, validation_curves

    train = _grid(spark, 12)
    for valid in (train.where("time_id % 2 = 0"), train.where("target != 0")):
        # 180 rows: more than the combinations of 8 ranges, fewer than those of 255.
        few, many = (
            fit_early_stopping(train, valid, BoostingParams(max_bins=b, max_depth=2, num_leaves=4, max_rounds=9), 3, metrics=("rmse",))
            for b in (8, 255)
        )
        assert tree_rows(few.model.stages[:-1], train, "target").count() <= 2 * 15
        assert tree_rows(many.model.stages[:-1], train, "target").count() == 180
        assert [c[1:] for c in few.curves] == [pytest.approx(c[1:], rel=1e-9) for c in many.curves]
        assert validation_curves(few.model, valid)[-1] == pytest.approx(validation_curves(many.model, valid)[-1], rel=1e-9)
        a, b = ([r["prediction"] for r in f.model.transform(valid).orderBy("time_id").collect()] for f in (few, many))
        assert a == pytest.approx(b, rel=1e-9)


def test_rules_that_share_a_fit_keep_what_each_alone_would(spark):
    from tickvol.ml.boosting import fit_early_stopping, fit_stopping_rules

    train, params = _grid(spark, 4), BoostingParams(min_data_in_leaf=1, max_rounds=12)
    valid, rules = train.where("time_id % 3 = 0"), [("rmse", "rmspe"), ("rmse",)]
    for fit, metrics in zip(fit_stopping_rules(train, valid, params, 3, rules), rules):
        alone = fit_early_stopping(train, valid, params, 3, metrics=metrics)
        assert (fit.kept_rounds, fit.model.stages[-1].getNumTrees) == (alone.kept_rounds, alone.kept_rounds)
        a, b = ([r["prediction"] for r in f.model.transform(valid).orderBy("time_id").collect()] for f in (fit, alone))
        assert a == pytest.approx(b, rel=1e-12)


def test_rows_scanned_per_round_do_not_grow_with_the_table(spark):
    from tickvol.ml.boosting import input_stages, tree_rows

    # Made-up features, no two alike; a third of the rows share one value, which gets a range of its own.
    rows = spark.range(20_000).selectExpr(
        "IF(id % 3 = 0, 0D, rand(1)) AS vol", "rand(2) AS vol2", "rand(3) + 1 AS target", f"1D AS {WEIGHT}"
    ).localCheckpoint()
    inputs = input_stages(rows, ["vol", "vol2"], 10)
    assert all(len(s) - 1 <= 10 for s in inputs[0].getSplitsArray())
    made = tree_rows(inputs, rows, "target")
    # So few sums are one partition: more of them would only be more tasks in each round.
    assert made.rdd.getNumPartitions() == 1
    summed = made.collect()
    assert len(summed) <= 10 * 10 and sum(r[WEIGHT] for r in summed) == 20_000
    zeros = inputs[0].transform(rows).groupBy("_range_vol").agg(F.min("vol").alias("low"), F.max("vol").alias("high")).where("low = 0").first()
    assert zeros["high"] == 0
