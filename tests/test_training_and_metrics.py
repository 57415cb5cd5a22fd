"""Training table, metrics and score summaries on hand-worked inputs."""

import math
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickvol.functions import metrics as M
from tickvol.operators import labels as L
from tickvol.operators.scoring import (
    best_trial,
    cv_summary,
    early_stopping,
    exact_median,
    mark_best,
    regression_report,
    trial_objective,
    value_range,
)


def test_training_table_repeats_buckets_per_trade(spark):
    # Made-up features, labels and trades for the test.
    features = spark.createDataFrame(
        [(5, 0, 0.1, 0.2, "0-5"), (11, 0, 0.3, 0.4, "0-11"), (5, 1, 0.5, 0.6, "1-5"), (5, 2, 0.7, 0.8, "2-5")],
        "time_id int, stock_id int, vol double, vol2 double, row_id string",
    )
    labels = spark.createDataFrame(
        [(0, 5, 0.002), (0, 5, 0.002), (0, 11, 0.003), (1, 5, 0.004), (9, 5, 0.005), (2, 5, None)],
        "stock_id int, time_id int, target double",
    )
    trades = spark.createDataFrame(
        [(0, 5, 1, None, None, None)] * 3 + [(1, 5, 2, 1.0, 3, 1), (2, 5, 3, 1.0, 3, 1), (9, 5, 4, 1.0, 3, 1)],
        "stock_id int, time_id int, seconds_in_bucket int, price double, size int, order_count int",
    )
    t = L.training_table(features, trades, labels).collect()
    assert sorted((r["row_id"], r["dup"]) for r in t) == [("0-5", 1), ("0-5", 2), ("0-5", 3), ("1-5", 1)]
    joined = L.join_features_labels(features, L.label_trades(trades, labels)).collect()
    assert sorted(map(tuple, joined)) == sorted(map(tuple, t))
    b = {r["row_id"]: r["n_trades"] for r in L.training_table_bucket_grain(features, trades, labels).collect()}
    assert b == {"0-5": 3, "1-5": 1}
    cov = L.label_coverage(
        features.select("stock_id", "time_id"), trades, labels
    ).first().asDict()
    assert cov["trained"] == 2 and cov["label_no_book"] == 1 and cov["trade_no_book"] == 1
    assert cov["null_labels"] == 1 and cov["book_no_label"] == 1 and cov["book_no_trade"] == 1


def _scores(spark, rows):
    return spark.createDataFrame(rows, "g int, target double, prediction double")


# Made-up labels and predictions for the test.
BASE = [(1, 0.002, 0.003), (1, 0.004, 0.003), (1, 0.005, 0.005), (1, 0.001, 0.001)]


def test_metrics_hand_case(spark):
    r = regression_report(_scores(spark, BASE)).first()
    assert r["mae"] == pytest.approx(0.0005)
    assert r["mse"] == pytest.approx(5e-7)
    assert r["r2"] == pytest.approx(0.8)
    assert r["r2_epsilon"] == pytest.approx(0.801980, abs=1e-6)
    assert r["rmspe"] == pytest.approx(0.279508, abs=1e-6)
    assert r["mape"] == pytest.approx(18.75)


def test_rmspe_zero_labels(spark):
    same = regression_report(_scores(spark, BASE + [(1, 0.0, 0.0), (1, 0.003, None)]), metrics=["rmspe"]).first()
    assert same["rmspe"] == pytest.approx(0.279508, abs=1e-6)
    blown = regression_report(_scores(spark, BASE + [(1, 0.0, 0.001)]), metrics=["rmspe"]).first()
    assert blown["rmspe"] == math.inf
    empty = regression_report(_scores(spark, [(1, 0.0, 0.0)]), metrics=["rmspe"]).first()
    assert empty["rmspe"] is None


def test_weighted_rmspe_equals_repeated_rows(spark):
    rows = spark.createDataFrame([(0.002, 0.003, 3.0), (0.004, 0.003, 1.0)], "target double, prediction double, w double")
    weighted = rows.agg(M.rmspe(weight="w")).first()[0]
    repeated = math.sqrt((3 * 0.25 + 0.0625) / 4)
    assert weighted == pytest.approx(repeated)


def test_r2_constant_label(spark):
    perfect = regression_report(_scores(spark, [(1, 0.002, 0.002), (1, 0.002, 0.002)]), metrics=["r2"]).first()
    off = regression_report(_scores(spark, [(1, 0.002, 0.003), (1, 0.002, 0.002)]), metrics=["r2"]).first()
    assert perfect["r2"] == 1.0 and off["r2"] == 0.0


def test_report_with_total_row(spark):
    rows = BASE + [(2, 0.002, 0.002)]
    r = {x["g"]: x for x in regression_report(_scores(spark, rows), group_by=["g"], with_total=True).collect()}
    assert set(r) == {1, 2, None}
    assert r[None]["rows"] == 5


def test_cv_summary(spark):
    scores = spark.createDataFrame([(i, v) for i, v in enumerate([0.30, 0.22, 0.25, 0.20, 0.53])], "fold int, rmspe double")
    s = cv_summary(scores, "fold").first()
    assert s["mean"] == pytest.approx(0.30)
    assert s["median"] == pytest.approx(0.25)
    assert s["std"] == pytest.approx(0.119833, abs=1e-6)
    assert s["all"] == pytest.approx([0.30, 0.22, 0.25, 0.20, 0.53])
    even = cv_summary(scores.where("fold < 4"), "fold").first()
    assert even["median"] == pytest.approx(0.235)
    inf = cv_summary(scores.union(spark.createDataFrame([(9, math.inf)], "fold int, rmspe double")), "fold").first()
    assert math.isnan(inf["std"]) and inf["mean"] == math.inf


def test_trials_objective_and_best(spark):
    scores = spark.createDataFrame(
        [(0, 0.3), (0, 0.1), (0, 0.2), (1, 0.2), (1, 0.2), (2, None), (3, math.inf), (3, math.inf), (3, 0.1)],
        "trial_id int, rmspe double",
    )
    obj = trial_objective(scores)
    got = {r["trial_id"]: r["objective"] for r in obj.collect()}
    assert got == {0: pytest.approx(0.2), 1: pytest.approx(0.2), 3: math.inf}
    best = best_trial(obj).collect()
    assert [(r["trial_id"], r["objective"]) for r in best] == [(0, pytest.approx(0.2))]
    marked = {r["trial_id"]: r["is_best"] for r in mark_best(obj).collect()}
    assert marked == {0: True, 1: False, 3: False}


@pytest.mark.parametrize("patience,stop,best", [(2, 4, 2), (3, 5, 5)])
def test_early_stopping_curve(spark, patience, stop, best):
    curve = spark.createDataFrame([(1, i + 1, v) for i, v in enumerate([5.0, 4.0, 4.5, 4.2, 3.0])], "c int, round int, loss double")
    r = early_stopping(curve, patience, ["c"]).first()
    assert (r["stop_round"], r["best_round"]) == (stop, best)
    assert r["rounds"] == 5


def test_label_trades_drops_unlabelled(spark):
    trades = spark.createDataFrame([(0, 1, 1, 1.0, 1, 1), (0, 2, 1, 1.0, 1, 1)], "stock_id int, time_id int, seconds_in_bucket int, price double, size int, order_count int")
    labels = spark.createDataFrame([(0, 1, 0.0)], "stock_id int, time_id int, target double")
    out = L.label_trades(trades, labels).collect()
    assert [(r["time_id"], r["target"]) for r in out] == [(1, 0.0)]
    counts = L.bucket_trade_counts(
        trades.union(spark.createDataFrame([(0, 1, 2, None, 2**31 - 1, None)] * 2, trades.schema))
    ).where(F.col("time_id") == 1).first()
    assert counts["n_trades"] == 3 and counts["volume"] == 1 + 2 * (2**31 - 1)


def _python_metrics(pairs):
    both = [(y, p) for y, p in pairs if y is not None and p is not None]
    out = {"rows": len(pairs)}
    if not both:
        return {**out, "mae": None, "mse": None, "rmspe": None, "mape": None, "r2_epsilon": None}
    n = len(both)
    res = sum((y - p) ** 2 for y, p in both)
    mean = sum(y for y, _ in both) / n
    tot = sum((y - mean) ** 2 for y, _ in both)
    terms = [((p - y) / y) ** 2 for y, p in both if y != 0]
    blown = any(y == 0 and p != 0 for y, p in both)
    out["mae"] = sum(abs(y - p) for y, p in both) / n
    out["mse"] = res / n
    out["r2_epsilon"] = 1 - res / (tot + 1e-7)
    out["mape"] = 100 * sum(abs(y - p) / max(abs(y), 1e-7) for y, p in both) / n
    out["rmspe"] = math.inf if blown else (math.sqrt(sum(terms) / len(terms)) if terms else None)
    return out


value = st.one_of(st.none(), st.just(0.0), st.floats(0.0005, 0.01))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(value, value), min_size=1, max_size=12))
def test_metrics_match_plain_formulas(spark, pairs):
    got = regression_report(_scores(spark, [(1, y, p) for y, p in pairs])).first().asDict()
    want = _python_metrics(pairs)
    for k, v in want.items():
        if v is None:
            assert got[k] is None, k
        elif math.isinf(v):
            assert got[k] == v, k
        else:
            assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12), k


# Made-up scores for the test: odd, even, equal, tiny, infinite and missing ones.
MEDIANS = {
    1: [3.0, 1.0, 2.0], 2: [4.0, 1.0, 2.0, 3.5], 3: [0.5] * 7 + [9.0] * 6, 4: [math.inf, math.inf, 1.0], 5: [math.inf, 1.0],
    6: [-2.0, -1.0, -4.0, 0.0], 7: [5e-324, 0.0, -5e-324], 8: [7.25], 9: [None, 2.0, None], 10: [1e308, 1.0, -1e308, -math.inf], 11: [None],
    12: [1 + i / 1e6 for i in range(500)], 13: [math.nan, 1.0, 2.0], 14: [-0.0, 0.0, 1.0, -1.0],
}


def test_medians_equal_those_of_sorted_lists(spark):
    rows = [(g, v) for g, values in MEDIANS.items() for v in values]
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(spark.createDataFrame(rows, "g int, v double").repartition(5), "g", "v").collect()}
    known = {g: [v for v in values if v is not None] for g, values in MEDIANS.items()}
    order = lambda v: (math.isnan(v), v)
    want = {g: (len(v), statistics.median(sorted(v, key=order)) if g != 13 else 2.0) for g, v in known.items() if v}
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.floats(allow_nan=False) | st.sampled_from([0.1, 0.3])), min_size=1, max_size=60))
def test_median_of_any_scores(spark, rows):
    got = {r["g"]: r["median"] for r in exact_median(spark.createDataFrame(rows, "g int, v double"), "g", "v").collect()}
    for g in got:
        values = sorted(v for h, v in rows if h == g)
        lower, upper = values[(len(values) - 1) // 2], values[len(values) // 2]
        want = (lower + upper) / 2
        assert got[g] == want or math.isnan(got[g]) and math.isnan(want)


def test_value_ranges_ascend_with_the_values(spark):
    values = sorted([0.0, 5e-324, 1e-300, 1.0, 1.0 + 1e-15, 1.5, 1e300, math.inf, *(x / 977 for x in range(1, 4000))])
    frame = spark.createDataFrame([(v,) for v in [-v for v in reversed(values)] + values], "v double").coalesce(1)
    ranges = [r[0] for r in frame.select(value_range(F.col("v"))).collect()]
    assert ranges == sorted(ranges) and len(set(ranges)) > 4000
