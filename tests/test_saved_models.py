"""Parameters from a file, stopping on one metric, and scoring with saved fold models."""

import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tickvol.ml.boosting import BoostingParams, choose_rounds
from tickvol.operators import book as B
from tickvol.plans import boosting
from tickvol.sources.sinks import read_book_by_stock, write_book_by_stock
from tickvol.sources.tables import Dataset


def test_one_metric_can_stop_alone():
    curves = [(i, 1 / i, float("inf")) for i in range(1, 8)]
    assert choose_rounds(curves, 3) == (4, 1)
    assert choose_rounds(curves, 3, ("rmse",)) == (None, 7)


def test_folds_from_a_parameter_file_score_a_book(spark, data_root, tmp_path):
    data_dir, file = f"{data_root}/sf0.001", tmp_path / "params.json"
    file.write_text(json.dumps({"max_depth": 2, "num_leaves": 4, "n_estimators": 3, "min_data_in_leaf": 10}, indent=1))
    params = boosting.read_params_file(spark, str(file))
    assert (params.max_depth, params.max_rounds, params.min_data_in_leaf, params.learning_rate) == (2, 3, 10, 1.0)
    run = boosting.run_kfold(spark, data_dir, params, n_folds=2, metrics=("rmse",))
    assert all(1 <= r["rounds"] <= 3 and r["rmse"] > 0 for r in run.folds.collect())
    book = Dataset(spark, data_dir).book_test()
    scored = boosting.score_with_folds(spark, book, run.out_dir, str(tmp_path / "out.csv"))
    assert scored.where((F.col("lowest") > F.col("target") + 1e-12) | (F.col("highest") < F.col("target") - 1e-12)).isEmpty()
    assert scored.count() == book.select("stock_id", "time_id").distinct().count()
    with pytest.raises(ValueError):
        boosting.score_with_folds(spark, book, str(tmp_path), str(tmp_path / "none.csv"))


def test_fold_models_with_ranges_of_their_own_score_a_book(spark, data_root, tmp_path):
    # With 4 ranges for each feature, even the smallest table has more rows than combinations of ranges.
    data_dir, params = f"{data_root}/sf0.001", BoostingParams(max_bins=4, max_rounds=3, min_data_in_leaf=10)
    run = boosting.run_kfold(spark, data_dir, params, n_folds=2, metrics=("rmse",))
    models = [PipelineModel.load(path) for path in run.model_paths]
    assert all(len(m.stages) == 3 for m in models)
    assert models[0].stages[0].getSplitsArray() != models[1].stages[0].getSplitsArray()
    book = Dataset(spark, data_dir).book_test()
    scored = boosting.score_with_folds(spark, book, run.out_dir, str(tmp_path / "out.csv"))
    features = B.book_features(book).localCheckpoint()
    a, b = ({r["row_id"]: r["prediction"] for r in m.transform(features).collect()} for m in models)
    got = {r["row_id"]: (r["lowest"], r["target"], r["highest"]) for r in scored.collect()}
    assert got.keys() == a.keys()
    assert all(got[k] == pytest.approx((min(a[k], b[k]), (a[k] + b[k]) / 2, max(a[k], b[k]))) for k in got)


def test_features_of_a_book_without_sequence_numbers(spark, data_root, tmp_path):
    book, root = Dataset(spark, f"{data_root}/sf0.001").book_train(), str(tmp_path / "book")
    write_book_by_stock(book, root, numbered=False)
    want = {r["row_id"]: (r["vol"], r["vol2"]) for r in B.book_features(book).collect()}
    stock = min(want).split("-")[0]
    got = {r["row_id"]: (r["vol"], r["vol2"]) for r in B.book_features(read_book_by_stock(spark, root, [stock])).collect()}
    assert got.keys() == {k for k in want if k.split("-")[0] == stock}
    assert all(got[k] == pytest.approx(want[k], abs=1e-12) for k in got)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_book_by_stock(spark, root, ["999999"])
