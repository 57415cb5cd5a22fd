"""Boosted-tree jobs: holdout training, scoring, cross-validation, k-fold and tuning.

Settings: squared error, learning rate 1, plain
boosting, seed 42; the holdout job uses depth 1 (two leaves), at most 2000
rounds and a patience of 100 rounds, validating on its training rows unless
told otherwise; cross-validation and k-fold use a patience of 20 on the
held-out rows. All fits run on weighted rows (one per bucket and side), and
every stored artefact (training table, models, metrics, trials, parameters)
is a table or model folder under the run's work folder.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvol.ml.boosting import STOP_METRICS, BoostingFit, BoostingParams, fit_rounds, fit_stopping_rules
from tickvol.ml.rows import WEIGHT, collapse_rows
from tickvol.ml.tuning import FIXED, SEARCH_SPACE, fold_inputs, fold_table, run_folds, sample_trials, trial_params, weighted_split_rows
from tickvol.operators import book as B
from tickvol.operators import splits as S
from tickvol.operators.scoring import cv_summary, mark_best, regression_report, trial_objective
from tickvol.plans.features import write_table
from tickvol.plans.linear import score_with_model
from tickvol.plans.training import shared_training_table
from tickvol.session import complete_table, files_fingerprint, matching_paths, new_run, new_work_dir, shared_dir
from tickvol.sources.sinks import append_metrics, write_predictions
from tickvol.sources.tables import Dataset

HOLDOUT_PARAMS = BoostingParams()
HOLDOUT_PATIENCE = 100
CV_PATIENCE = 20
N_SPLITS = 5
N_TRIALS = 10
TRIAL_THREADS = 4


@dataclass
class HoldoutRun:
    out_dir: str
    model_path: str
    fit: BoostingFit
    metrics: DataFrame
    predictions: DataFrame


def run_train_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: BoostingParams = HOLDOUT_PARAMS,
    patience: int = HOLDOUT_PATIENCE,
    validate_on: str = "train",
    test_size: float = 0.3,
    leak_free: bool = False,
    scope: str = "stock",
    metrics: tuple[str, ...] = STOP_METRICS,
) -> HoldoutRun:
    """Shuffled holdout: fit with early stopping, save the model, score the test rows.

    ``validate_on="train"`` (the default) stops on the training rows, which is
    optimistic; ``"test"`` stops on the test rows. By default the split is per
    trade row, so copies of a bucket can land on both sides; ``leak_free``
    splits by bucket instead. ``scope`` is passed to the features, and ``metrics``
    are the validation metrics that may stop the fit.
    """
    out_dir = out_dir or new_work_dir(spark, "holdout")
    return run_holdout_rules(spark, data_dir, {out_dir: metrics}, params, patience, validate_on, test_size, leak_free, scope)[0]


def run_holdout_rules(
    spark: SparkSession,
    data_dir: str,
    rules: dict[str, tuple[str, ...]],
    params: BoostingParams = HOLDOUT_PARAMS,
    patience: int = HOLDOUT_PATIENCE,
    validate_on: str = "train",
    test_size: float = 0.3,
    leak_free: bool = False,
    scope: str = "stock",
) -> list[HoldoutRun]:
    """:func:`run_train_holdout` for several stopping rules, by output folder, on one split and one chain of rounds."""
    table = shared_training_table(spark, data_dir, scope)
    keys = S.BUCKET_KEY if leak_free else S.ROW_KEY
    split = S.holdout_split(table, test_size, key_cols=keys)
    rows = write_table(collapse_rows(split, by=["is_test"]), f"{next(iter(rules))}/weighted_rows.parquet")
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    valid = train if validate_on == "train" else test
    fits = fit_stopping_rules(train, valid, params, patience, list(rules.values()))
    return [_holdout_run(fit, split, rows, out_dir) for out_dir, fit in zip(rules, fits)]


def _holdout_run(fit: BoostingFit, split: DataFrame, rows: DataFrame, out_dir: str) -> HoldoutRun:
    """Saves the model and scores the test rows of ``split``; ``rows`` are its weighted rows."""
    model_path = f"{out_dir}/model"
    fit.model.write().save(model_path)
    preds = fit.model.transform(split.where(F.col("is_test")))
    counts = rows.groupBy().agg(
        F.sum(F.when(~F.col("is_test"), F.col(WEIGHT))).cast("long").alias("n_train"),
        F.sum(F.when(F.col("is_test"), F.col(WEIGHT))).cast("long").alias("n_test"),
    ).first()
    report = regression_report(preds, metrics=["mae", "mse", "r2", "rmspe"]).select(
        "mae",
        "mse",
        "r2",
        "rmspe",
        F.lit(counts["n_train"] or 0).cast("long").alias("n_train"),
        F.lit(counts["n_test"] or 0).cast("long").alias("n_test"),
    )
    stored = append_metrics(
        report.withColumns({"job": F.lit("train_holdout"), "rounds": F.lit(fit.kept_rounds)}), f"{out_dir}/metrics"
    )
    return HoldoutRun(out_dir, model_path, fit, stored.drop("job"), preds)


def train_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test MAE, MSE, R2 and RMSPE of the holdout boosted model, with the split sizes."""
    return run_train_holdout(spark, data_dir).metrics.drop("rounds")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of the holdout job with the model's predictions."""
    run = run_train_holdout(spark, data_dir)
    return run.predictions.select("stock_id", "time_id", "dup", "target", "prediction")


def gbt_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-round validation RMSE and RMSPE of the holdout model, up to at least the stop."""
    run = run_train_holdout(spark, data_dir)
    schema = T.StructType(
        [
            T.StructField("round", T.IntegerType()),
            T.StructField("rmse", T.DoubleType()),
            T.StructField("rmspe", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(int(r), float(a), float(b)) for r, a, b in run.fit.curves], schema)


def score_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every test bucket with the saved holdout model and writes the predictions file."""
    run = run_train_holdout(spark, data_dir)
    model = PipelineModel.load(run.model_path)
    out = f"{run.out_dir}/predictions.csv"
    return score_with_model(spark, Dataset(spark, data_dir).book_test(), model, out)


def gbt_fit(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Boosted trees with the holdout settings fitted on all training rows for ``rounds`` rounds."""
    out_dir = new_work_dir(spark, "gbt")
    table = shared_training_table(spark, data_dir)
    rows = write_table(collapse_rows(table), f"{out_dir}/weighted_rows.parquet")
    model = fit_rounds(rows, HOLDOUT_PARAMS, rounds)
    return model.transform(rows).select("stock_id", "time_id", "prediction")


def _shuffle_rows(spark: SparkSession, table: DataFrame, out_dir: str) -> DataFrame:
    splits = S.shuffle_split(table, N_SPLITS).where(F.col("is_test") | F.col("is_train"))
    return weighted_split_rows(table, splits, "split_id", "is_test", f"{out_dir}/shuffle_rows.parquet")


def _shuffle_parts(rows: DataFrame):
    def parts(s: int):
        part = rows.where(F.col("split_id") == s)
        return part.where(~F.col("is_test")), part.where(F.col("is_test"))

    return parts


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shuffled split: test-row count and RMSPE of a model stopped early on the test rows."""
    out_dir = new_work_dir(spark, "cv")
    table = shared_training_table(spark, data_dir)
    rows = _shuffle_rows(spark, table, out_dir)
    results = run_folds(_shuffle_parts(rows), list(range(N_SPLITS)), HOLDOUT_PARAMS, CV_PATIENCE, threads=N_SPLITS)
    return fold_table(spark, results, "split_id").select("split_id", "n_test", "rmspe")


# --- tuning -----------------------------------------------------------------

TRIAL_SCHEMA = T.StructType(
    [
        T.StructField("trial_id", T.IntegerType()),
        T.StructField("split_id", T.IntegerType()),
        T.StructField("rmspe", T.DoubleType()),
        T.StructField("kept_rounds", T.IntegerType()),
    ]
)


def _store_for(spark: SparkSession, data_dir: str, n_trials: int, seed: int) -> str:
    """A stable folder per dataset state and search, so a restarted search finds its stored trials."""
    ds = Dataset(spark, data_dir)
    inputs = files_fingerprint(spark, ds.training_inputs())
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = f"{where}|{inputs}|{n_trials}|{seed}|{N_SPLITS}|{CV_PATIENCE}|{SEARCH_SPACE}|{FIXED}"
    return f"{shared_dir(spark)}/search-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


@dataclass
class SearchRun:
    store: str
    trials: DataFrame
    scores: DataFrame
    objectives: DataFrame
    best: dict
    training: DataFrame
    rows: DataFrame


def run_search(spark: SparkSession, data_dir: str, n_trials: int = N_TRIALS, seed: int = 42) -> SearchRun:
    """Scores every sampled trial by cross-validation on the shared shuffled splits.

    Each finished trial's split scores are stored in the trial table; a
    restarted search reads it and fits only the trials still missing. Four
    trials (each with its five fits) run at a time: each fit is a chain of
    short jobs, so concurrent fits keep the cluster busy. The rows of a split
    are read and summed up once for the fits of all trials.
    """
    store = _store_for(spark, data_dir, n_trials, seed)
    run = new_run(store)
    table = shared_training_table(spark, data_dir)
    rows_path = complete_table(spark, store, "shuffle_rows.parquet")
    rows = spark.read.parquet(rows_path) if rows_path else _shuffle_rows(spark, table, run)
    trials_path = complete_table(spark, store, "trials.parquet")
    if not trials_path:
        trials_path = f"{run}/trials.parquet"
        sample_trials(spark, n_trials, seed).write.parquet(trials_path)
    trials = spark.read.parquet(trials_path)
    drawn = trials.orderBy("trial_id").collect()
    parts, splits = _shuffle_parts(rows), list(range(N_SPLITS))
    missing = [r for r in drawn if not complete_table(spark, store, f"trial_scores/{int(r['trial_id'])}")]
    ready = fold_inputs(parts, splits) if missing else {}

    def score_trial(row) -> str:
        # Each trial writes its own folder, so concurrent trials never share an output path,
        # and a complete folder means a finished trial that a restart skips.
        name = f"trial_scores/{int(row['trial_id'])}"
        finished = complete_table(spark, store, name)
        if finished:
            return finished
        params = trial_params(row.asDict())
        results = run_folds(parts, splits, params, CV_PATIENCE, threads=N_SPLITS, ready=ready)
        scored = spark.createDataFrame(
            [(int(row["trial_id"]), r.split, None if r.rmspe is None else float(r.rmspe), int(r.fit.kept_rounds)) for r in results],
            TRIAL_SCHEMA,
        )
        scored.write.parquet(f"{run}/{name}")
        return f"{run}/{name}"

    try:
        with ThreadPoolExecutor(max_workers=TRIAL_THREADS) as pool:
            scored = list(pool.map(score_trial, drawn))
    finally:
        for own in ready.values():
            own.release()
    scores = spark.read.schema(TRIAL_SCHEMA).parquet(*scored)
    objectives = mark_best(trial_objective(scores))
    best_id = objectives.where("is_best").first()["trial_id"]
    best_row = trials.where(F.col("trial_id") == best_id).first().asDict()
    return SearchRun(store, trials, scores, objectives, best_row, table, rows)


def tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sampled trial with its objective (median split RMSPE) and the best one marked."""
    return run_search(spark, data_dir).objectives.select("trial_id", "objective", "is_best")


PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("num_leaves", T.IntegerType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("boosting", T.StringType()),
        T.StructField("colsample_bytree", T.DoubleType()),
        T.StructField("reg_alpha", T.DoubleType()),
        T.StructField("reg_lambda", T.DoubleType()),
        T.StructField("min_data_in_leaf", T.IntegerType()),
        T.StructField("min_split_gain", T.DoubleType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("not_applied", T.ArrayType(T.StringType())),
    ]
)


def best_params_row(best: dict) -> tuple:
    """The stored parameter values of the best trial (values, not option indices), fixed ones overlaid."""
    p = trial_params(best)
    return (
        p.max_depth,
        p.num_leaves,
        int(best["n_estimators"]),
        "gbdt",
        p.colsample_bytree,
        p.reg_alpha,
        p.reg_lambda,
        p.min_data_in_leaf,
        p.min_split_gain,
        float(FIXED["learning_rate"]),
        int(FIXED["seed"]),
        p.not_applied,
    )


def read_best_params(spark: SparkSession, path: str) -> BoostingParams:
    """Reads stored tuned parameters back into boosting settings."""
    r = spark.read.schema(PARAMS_SCHEMA).parquet(path).first()
    return BoostingParams().with_overrides(
        max_depth=r["max_depth"],
        num_leaves=r["num_leaves"],
        max_rounds=min(BoostingParams().max_rounds, r["n_estimators"]),
        colsample_bytree=r["colsample_bytree"],
        reg_alpha=r["reg_alpha"],
        reg_lambda=r["reg_lambda"],
        min_data_in_leaf=r["min_data_in_leaf"],
        min_split_gain=r["min_split_gain"],
        learning_rate=r["learning_rate"],
        seed=r["seed"],
    )


def read_params_file(spark: SparkSession, path: str) -> BoostingParams:
    """Boosting settings from a JSON file of parameter values; settings it leaves out keep their defaults.

    ``n_estimators`` caps the rounds. The learning rate and the seed are those of all training jobs.
    """
    stored = spark.read.schema(PARAMS_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(path).first()
    values = {k: v for k, v in stored.asDict().items() if k not in ("boosting", "not_applied", *FIXED)}
    return BoostingParams().with_overrides(max_rounds=values.pop("n_estimators"), **values, **FIXED)


@dataclass
class TuneRun:
    search: SearchRun
    params_path: str
    metrics: DataFrame


def run_tune_job(spark: SparkSession, data_dir: str) -> TuneRun:
    """Search, store the best parameters, cross-validate them again and store the CV metrics."""
    search = run_search(spark, data_dir)
    run_dir = new_work_dir(spark, "tune")
    trial_table = search.trials.join(search.objectives, "trial_id", "inner").withColumn(
        "not_applied", F.array(F.lit("reg_alpha"), F.lit("reg_lambda"))
    )
    trial_table.write.parquet(f"{run_dir}/trials")
    params_path = f"{run_dir}/best_params"
    spark.createDataFrame([best_params_row(search.best)], PARAMS_SCHEMA).write.parquet(params_path)
    params = read_best_params(spark, params_path)
    results = run_folds(_shuffle_parts(search.rows), list(range(N_SPLITS)), params, CV_PATIENCE, threads=N_SPLITS)
    folds = fold_table(spark, results, "split_id")
    summary = cv_summary(folds, "split_id").select("mean", "median", "std", "all")
    stored = append_metrics(summary.withColumn("job", F.lit("tune_job")), f"{run_dir}/metrics")
    return TuneRun(search, params_path, stored.drop("job"))


def tune_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, population std and list of the best trial's five split RMSPEs."""
    return run_tune_job(spark, data_dir).metrics


# --- k-fold -----------------------------------------------------------------


@dataclass
class KFoldRun:
    out_dir: str
    folds: DataFrame
    oof: DataFrame
    summary: DataFrame
    model_paths: list[str]


def run_kfold(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams,
    out_dir: str | None = None,
    n_folds: int = 5,
    patience: int = CV_PATIENCE,
    table: DataFrame | None = None,
    metrics: tuple[str, ...] = STOP_METRICS,
) -> KFoldRun:
    """One model per fold, stopped early on its held-out fold by the chosen ``metrics``.

    Keeps the models, as ``model_<fold>`` under ``out_dir``, and the out-of-fold predictions.
    """
    out_dir = out_dir or new_work_dir(spark, "kfold")
    table = table if table is not None else shared_training_table(spark, data_dir)
    # The fold assignment is stored partitioned by fold, so each fold's predictions read only its rows.
    S.kfold_split(table, n_folds).write.partitionBy("fold").parquet(f"{out_dir}/folds.parquet")
    folds = spark.read.parquet(f"{out_dir}/folds.parquet").withColumn("fold", F.col("fold").cast("int"))
    rows = write_table(collapse_rows(folds, by=["fold"]), f"{out_dir}/fold_rows.parquet")

    def parts(k: int):
        return rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)

    results = run_folds(parts, list(range(n_folds)), params, patience, threads=n_folds, metrics=metrics)
    paths = []
    oof_parts = []
    for r in results:
        path = f"{out_dir}/model_{r.split}"
        r.fit.model.write().save(path)
        paths.append(path)
        oof_parts.append(r.fit.model.transform(folds.where(F.col("fold") == r.split)))
    oof = oof_parts[0]
    for p in oof_parts[1:]:
        oof = oof.unionByName(p)
    oof = oof.select("stock_id", "time_id", "dup", "fold", "prediction")
    per_fold = fold_table(spark, results, "fold")
    summary = cv_summary(per_fold, "fold").select("mean", "median", "std", "all")
    stored = append_metrics(summary.withColumn("job", F.lit("kfold")), f"{out_dir}/metrics")
    return KFoldRun(out_dir, per_fold, oof, stored.drop("job"), paths)


def kfold_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: training and test sizes and the RMSPE of the fold's out-of-fold predictions."""
    run = run_kfold(spark, data_dir, HOLDOUT_PARAMS)
    return run.folds.select("fold", "n_train", "n_test", "rmspe")


def kfold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models per fold with the tuned parameters read back from storage; RMSPE per fold."""
    tuned = run_tune_job(spark, data_dir)
    params = read_best_params(spark, tuned.params_path)
    run = run_kfold(spark, data_dir, params, table=tuned.search.training)
    return run.folds.select("fold", "n_test", "rmspe")


def oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row predicted by the fold model that did not see it."""
    tuned = run_tune_job(spark, data_dir)
    params = read_best_params(spark, tuned.params_path)
    return run_kfold(spark, data_dir, params, table=tuned.search.training).oof


# --- scoring with saved models ----------------------------------------------


def score_with_folds(spark: SparkSession, book: DataFrame, models_dir: str, out_path: str) -> DataFrame:
    """Scores every bucket of a book with all fold models saved under ``models_dir``.

    The forecast ``target`` is the models' mean prediction and is written as ``row_id,target``
    CSV to ``out_path``; ``lowest`` and ``highest`` show how far the models disagree. Nothing is
    fitted and no training data is read.
    """
    paths = matching_paths(spark, f"{models_dir}/model_*")
    if not paths:
        raise ValueError(f"no fold models under {models_dir}")
    with ThreadPoolExecutor(max_workers=N_SPLITS) as pool:
        models = list(pool.map(PipelineModel.load, paths))
    scored = B.book_features(book)
    names = [f"_fold{i}" for i in range(len(models))]
    for name, model in zip(names, models):
        scored = model.transform(scored).select(*scored.columns, F.col("prediction").alias(name))
    mean = sum(map(F.col, names), F.lit(0.0)) / len(names)
    out = write_table(
        scored.select("row_id", mean.alias("target"), F.least(*names).alias("lowest"), F.greatest(*names).alias("highest")),
        f"{new_work_dir(spark, 'fold_scores')}/scores.parquet",
    )
    write_predictions(out, out_path)
    return out


def holdout_test_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics with early stopping on the test rows, by either metric or by RMSE alone.

    The test rows choose the rounds, so the metrics are optimistic.
    """
    names = {"either": STOP_METRICS, "rmse": ("rmse",)}
    rules = {new_work_dir(spark, f"holdout-{name}"): metrics for name, metrics in names.items()}
    runs = dict(zip(names, run_holdout_rules(spark, data_dir, rules, validate_on="test")))
    rows = [
        run.metrics.select(F.lit(name).alias("stop_metric"), F.col("rounds").cast("int"), "mae", "mse", "r2", "rmspe", "n_train", "n_test")
        for name, run in runs.items()
    ]
    return rows[0].unionByName(rows[1])
