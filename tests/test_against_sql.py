"""Every job with a reference SQL statement gives the same rows as DuckDB running it.

Both engines read the same Parquet tables; the check runs on a regular scale and
on the odd tables (NULLs, NaN, repeated rows and keys, zero and huge sizes).
"""

import os

import pytest
from frames import assert_same_rows

from tickvol.plans import baselines, features, linear, profiling, sql, training

CASES = {
    "book_features": (features.book_features, sql.BOOK_FEATURES_SQL),
    "book_features_bucket_scope": (features.book_features_bucket_scope, sql.BOOK_FEATURES_BUCKET_SCOPE_SQL),
    "test_features": (features.test_features, sql.TEST_FEATURES_SQL),
    "enrich_book": (features.enrich_book, sql.ENRICH_BOOK_SQL),
    "wap": (features.wap, sql.WAP_SQL),
    "fill_missing": (features.fill_missing, sql.FILL_MISSING_SQL),
    "project_columns": (features.project_columns, sql.PROJECT_COLUMNS_SQL),
    "row_id": (features.row_id, sql.ROW_ID_SQL),
    "log_return": (features.log_return, sql.LOG_RETURN_SQL),
    "log_return_bucket_scope": (features.log_return_bucket_scope, sql.LOG_RETURN_BUCKET_SCOPE_SQL),
    "realized_volatility": (features.realized_volatility, sql.REALIZED_VOLATILITY_SQL),
    "attach_volatility": (features.attach_volatility, sql.ATTACH_VOLATILITY_SQL),
    "bucket_mean": (features.bucket_mean, sql.BUCKET_MEAN_SQL),
    "feature_drift": (features.feature_drift, sql.FEATURE_DRIFT_SQL),
    "order_features": (features.order_features, sql.ORDER_FEATURES_SQL),
    "book_validation": (features.book_validation, sql.BOOK_VALIDATION_SQL),
    "test_book_validation": (features.test_book_validation, sql.TEST_BOOK_VALIDATION_SQL),
    "scan_book": (features.scan_book, sql.SCAN_BOOK_SQL),
    "scan_trades": (features.scan_trades, sql.SCAN_TRADES_SQL),
    "training_table": (training.training_table, sql.TRAINING_TABLE_SQL),
    "training_table_bucket_grain": (training.training_table_bucket_grain, sql.TRAINING_TABLE_BUCKET_GRAIN_SQL),
    "label_trades": (training.label_trades, sql.LABEL_TRADES_SQL),
    "join_features_labels": (training.join_features_labels, sql.JOIN_FEATURES_LABELS_SQL),
    "bucket_trade_counts": (training.bucket_trade_counts, sql.BUCKET_TRADE_COUNTS_SQL),
    "label_coverage": (training.label_coverage, sql.LABEL_COVERAGE_SQL),
    "holdout_split": (training.holdout_split, sql.HOLDOUT_SPLIT_SQL),
    "shuffle_split": (training.shuffle_split, sql.SHUFFLE_SPLIT_SQL),
    "kfold_split": (training.kfold_split, sql.KFOLD_SPLIT_SQL),
    "select_fold": (training.select_fold, sql.SELECT_FOLD_SQL),
    "tail_split": (training.tail_split, sql.TAIL_SPLIT_SQL),
    "bucket_holdout_split": (training.bucket_holdout_split, sql.BUCKET_HOLDOUT_SPLIT_SQL),
    "assemble_features": (training.assemble_features, sql.ASSEMBLE_FEATURES_SQL),
    "naive_vol_baseline": (baselines.naive_vol_baseline, sql.NAIVE_VOL_BASELINE_SQL),
    "rmspe": (baselines.rmspe, sql.RMSPE_SQL),
    "mae": (baselines.mae, sql.MAE_SQL),
    "mse": (baselines.mse, sql.MSE_SQL),
    "r2_epsilon": (baselines.r2_epsilon, sql.R2_EPSILON_SQL),
    "mape": (baselines.mape, sql.MAPE_SQL),
    "regression_report": (baselines.regression_report, sql.REGRESSION_REPORT_SQL),
    "linear_fit": (linear.linear_fit, sql.LINEAR_FIT_SQL),
    "weighted_linear_fit": (linear.weighted_linear_fit, sql.WEIGHTED_LINEAR_FIT_SQL),
    "predict": (linear.predict, sql.PREDICT_SQL),
    "linear_job": (linear.linear_job, sql.LINEAR_JOB_SQL),
    "score_book_linear": (linear.score_book_linear, sql.SCORE_BOOK_LINEAR_SQL),
    "model_roundtrip": (linear.model_roundtrip, sql.MODEL_ROUNDTRIP_SQL),
    "profile_columns": (profiling.profile_columns, sql.PROFILE_COLUMNS_SQL),
    "sentinel_fill": (profiling.sentinel_fill, sql.SENTINEL_FILL_SQL),
    "detect_integral": (profiling.detect_integral, sql.DETECT_INTEGRAL_SQL),
    "narrow_types": (profiling.narrow_types, sql.NARROW_TYPES_SQL),
    "compact_table": (profiling.compact_table, sql.COMPACT_TABLE_SQL),
}

# Least-squares coefficients come from different solvers; compare them more loosely.
LOOSE = {"linear_fit", "weighted_linear_fit", "predict", "linear_job", "score_book_linear", "model_roundtrip"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, duck_views, name, scale):
    data_dir = f"{data_root}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    job, statement = CASES[name]
    got = job(spark, data_dir).toPandas()
    expected = duck_views(data_dir).execute(statement).df()
    rel = 1e-7 if name in LOOSE else 1e-9
    assert_same_rows(got, expected, rel=rel, abs_=1e-12)
