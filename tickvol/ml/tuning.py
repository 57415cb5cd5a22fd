"""Cross-validation and random search for the boosted model.

The search space is the tuning job's (two features, so a base
depth of 2). Trials are drawn by hashing ``(seed, parameter, trial_id)`` in a
Spark DataFrame: the draw of a trial never depends on the others, so a search
can be extended or resumed and always gives the same candidates. The sampled
boosting mode is recorded but always replaced by plain boosting, and the
learning rate, loss and seed are overlaid.

Fits are independent Spark jobs; a small thread pool runs several at once so
that the cluster stays busy while each one waits on its many short rounds.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvol.functions.metrics import rmspe
from tickvol.ml.boosting import STOP_METRICS, BoostingFit, BoostingParams, FitInput, fit_early_stopping, fit_input
from tickvol.ml.rows import WEIGHT
from tickvol.operators.splits import unit_hash

# The search space: (name, kind, low, high); a choice draws an integer in
# [low, high), a uniform draws a float in [low, high).
SEARCH_SPACE = [
    ("max_depth", "choice", 2, 4),
    ("num_leaves", "choice", 4, 12),
    ("n_estimators", "choice", 500, 2000),
    ("boosting", "option", ["gbdt", "dart", "goss"], None),
    ("colsample_bytree", "uniform", 0.1, 1.0),
    ("neg_bagging_fraction", "uniform", 0.1, 0.9),
    ("pos_bagging_fraction", "uniform", 0.1, 0.9),
    ("reg_alpha", "uniform", 0.1, 10.0),
    ("reg_lambda", "uniform", 0.1, 20.0),
    ("min_data_in_leaf", "choice", 100, 10000),
    ("min_child_samples", "choice", 2, 30),
    ("min_child_weight", "uniform", 0.001, 0.9),
    ("min_split_gain", "uniform", 0.0, 0.9),
]

FIXED = {"learning_rate": 1.0, "seed": 42}


def sample_trials(spark: SparkSession, n_trials: int, seed: int = 42) -> DataFrame:
    """A table of ``n_trials`` candidates, one column per parameter of the space."""
    df = spark.range(n_trials).select(F.col("id").cast("int").alias("trial_id"))
    cols = {}
    for name, kind, lo, hi in SEARCH_SPACE:
        u = unit_hash(seed, f"trial:{name}", ["trial_id"])
        if kind == "choice":
            cols[name] = (F.lit(lo) + F.floor(u * (hi - lo))).cast("int")
        elif kind == "option":
            options = F.array(*[F.lit(o) for o in lo])
            cols[name] = F.element_at(options, (F.floor(u * len(lo)) + 1).cast("int"))
        else:
            cols[name] = F.lit(float(lo)) + u * F.lit(float(hi - lo))
    return df.withColumns(cols)


def trial_params(row: dict, base: BoostingParams | None = None) -> BoostingParams:
    """Boosting settings of a trial row; plain boosting, fixed rate and seed overlaid.

    ``n_estimators`` caps the rounds; ``min_data_in_leaf`` wins over its alias
    ``min_child_samples``; bagging fractions and ``min_child_weight`` have no
    effect on squared-error regression and are not passed on.
    """
    base = base or BoostingParams()
    return base.with_overrides(
        max_depth=int(row["max_depth"]),
        num_leaves=int(row["num_leaves"]),
        max_rounds=min(base.max_rounds, int(row["n_estimators"])),
        colsample_bytree=float(row["colsample_bytree"]),
        reg_alpha=float(row["reg_alpha"]),
        reg_lambda=float(row["reg_lambda"]),
        min_data_in_leaf=int(row["min_data_in_leaf"]),
        min_split_gain=float(row["min_split_gain"]),
        **FIXED,
    )


def weighted_split_rows(table: DataFrame, splits: DataFrame, split_col: str, test_col: str, path: str) -> DataFrame:
    """Collapses split assignments to weighted rows per (bucket, split, side) and stores them.

    The table is written partitioned by the split column, so each fit reads
    only its own split's files.
    """
    rows = splits.groupBy("stock_id", "time_id", split_col, test_col).agg(
        F.first("vol").alias("vol"),
        F.first("vol2").alias("vol2"),
        F.first("target").alias("target"),
        F.count(F.lit(1)).cast("double").alias(WEIGHT),
    )
    rows.write.mode("errorifexists").partitionBy(split_col).parquet(path)
    return table.sparkSession.read.parquet(path)


@dataclass
class FoldResult:
    split: int
    n_train: int
    n_test: int
    rmspe: float
    fit: BoostingFit

    @property
    def rmse(self) -> float:
        """RMSE on the split's test rows, on which the fit was stopped."""
        return self.fit.curves[self.fit.kept_rounds - 1][1]


def score_fold(fit: BoostingFit, test: DataFrame) -> float:
    scored = fit.model.transform(test)
    return scored.agg(rmspe("target", "prediction", WEIGHT)).first()[0]


def fold_inputs(parts, splits: list[int], bins: int = BoostingParams().max_bins) -> dict[int, FitInput]:
    """The input of each split's fits, for :func:`run_folds` with many settings; release it afterwards."""
    with ThreadPoolExecutor(max_workers=max(1, len(splits))) as pool:
        return dict(zip(splits, pool.map(lambda s: fit_input(*parts(s), bins), splits)))


def run_folds(
    parts,
    splits: list[int],
    params: BoostingParams,
    patience: int,
    threads: int = 4,
    metrics: tuple[str, ...] = STOP_METRICS,
    ready: dict[int, FitInput] | None = None,
) -> list[FoldResult]:
    """For each split: fit on its train rows, stop early on its test rows, score the test rows.

    ``parts(s)`` returns the weighted ``(train, test)`` rows of split ``s``, and ``ready``
    may hold what :func:`fold_inputs` made of them.
    """

    def one(s: int) -> FoldResult:
        train, test = parts(s)
        own = ready[s] if ready else fit_input(train, test, params.max_bins)
        try:
            fit = fit_early_stopping(train, test, params, patience, metrics=metrics, ready=own)
            n_train = own.rows.agg(F.sum(WEIGHT)).first()[0] or 0
            n_test = own.checked.agg(F.sum(WEIGHT)).first()[0] or 0
        finally:
            if not ready:
                own.release()
        return FoldResult(s, int(n_train), int(n_test), score_fold(fit, test), fit)

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        return list(pool.map(one, splits))


def fold_table(spark: SparkSession, results: list[FoldResult], split_name: str) -> DataFrame:
    """The per-split results as a small table (one row per split)."""
    schema = T.StructType(
        [
            T.StructField(split_name, T.IntegerType()),
            T.StructField("n_train", T.LongType()),
            T.StructField("n_test", T.LongType()),
            T.StructField("rmspe", T.DoubleType()),
            T.StructField("rmse", T.DoubleType()),
            T.StructField("rounds", T.IntegerType()),
        ]
    )
    return spark.createDataFrame([(r.split, r.n_train, r.n_test, r.rmspe, r.rmse, r.fit.kept_rounds) for r in results], schema)
