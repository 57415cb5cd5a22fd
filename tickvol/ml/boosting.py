"""Squared-error gradient-boosted trees with early stopping, on MLlib.

Settings are given in the usual boosting vocabulary (learning rate, depth,
leaves, leaf minimum, rounds) and mapped onto ``GBTRegressor``:

* MLlib gives the first tree weight 1 and fits later trees to twice the
  residual (the gradient of the squared error), so a learning rate ``lr`` is
  ``stepSize = lr / 2``; at ``lr = 1`` this reproduces plain residual fitting.
* Depth is capped by the leaf budget: ``maxDepth = min(depth, floor(log2(leaves)))``.
* The leaf minimum counts training rows. Training rows are collapsed to one
  weighted row per bucket and side (a bucket repeats once per trade), so the
  minimum becomes a minimum weight fraction; the fit is the same as on the
  repeated rows but scans ten to a hundred times fewer rows per round.
* Trees see a feature only as one of ``max_bins`` ranges. On large tables the rows
  of each combination of ranges are summed up before the fit (:func:`tree_rows`),
  so rounds do not slow down as the table grows.
* L1/L2 leaf penalties have no MLlib counterpart; they are kept in the trial
  table and reported as not applied.

Early stopping: track validation RMSE
and RMSPE per round and stop at the first metric that has not improved for
``patience`` rounds, keeping that metric's best round. MLlib has no patience
setting, so the model is fitted for a number of rounds, the validation curves
are read with ``evaluateEachIteration`` (one pass for all rounds), and if no
stop shows, boosting goes on from the fitted trees; the kept model is its
first trees.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.ml.rows import WEIGHT
from tickvol.schemas import FEATURE_COLUMNS

#: Validation metrics that can stop a fit, in the order of their curves.
STOP_METRICS = ("rmse", "rmspe")
#: Prefix of the columns that number the ranges of a feature.
RANGE = "_range_"
#: Summed rows in a partition. Every round is a chain of short jobs, whose time is mostly that of starting tasks.
ROWS_PER_PARTITION = 200_000


@dataclass(frozen=True)
class BoostingParams:
    """Boosting settings in the vocabulary of the training jobs."""

    learning_rate: float = 1.0
    max_depth: int = 1
    num_leaves: int = 2
    max_rounds: int = 2000
    min_data_in_leaf: int = 20
    max_bins: int = 255
    seed: int = 42
    colsample_bytree: float = 1.0
    min_split_gain: float = 0.0
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0

    def with_overrides(self, **kw) -> "BoostingParams":
        return replace(self, **{k: v for k, v in kw.items() if v is not None})

    def as_dict(self) -> dict:
        return asdict(self)

    @property
    def not_applied(self) -> list[str]:
        """Settings kept for the record that MLlib cannot apply."""
        return [n for n in ("reg_alpha", "reg_lambda") if getattr(self, n)]


def effective_depth(params: BoostingParams) -> int:
    leaves_depth = int(math.floor(math.log2(max(params.num_leaves, 2))))
    return max(1, min(params.max_depth, leaves_depth))


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")


def gbt_estimator(params: BoostingParams, rounds: int, total_weight: float, label: str = "target") -> GBTRegressor:
    # Weights are whole numbers of rows, so half a row less keeps exactly the splits whose leaves
    # reach the minimum. Above half the rows no split does: every tree is one leaf.
    frac = max(0.0, params.min_data_in_leaf - 0.5) / max(total_weight, 1.0)
    depth = effective_depth(params) if frac < 0.5 else 0
    subset = "all" if params.colsample_bytree >= 1.0 else str(float(params.colsample_bytree))
    return GBTRegressor(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        weightCol=WEIGHT,
        lossType="squared",
        maxIter=int(rounds),
        maxDepth=depth,
        stepSize=params.learning_rate / 2.0,
        maxBins=params.max_bins,
        minInstancesPerNode=1,
        minWeightFractionPerNode=frac if depth else 0.0,
        minInfoGain=params.min_split_gain / max(total_weight, 1.0),
        featureSubsetStrategy=subset,
        subsamplingRate=1.0,
        seed=params.seed,
        # Node-id caching pays off for deep trees; for stumps and shallow trees it only adds work.
        cacheNodeIds=depth >= 5,
        checkpointInterval=10,
    )


def of_trees(like: GBTRegressionModel, trees: list[tuple]) -> GBTRegressionModel:
    """A model with the settings of ``like`` and the given ``(tree, weight)`` pairs, in order."""
    spark = SparkSession.active()
    gateway, ml = spark.sparkContext._gateway, spark.sparkContext._jvm.org.apache.spark.ml
    stored = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, (tree, weight) in enumerate(trees):
        stored[i], weights[i] = tree, float(weight)
    model = GBTRegressionModel(ml.regression.GBTRegressionModel(f"GBTRegressor_{uuid.uuid4().hex[:12]}", stored, weights))
    like._copyValues(model)
    model._transfer_params_to_java()
    return model


def trees_of(model: GBTRegressionModel) -> list[tuple]:
    """The trees of a model with their weights."""
    return list(zip(model._call_java("trees"), model.treeWeights))


def input_stages(train: DataFrame, features: list[str], bins: int) -> list:
    """The stages that make the trees' input from feature columns.

    Trees only split between at most ``bins`` ranges of a feature. Where there are more rows than
    combinations of ranges, the ranges are set here, from all rows, and their numbers are the input:
    :func:`tree_rows` can then sum up the rows of each combination, and a round costs the same
    however many rows there are. On fewer rows the input is the values themselves.
    """
    if train.count() <= bins ** len(features):
        return [_assembler(features)]
    shares = [i / bins for i in range(1, bins)]
    cuts = train.agg(*[F.percentile_approx(c, shares, 100 * bins).alias(c) for c in features]).first()
    splits = []
    for c in features:
        times = Counter(cuts[c] or [])
        # A range ends with its cut; a value that fills a whole range has one of its own.
        edges = {math.nextafter(v, math.inf) for v in times} | {v for v, n in times.items() if n > 1}
        inner = sorted(e for e in edges if math.isfinite(e))
        splits.append([-math.inf, *(inner or [0.0]), math.inf])
    numbers = [f"{RANGE}{c}" for c in features]
    return [Bucketizer(splitsArray=splits, inputCols=features, outputCols=numbers), _assembler(numbers)]


def tree_rows(inputs: list, rows: DataFrame, label: str) -> DataFrame:
    """Weighted rows with the trees' input, and what squared losses need besides.

    Rows of the same ranges become one of their mean label. Squared errors around it and the labels'
    own spread (``_spread``) add up to the squared errors of the single rows. The ``_pct`` columns are
    the same for squared percentage errors, whose weights are ``copies / y^2``; zero labels have none
    and stay apart.
    """
    y, w = F.col(label), F.col(WEIGHT)
    share = F.when(y != 0, w / F.pow(y, 2))
    *ranges, assembler = inputs
    if not ranges:
        whole = {"_spread": F.lit(0.0), "_pct_label": y, "_pct_weight": share, "_pct_spread": F.lit(0.0)}
        found = rows.withColumns({"_is_zero": y == 0, **whole})
    else:
        sums = ranges[0].transform(rows).groupBy(*assembler.getInputCols(), (y == 0).alias("_is_zero")).agg(
            F.sum(w).alias(WEIGHT),
            F.sum(w * y).alias("_wy"),
            F.sum(w * y * y).alias("_wyy"),
            F.sum(share).alias("_pct_weight"),
            F.sum(share * y).alias("_pct_wy"),
        )
        found = sums.where(w > 0).withColumns(
            {
                label: F.col("_wy") / w,
                "_spread": F.greatest(F.col("_wyy") - F.col("_wy") * F.col("_wy") / w, F.lit(0.0)),
                "_pct_label": F.col("_pct_wy") / F.col("_pct_weight"),
                "_pct_spread": F.greatest(w - F.col("_pct_wy") * F.col("_pct_wy") / F.col("_pct_weight"), F.lit(0.0)),
            }
        )
    # Range numbers are marked as categories; without the mark, trees split them by their order.
    vector = F.col("features").alias("features", metadata={})
    kept = assembler.transform(found).select(vector, label, WEIGHT, "_is_zero", "_spread", "_pct_label", "_pct_weight", "_pct_spread")
    if not ranges:
        return kept
    # The sums are made in parallel and brought together afterwards; zero labels have sums of their own.
    most = 2 * math.prod(len(splits) - 1 for splits in ranges[0].getSplitsArray())
    return kept.repartition(math.ceil(most / ROWS_PER_PARTITION))


def _fit_trees(rows: DataFrame, params: BoostingParams, rounds: int, label: str, after: GBTRegressionModel | None) -> GBTRegressionModel:
    """``rounds`` trees on :func:`tree_rows`, behind those of ``after``."""
    total = rows.agg(F.sum(WEIGHT)).first()[0] or 0.0
    if after is None:
        return gbt_estimator(params, rounds, total, label).fit(rows)
    if params.learning_rate != 1.0:
        raise ValueError("only a fit at learning rate 1 can be continued")
    scored = after.copy().setPredictionCol("_so_far").transform(rows)
    left = scored.select("features", WEIGHT, (F.col(label) - F.col("_so_far")).alias("_left_over")).persist()
    try:
        model = gbt_estimator(params, rounds, total, "_left_over").fit(left)
    finally:
        left.unpersist()
    return of_trees(after, trees_of(after) + trees_of(model))


def fit_rounds(
    train: DataFrame, params: BoostingParams, rounds: int, label: str = "target", features: list[str] | None = None,
    after: PipelineModel | None = None,
) -> PipelineModel:
    """Fits ``rounds`` trees on weighted rows (see :func:`tickvol.ml.rows.collapse_rows`).

    With ``after``, a model fitted earlier to the same rows at learning rate 1, the new trees are
    fitted to what it leaves over and follow its own. The result equals one long fit, except that
    ``min_split_gain`` holds for the first new tree as for the first tree of a fit.
    """
    inputs = after.stages[:-1] if after else input_stages(train, features or FEATURE_COLUMNS, params.max_bins)
    rows = tree_rows(inputs, train, label).persist()
    try:
        model = _fit_trees(rows, params, rounds, label, after.stages[-1] if after else None)
    finally:
        rows.unpersist()
    return PipelineModel(stages=[*inputs, model])


def first_rounds(model: PipelineModel, rounds: int) -> PipelineModel:
    """``model`` as it was after its first ``rounds`` trees."""
    gbt = model.stages[-1]
    if rounds >= gbt.getNumTrees:
        return model
    return PipelineModel(stages=[*model.stages[:-1], of_trees(gbt, trees_of(gbt)[:rounds])])


def validation_curves(model: PipelineModel, valid: DataFrame, label: str = "target") -> list[tuple[int, float, float]]:
    """Per round ``(round, rmse, rmspe)`` of the model truncated to its first ``round`` trees.

    ``valid`` holds weighted rows. RMSE is the weighted loss over the collapsed rows. RMSPE is the same loss
    with weights ``copies / y^2`` over rows with ``y != 0``, rescaled to a mean
    over those rows; any row with ``y = 0`` and a non-zero prediction at a
    round makes that round's RMSPE infinite.
    """
    rows = tree_rows(model.stages[:-1], valid, label).persist()
    try:
        return _curves(model.stages[-1], rows, label)
    finally:
        rows.unpersist()


def _curves(gbt: GBTRegressionModel, rows: DataFrame, label: str) -> list[tuple[int, float, float]]:
    """:func:`validation_curves` of trees on :func:`tree_rows`."""
    nonzero = ~F.col("_is_zero")
    stats = rows.agg(
        F.sum(WEIGHT).alias("copies"),
        F.sum("_spread").alias("spread"),
        F.sum(F.when(nonzero, F.col(WEIGHT))).alias("copies_nonzero"),
        F.sum("_pct_weight").alias("pct_weight"),
        F.sum(F.when(nonzero, F.col("_pct_spread"))).alias("pct_spread"),
        F.count_if("_is_zero").alias("zero_rows"),
    ).first()
    own = stats["spread"] / stats["copies"] if stats["copies"] else 0.0
    mse = [v + own for v in gbt.evaluateEachIteration(rows, "squared")]
    if stats["copies_nonzero"]:
        by_share = rows.where(nonzero).withColumns({label: F.col("_pct_label"), WEIGHT: F.col("_pct_weight")})
        scale, own = stats["pct_weight"] / stats["copies_nonzero"], stats["pct_spread"] / stats["copies_nonzero"]
        rmspe = [math.sqrt(max(v * scale + own, 0.0)) for v in gbt.evaluateEachIteration(by_share, "squared")]
    else:
        rmspe = [float("nan")] * len(mse)
    if stats["zero_rows"]:
        zero_loss = gbt.evaluateEachIteration(rows.where("_is_zero"), "squared")
        rmspe = [float("inf") if z > 0 else r for r, z in zip(rmspe, zero_loss)]
    return [(i + 1, math.sqrt(max(m, 0.0)), r) for i, (m, r) in enumerate(zip(mse, rmspe))]


def patience_stop(losses: list[float], patience: int) -> tuple[int | None, int]:
    """``(stop_round, best_round)`` of one loss curve; ``stop_round`` is None if it never stops.

    The best round is the earliest with the lowest loss so far (only a strictly
    lower loss improves); the stop is the first round ``t`` with
    ``t - best >= patience``. Rounds count from 1.
    """
    best_round, best = 1, None
    for t, loss in enumerate(losses, start=1):
        if best is None or loss < best:
            best, best_round = loss, t
        if t - best_round >= patience:
            return t, best_round
    return None, best_round


def choose_rounds(
    curves: list[tuple[int, float, float]], patience: int, metrics: tuple[str, ...] = STOP_METRICS
) -> tuple[int | None, int]:
    """Stop and kept round under the rule "first of the ``metrics`` without improvement stops"."""
    stops = []
    for idx in [1 + STOP_METRICS.index(m) for m in metrics]:
        stop, best = patience_stop([c[idx] for c in curves], patience)
        stops.append((stop, best))
    triggered = [(s, b, i) for i, (s, b) in enumerate(stops) if s is not None]
    if not triggered:
        return None, stops[0][1]
    stop, best, _ = min(triggered, key=lambda x: (x[0], x[2]))
    return stop, best


@dataclass
class FitInput:
    """What all fits to the same rows share: input stages, training rows and the rows that stop a fit, both cached."""

    stages: list
    rows: DataFrame
    checked: DataFrame

    def release(self) -> None:
        self.rows.unpersist()
        self.checked.unpersist()


def fit_input(train: DataFrame, valid: DataFrame | None, bins: int, label: str = "target", features: list[str] | None = None) -> FitInput:
    """Reads weighted rows once for any number of fits with ``bins`` ranges; see :func:`fit_early_stopping`."""
    stages = input_stages(train, features or FEATURE_COLUMNS, bins)
    rows = tree_rows(stages, train, label).persist()
    checked = rows if valid is None or valid is train else tree_rows(stages, valid, label).persist()
    return FitInput(stages, rows, checked)


@dataclass
class BoostingFit:
    model: PipelineModel
    kept_rounds: int
    stop_round: int
    fitted_rounds: int
    curves: list[tuple[int, float, float]]


def fit_early_stopping(
    train: DataFrame,
    valid: DataFrame | None,
    params: BoostingParams,
    patience: int,
    label: str = "target",
    features: list[str] | None = None,
    start_rounds: int | None = None,
    metrics: tuple[str, ...] = STOP_METRICS,
    ready: FitInput | None = None,
) -> BoostingFit:
    """Fits weighted rows with early stopping on ``valid`` (default: the training rows themselves).

    A first fit of ``patience + 1`` rounds, the fewest that can reveal a stop,
    settles the common short cases cheaply. If it shows no stop, the fit goes on
    from its trees until it has twice as many, and so on up to ``max_rounds``. The
    kept rounds are the model's first trees, so no round is fitted twice. (At a
    learning rate other than 1, MLlib weighs the first tree differently, and a
    longer fit starts again.) ``metrics`` are the validation metrics that may stop the fit.
    ``ready`` is the :func:`fit_input` of the same rows, if several fits share it.
    """
    return fit_stopping_rules(train, valid, params, patience, [metrics], label, features, start_rounds, ready)[0]


def fit_stopping_rules(
    train: DataFrame,
    valid: DataFrame | None,
    params: BoostingParams,
    patience: int,
    rules: list[tuple[str, ...]],
    label: str = "target",
    features: list[str] | None = None,
    start_rounds: int | None = None,
    ready: FitInput | None = None,
) -> list[BoostingFit]:
    """:func:`fit_early_stopping` for each of ``rules``, sets of metrics that may stop the fit.

    The rules only choose how many rounds are kept, so all take the first trees of one
    fit, which goes on until the last of them has stopped.
    """
    own = ready or fit_input(train, valid, params.max_bins, label, features)
    rounds, fitted, trees = min(params.max_rounds, start_rounds or patience + 1), 0, None
    try:
        while True:
            if params.learning_rate != 1.0:
                fitted, trees = 0, None
            trees = _fit_trees(own.rows, params, rounds - fitted, label, after=trees)
            fitted = rounds
            curves = _curves(trees, own.checked, label)
            chosen = [choose_rounds(curves, patience, metrics) for metrics in rules]
            if all(stop is not None for stop, _ in chosen) or rounds >= params.max_rounds:
                break
            rounds = min(params.max_rounds, 2 * rounds)
    finally:
        if ready is None:
            own.release()
    whole = PipelineModel(stages=[*own.stages, trees])
    return [BoostingFit(first_rounds(whole, kept), kept, rounds if stop is None else stop, rounds, curves) for stop, kept in chosen]
