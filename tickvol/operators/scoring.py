"""Scoring operators: regression reports, fold summaries, trials and early stopping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvol.functions import metrics as M


def regression_report(
    df: DataFrame,
    y: str = "target",
    p: str = "prediction",
    group_by: list[str] | None = None,
    with_total: bool = False,
    metrics: list[str] | None = None,
) -> DataFrame:
    """All regression metrics per group in one pass.

    With ``with_total`` a ``rollup`` adds one more row for all rows together,
    its group columns NULL. ``rows`` counts every row of the group, skipped
    terms included.
    """
    names = metrics or list(M.ALL)
    aggs = [F.count(F.lit(1)).alias("rows")] + [M.ALL[n](y, p).alias(n) for n in names]
    group_by = group_by or []
    if not group_by:
        return df.agg(*aggs)
    if not with_total:
        return df.groupBy(*group_by).agg(*aggs)
    # rollup adds the grand total; with several group columns drop its partial levels.
    out = df.rollup(*group_by).agg(*aggs, F.grouping_id().alias("_gid"))
    full = (1 << len(group_by)) - 1
    return out.where((F.col("_gid") == 0) | (F.col("_gid") == full)).drop("_gid")


def cv_summary(scores: DataFrame, order_col: str, score_col: str = "rmspe") -> DataFrame:
    """One row summarising fold scores: mean, median, population std, the ordered list and n.

    The median of an even count is the mean of the two middle values. A set
    with an infinite score has no defined spread: its std is NaN. Fold scores are few (one per fold), so the ordered list
    is gathered with ``collect_list``.
    """
    s = F.col(score_col)
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("k"), s.alias("v"))))
    return scores.agg(
        F.avg(s).alias("mean"),
        F.median(s).alias("median"),
        F.stddev_pop(s).alias("std"),
        F.transform(ordered, lambda e: e["v"]).alias("all"),
        F.count(s).alias("n"),
    )


def value_range(value: Column, per_octave: int = 1024) -> Column:
    """Numbers narrow ranges of doubles in ascending order; each doubling of a value spans ``per_octave`` of them."""
    size = F.abs(value)
    end = 2200 * per_octave  # beyond the exponents of finite doubles
    number = F.when(size == float("inf"), end).otherwise(F.floor((F.log2(size) + 1100) * per_octave))
    return F.when(F.isnan(value), end + 1).when(value == 0, 0).otherwise(F.signum(value) * number).cast("long")


def exact_median(df: DataFrame, by: str, value_col: str) -> DataFrame:
    """Per group the number of its values (``n``) and their exact ``median``; NULLs are left out.

    Equal values are counted first, then values by narrow range. A running sum over the ranges
    tells which of them hold the one or two middle values, and only the values there are put in
    order, so no task ever holds or sorts a whole group. The median of an even count is the mean
    of the two middle values, infinite if one of them is; NaN counts as the largest value.
    """
    value = F.col(value_col).cast("double")
    values = df.where(value.isNotNull()).groupBy(by, value.alias("_value")).agg(F.count(F.lit(1)).alias("_copies"))
    values = values.withColumn("_range", value_range(F.col("_value")))
    ranges = values.groupBy(by, "_range").agg(F.sum("_copies").alias("_in_range"))
    group = Window.partitionBy(by)
    so_far = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumns({"n": F.sum("_in_range").over(group), "_end": F.sum("_in_range").over(so_far)})
    lower, upper = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    middle = ranges.where((F.col("_end") >= lower) & (F.col("_end") - F.col("_in_range") < upper))
    middle = middle.select(by, "_range", "n", (F.col("_end") - F.col("_in_range")).alias("_before"))
    in_order = Window.partitionBy(by, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    placed = values.join(middle, [by, "_range"]).withColumn("_last", F.col("_before") + F.sum("_copies").over(in_order))
    holds = lambda place: (F.col("_last") >= place) & (F.col("_last") - F.col("_copies") < place)
    return placed.groupBy(by).agg(
        F.first("n").alias("n"),
        ((F.max(F.when(holds(lower), F.col("_value"))) + F.max(F.when(holds(upper), F.col("_value")))) / 2).alias("median"),
    )


def trial_objective(scores: DataFrame, trial_col: str = "trial_id", score_col: str = "rmspe") -> DataFrame:
    """Per trial the number of split scores and their median, the search objective."""
    return exact_median(scores, trial_col, score_col).select(trial_col, F.col("n").alias("splits"), F.col("median").alias("objective"))


def best_trial(objectives: DataFrame, trial_col: str = "trial_id", objective_col: str = "objective") -> DataFrame:
    """The trial with the lowest objective; NULL never wins, ties go to the lowest trial id.

    A single global aggregate (``min_by``), not a sort of all trials.
    """
    ranked = objectives.where(F.col(objective_col).isNotNull())
    best = F.min_by(
        F.struct(F.col(trial_col).alias(trial_col), F.col(objective_col).alias(objective_col)),
        F.struct(F.col(objective_col), F.col(trial_col)),
    ).alias("best")
    return ranked.agg(best).where(F.col("best").isNotNull()).select("best.*")


def mark_best(objectives: DataFrame, trial_col: str = "trial_id", objective_col: str = "objective") -> DataFrame:
    """Every trial with ``is_best``, true for exactly the trial :func:`best_trial` picks."""
    best = best_trial(objectives, trial_col, objective_col).select(
        F.col(trial_col).alias("_best"), F.lit(True).alias("_flag")
    )
    out = objectives.join(best, objectives[trial_col] == best["_best"], "left")
    return out.withColumn("is_best", F.coalesce(F.col("_flag"), F.lit(False))).drop("_best", "_flag")


def early_stopping(
    curves: DataFrame,
    patience: int,
    group_by: list[str],
    round_col: str = "round",
    loss_col: str = "loss",
    block_rounds: int = 4096,
) -> DataFrame:
    """Stop and kept rounds of loss curves under a patience rule.

    The best round so far is the earliest round with the lowest loss up to
    then (a loss improves only if strictly lower). The stop round is the first
    round ``t`` with ``t - best >= patience``, else the last round; the kept
    round is the best round at the stop. One row per curve with ``rounds``,
    ``stop_round``, ``best_round`` and ``best_loss``.

    The running best is a prefix minimum of ``(loss, round)``: it is taken
    inside blocks of ``block_rounds`` rounds, and the minimum of all earlier
    blocks of the curve is carried in from a window over the per-block
    minima, so even a very long curve never sits in one window partition.
    """
    best_of = F.struct(F.col(loss_col).alias("loss"), F.col(round_col).alias("round"))
    c = curves.withColumn("_blk", F.floor((F.col(round_col) - 1) / F.lit(block_rounds)).cast("long"))
    in_block = Window.partitionBy(*group_by, "_blk").orderBy(round_col).rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("_local", F.min(best_of).over(in_block))
    blocks = c.groupBy(*group_by, "_blk").agg(F.min(best_of).alias("_block_best"))
    earlier = Window.partitionBy(*group_by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*group_by, "_blk", F.min("_block_best").over(earlier).alias("_carry"))
    c = c.join(carry, [*group_by, "_blk"], "left")
    c = c.withColumn("_best", F.least(F.col("_local"), F.col("_carry")))
    gap = F.col(round_col) - F.col("_best.round")
    per_curve = c.groupBy(*group_by).agg(
        F.max(round_col).alias("rounds"),
        F.min(F.when(gap >= patience, F.col(round_col))).alias("_first_stop"),
        F.min_by(F.col("_best"), F.when(gap >= patience, F.col(round_col))).alias("_stop_best"),
        F.max_by(F.col("_best"), F.col(round_col)).alias("_last_best"),
    )
    stopped = F.col("_first_stop").isNotNull()
    return per_curve.select(
        *group_by,
        F.col("rounds").cast("int").alias("rounds"),
        F.coalesce(F.col("_first_stop"), F.col("rounds")).cast("int").alias("stop_round"),
        F.when(stopped, F.col("_stop_best.round")).otherwise(F.col("_last_best.round")).cast("int").alias("best_round"),
        F.when(stopped, F.col("_stop_best.loss")).otherwise(F.col("_last_best.loss")).alias("best_loss"),
    )
