"""Least-squares linear baseline: ``target = w1*vol + w2*vol2 + b``.

MLlib's ``normal`` solver builds the small Gram matrix with one distributed
aggregate and solves it on the driver, so the fit is the exact optimum (not
an iterative approximation) and costs one pass over the rows at any scale.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvol.schemas import FEATURE_COLUMNS


def linear_estimator(
    features: list[str] | None = None, label: str = "target", weight: str | None = None
) -> Pipeline:
    """Assembler plus unpenalised least squares with an intercept."""
    features = features or FEATURE_COLUMNS
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    )
    if weight:
        lr.setWeightCol(weight)
    return Pipeline(stages=[assembler, lr])


def fit_linear(
    df: DataFrame, features: list[str] | None = None, label: str = "target", weight: str | None = None
) -> PipelineModel:
    """Fits the linear baseline on ``df`` (rows with a NULL label are left out)."""
    return linear_estimator(features, label, weight).fit(df.where(df[label].isNotNull()))


def coefficients(spark: SparkSession, model: PipelineModel, rows: int | None = None) -> DataFrame:
    """One row with ``w_vol``, ``w_vol2``, ``intercept`` (and ``rows`` if given)."""
    lr = model.stages[-1]
    w = [float(x) for x in lr.coefficients]
    fields = [
        T.StructField("w_vol", T.DoubleType()),
        T.StructField("w_vol2", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
    ]
    values = [w[0], w[1], float(lr.intercept)]
    if rows is not None:
        fields.append(T.StructField("rows", T.LongType()))
        values.append(int(rows))
    return spark.createDataFrame([tuple(values)], T.StructType(fields))


def expanding_fits(
    rows: DataFrame, block: str, weight: str, features: list[str] | None = None, label: str = "target"
) -> dict[int, tuple[list[float], float]]:
    """Least-squares fits for every block but the first, each on all rows of the blocks before it.

    One pass sums the terms of the normal equations by block; running sums over the blocks then
    give every fit, as ``(coefficients, intercept)``. Sums are taken around the overall means, so
    close values lose no digits. Where the optimum is not unique, the smallest coefficients win.
    """
    columns = [*(features or FEATURE_COLUMNS), label]
    known = rows.where(F.col(label).isNotNull())
    centre = known.agg(*[F.avg(c) for c in columns]).first()
    if centre[0] is None:
        return {}
    off = [F.col(c) - m for c, m in zip(columns, centre)]
    w, size = F.col(weight), len(columns)
    terms = [F.sum(w), *[F.sum(w * x) for x in off], *[F.sum(w * x * y) for x in off for y in off]]
    sums = {r[0]: np.array(r[1:], float) for r in known.groupBy(block).agg(*terms).collect()}  # one row per block
    fits, so_far = {}, np.zeros(len(terms))
    for number in sorted(sums):
        if so_far[0]:
            means = so_far[1 : size + 1] / so_far[0]
            spread = so_far[size + 1 :].reshape(size, size) / so_far[0] - np.outer(means, means)
            slopes = np.linalg.pinv(spread[:-1, :-1], hermitian=True) @ spread[:-1, -1]
            at = means + np.array(centre, float)
            fits[number] = slopes.tolist(), float(at[-1] - slopes @ at[:-1])
        so_far = so_far + sums[number]
    return fits
