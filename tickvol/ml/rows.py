"""Collapsing repeated training rows into weighted rows.

The training table repeats a bucket once per trade, with identical features
and label. For least squares and for squared-error trees, ``w`` identical
rows are the same as one row of weight ``w``, so fits run on one weighted row
per bucket (and per side of a split): ten to a hundred times fewer rows per
pass, with the same optimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.schemas import FEATURE_COLUMNS

WEIGHT = "_weight"


def collapse_rows(
    df: DataFrame,
    label: str = "target",
    features: list[str] | None = None,
    by: list[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per bucket (and the ``by`` columns) with ``_weight`` = copies (or the sum of ``weight``)."""
    features = features or FEATURE_COLUMNS
    w = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    return df.groupBy("stock_id", "time_id", *(by or [])).agg(
        *[F.first(c).alias(c) for c in features],
        F.first(label).alias(label),
        w.cast("double").alias(WEIGHT),
    )
