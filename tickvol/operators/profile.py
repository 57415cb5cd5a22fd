"""Column profiling and type narrowing for compact table copies.

One aggregate pass computes, for every numeric column, its minimum and
maximum over present values (NULL and NaN are missing; infinities count), the
number of missing values, the number of infinite values and the number of
present values that are not whole numbers. Everything else is decided from
that profile, which has one row per column, so only the profile (never the
data) reaches the driver:

* sentinel fill: missing values become ``min - 1`` of the column;
* integral: every present value is a whole number (each value is tested, so
  fractions cannot cancel out); integer-typed columns always are;
* narrow type: integral columns take the first of TINYINT, SMALLINT, INT,
  BIGINT whose range holds the filled minimum and maximum, bounds included;
  the others take FLOAT.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)

# Smallest-first integer types and the inclusive range each one holds.
INTEGER_RANGES = [
    ("TINYINT", -(2**7), 2**7 - 1),
    ("SMALLINT", -(2**15), 2**15 - 1),
    ("INT", -(2**31), 2**31 - 1),
    ("BIGINT", -(2**63), 2**63 - 1),
]


#: Holds every BIGINT, and one less.
WHOLE = "decimal(20,0)"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _present(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, FLOAT_TYPES):
        return F.nanvl(F.col(c), F.lit(None).cast("double"))
    return F.col(c)


def _missing(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, FLOAT_TYPES):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per numeric column: ``column, data_type, min, max, whole_min, whole_max, n_missing, n_infinite, n_fractional``.

    ``min`` and ``max`` are doubles; integer-typed columns also have the exact ``whole_min``
    and ``whole_max``, as doubles round whole numbers above 2^53.

    A single aggregate over the table (partial aggregation on every task),
    then the one wide row is turned into one row per column.
    """
    columns = columns or numeric_columns(df)
    stats = []
    for c in columns:
        v = _present(df, c).cast("double")
        is_float = isinstance(df.schema[c].dataType, FLOAT_TYPES)
        infinite = F.abs(v) == F.lit(float("inf"))
        fractional = (v % 1 != 0) | infinite if is_float else F.lit(False)
        stats.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
                (F.lit(None) if is_float else F.min(c)).cast(WHOLE).alias("whole_min"),
                (F.lit(None) if is_float else F.max(c)).cast(WHOLE).alias("whole_max"),
                F.count_if(_missing(df, c)).alias("n_missing"),
                F.count_if(infinite).alias("n_infinite"),
                F.count_if(fractional).alias("n_fractional"),
            ).alias(c)
        )
    wide = df.agg(*stats)
    return wide.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("p")).select("p.*")


def profile_columns(profile: DataFrame) -> DataFrame:
    """Min, max, missing count and whether any value is missing or infinite, per column."""
    return profile.select(
        "column",
        "min",
        "max",
        F.col("n_missing").cast("long").alias("n_missing"),
        ((F.col("n_missing") + F.col("n_infinite")) > 0).alias("nonfinite"),
    )


def detect_integral(profile: DataFrame) -> DataFrame:
    """Per column whether every present value is a whole number."""
    integer_typed = F.col("data_type").isin("tinyint", "smallint", "int", "bigint")
    return profile.select("column", (integer_typed | (F.col("n_fractional") == 0)).alias("integral"))


def narrow_plan(profile: DataFrame) -> DataFrame:
    """Per column: ``flagged``, the sentinel ``fill`` value (exact as ``whole_fill`` for integers), ``integral`` and the chosen ``spark_type``."""
    flagged = F.col("n_missing") > 0
    lo, whole_lo = (F.when(flagged, F.col(c) - 1).otherwise(F.col(c)) for c in ("min", "whole_min"))
    integral = detect_integral(profile).select("column", "integral")
    ladder = F.when(~F.col("integral"), F.lit("FLOAT"))
    for name, low, high in INTEGER_RANGES:
        whole = (whole_lo >= F.lit(Decimal(low))) & (F.col("whole_max") <= F.lit(Decimal(high)))
        fits = F.coalesce(whole, (lo >= float(low)) & (F.col("max") < float(high + 1)))
        ladder = ladder.when(lo.isNull() | fits, F.lit(name))
    ladder = ladder.otherwise(F.lit("FLOAT"))
    return profile.join(integral, "column").select(
        "column",
        "data_type",
        flagged.alias("flagged"),
        F.when(flagged, lo).alias("fill"),
        F.when(flagged, whole_lo).alias("whole_fill"),
        F.col("n_missing").cast("long").alias("n_filled"),
        "integral",
        ladder.alias("spark_type"),
    )


def _sentinel(row: dict) -> float | Decimal | None:
    """What a column's missing values become, exact for integer-typed columns; None if nothing is missing or known."""
    if not row["flagged"]:
        return None
    return row["fill"] if row["whole_fill"] is None else row["whole_fill"]


def sentinel_fill(df: DataFrame, plan_rows: list[dict]) -> DataFrame:
    """Replaces missing values (NULL or NaN) by the column's sentinel, keeping types and rows."""
    fills = {r["column"]: _sentinel(r) for r in plan_rows if _sentinel(r) is not None}
    cols = []
    for f in df.schema.fields:
        if f.name in fills:
            value = F.lit(fills[f.name]).cast(f.dataType)
            cols.append(F.when(_missing(df, f.name), value).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def compact(df: DataFrame, plan_rows: list[dict]) -> DataFrame:
    """The filled table with every numeric column cast to its narrow type.

    The sentinel may lie outside a column's old type, so values are cast before they are filled.
    """
    plan = {r["column"]: r for r in plan_rows}
    spark_names = {"TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int", "BIGINT": "bigint", "FLOAT": "float"}

    def narrow(name: str) -> Column:
        row = plan[name]
        kind = spark_names[row["spark_type"]]
        if _sentinel(row) is None:
            return F.col(name).cast(kind)
        return F.when(_missing(df, name), F.lit(_sentinel(row)).cast(kind)).otherwise(F.col(name).cast(kind))

    return df.select(*[narrow(c).alias(c) if c in plan else F.col(c) for c in df.columns])
