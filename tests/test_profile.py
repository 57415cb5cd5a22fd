"""Column profiling and type narrowing on boundary cases."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickvol.operators import profile as P


def _plan(spark, values, ddl):
    df = spark.createDataFrame([(v,) for v in values], f"c {ddl}")
    rows = [r.asDict() for r in P.narrow_plan(P.column_profile(df)).collect()]
    return df, rows[0], rows


@pytest.mark.parametrize(
    "values,ddl,expected,flagged",
    [
        ([0, 254], "int", "SMALLINT", False),
        ([0, 255], "int", "SMALLINT", False),
        ([-127, 126], "int", "TINYINT", False),
        ([-128, 0], "int", "TINYINT", False),
        ([-128, None], "int", "SMALLINT", True),
        ([3, None, 5], "int", "TINYINT", True),
        ([0, None, 5], "int", "TINYINT", True),
        ([0.5, -0.5], "double", "FLOAT", False),
        ([1.25, 2.5], "double", "FLOAT", False),
        ([1.0, float("nan"), 300.0], "double", "SMALLINT", True),
        ([2.0**40, 1.0], "double", "BIGINT", False),
        ([float("inf"), 1.0], "double", "FLOAT", False),
    ],
)
def test_narrow_type(spark, values, ddl, expected, flagged):
    _, plan, _ = _plan(spark, values, ddl)
    assert plan["spark_type"] == expected
    assert plan["flagged"] == flagged


def test_sentinel_fill_values(spark):
    df, _, rows = _plan(spark, [3, None, 5], "int")
    assert [r["c"] for r in P.sentinel_fill(df, rows).collect()] == [3, 2, 5]
    df, _, rows = _plan(spark, [0, None, 5], "int")
    compact = P.compact(df, rows)
    assert compact.schema["c"].dataType.simpleString() == "tinyint"
    assert [r["c"] for r in compact.collect()] == [0, -1, 5]


def test_profile_counts(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),)], "c double")
    p = P.profile_columns(P.column_profile(df)).first()
    assert p["n_missing"] == 2 and p["nonfinite"] is True
    assert p["min"] == 1.0 and p["max"] == math.inf


def test_strings_are_left_alone(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "s string, n int")
    rows = [r.asDict() for r in P.narrow_plan(P.column_profile(df)).collect()]
    assert [r["column"] for r in rows] == ["n"]
    assert P.compact(df, rows).schema["s"].dataType.simpleString() == "string"


def test_compact_copy_keeps_rows_and_values(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from tickvol.plans.profiling import compact_table
    from tickvol.sources.tables import Dataset

    data_dir = f"{data_root}/sf0.01"
    out = str(tmp_path / "compact.parquet")
    plan = {r["column"]: r for r in compact_table(spark, data_dir, out).collect()}
    trades = Dataset(spark, data_dir).trades()
    compact = spark.read.parquet(out)
    assert compact.count() == trades.count()
    for f in compact.schema.fields:
        assert f.dataType.simpleString() == {"TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int",
                                             "BIGINT": "bigint", "FLOAT": "float"}[plan[f.name]["spark_type"]]
    filled = P.sentinel_fill(trades, [r.asDict() for r in P.narrow_plan(P.column_profile(trades)).collect()])
    key = [F.col(c).cast("double") for c in trades.columns]
    a = sorted(tuple(r) for r in filled.select(*key).collect())
    b = sorted(tuple(r) for r in compact.select(*key).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert v == pytest.approx(u, rel=1e-6)
    assert compact.where(" OR ".join(f"{c} IS NULL" for c in compact.columns)).count() == 0


def _expected_type(values):
    present = [v for v in values if v is not None]
    if any(float(v) != int(v) for v in present):
        return "FLOAT"
    if not present:
        return "TINYINT"
    lo, hi = min(present), max(present)
    if len(present) < len(values):
        lo = min(lo, lo - 1)
    for name, low, high in P.INTEGER_RANGES:
        if low <= lo and hi <= high:
            return name
    return "FLOAT"


bounds = st.sampled_from([0, 1, 126, 127, 128, 255, 32767, 32768, 2**31 - 1, 2**31, 2**40])
signed = st.builds(lambda b, neg: -b if neg else b, bounds, st.booleans())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), signed), min_size=1, max_size=6), st.booleans())
def test_narrow_type_matches_the_rule(spark, values, as_double):
    ddl = "double" if as_double else "bigint"
    cast = [None if v is None else (float(v) if as_double else v) for v in values]
    _, plan, _ = _plan(spark, cast, ddl)
    assert plan["spark_type"] == _expected_type(values)
    assert plan["flagged"] == (None in values)


def test_large_whole_numbers_stay_exact(spark):
    # Made-up columns: values that doubles cannot tell apart, the full range of BIGINT, and no room for a sentinel.
    top = 2**63 - 1
    rows = [(2**53 + 1, top, -top - 1, -top, 2.0**63), (None, -top - 1, None, None, 1.0), (2**53 + 3, 0, 5, 7, 0.0)]
    df = spark.createDataFrame(rows, "close bigint, whole bigint, no_room bigint, last_room bigint, beyond double")
    plan = {r["column"]: r.asDict() for r in P.narrow_plan(P.column_profile(df)).collect()}
    assert {c: r["spark_type"] for c, r in plan.items()} == {
        "close": "BIGINT", "whole": "BIGINT", "no_room": "FLOAT", "last_room": "BIGINT", "beyond": "FLOAT"
    }
    kept = df.select("close", "whole", "last_room")
    want = [(2**53 + 1, top, -top), (2**53, -top - 1, -top - 1), (2**53 + 3, 0, 7)]
    assert P.sentinel_fill(kept, [plan[c] for c in kept.columns]).collect() == want
    assert P.compact(kept, [plan[c] for c in kept.columns]).collect() == want
