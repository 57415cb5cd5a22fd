"""Physical plans: no Python in the hot path, pruned scans, bounded window partitions."""

import re

import pytest

from tickvol.operators import book as B
from tickvol.operators import labels as L
from tickvol.sources.tables import Dataset


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ds(spark, data_root):
    return Dataset(spark, f"{data_root}/sf0.001")


def test_features_plan_is_jvm_only(ds):
    plan = _plan(B.book_features(ds.book_train()))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_link_does_not_rescan_the_book(ds):
    """The bucket summaries are materialized once; linking them reads no snapshot file."""
    plan = _plan(B.book_features(ds.book_train()))
    assert "FileScan" not in plan


def test_snapshot_window_is_per_bucket(ds):
    plan = _plan(B.bucket_summaries(ds.book_train()))
    assert "hashpartitioning(stock_id#" in plan
    assert "SortAggregate" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    per_bucket = [w for w in windows if "lag(lw1" in w]
    spec = re.compile(r"\[stock_id#\d+, time_id#\d+\], \[seconds_in_bucket#\d+ ASC")
    assert per_bucket and all(spec.search(w) for w in per_bucket)


def test_trade_scan_reads_only_keys(ds):
    table = L.training_table(B.book_features(ds.book_train()), ds.trades(), ds.targets())
    plan = _plan(table)
    trade_scans = [line for line in plan.splitlines() if "trade_train" in line and "ReadSchema" in line]
    assert trade_scans
    assert all("ReadSchema: struct<stock_id:int,time_id:int>" in s for s in trade_scans)


def test_trades_are_counted_before_the_join(ds):
    table = L.training_table(B.book_features(ds.book_train()), ds.trades(), ds.targets())
    plan = _plan(table)
    assert "partial_count" in plan
    assert "Generate explode(sequence(1" in plan


def test_summaries_shuffle_the_snapshots_once(ds):
    plan = _plan(B.bucket_summaries(ds.book_train()))
    assert plan.count("Exchange hashpartitioning") == 1


def test_row_level_returns_shuffle_the_snapshots_once(ds):
    plan = _plan(B.log_returns(ds.book_train()))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1
    exchanges_over_rows = [line for line in plan.splitlines() if "Exchange hashpartitioning(stock_id#" in line and "time_id#" in line]
    assert len(exchanges_over_rows) >= 1
