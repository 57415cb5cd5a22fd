"""The command-line runner."""

import pytest

from tickvol.__main__ import main


def test_runs_a_job_and_writes_its_result(spark, data_root, tmp_path):
    out = str(tmp_path / "validation")
    main(["features.book_validation", f"{data_root}/sf0.001", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["stock_id", "rows", "snapshots", "repeated", "wap1_missing", "wap2_missing"]
    assert written.count() > 0


def test_rejects_a_job_without_module(data_root):
    with pytest.raises(SystemExit):
        main(["book_validation", f"{data_root}/sf0.001"])
