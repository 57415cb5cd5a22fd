import os

import pytest

from tickvol.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("tickvol-tests", cores="4", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def duck_views():
    """A DuckDB connection per dataset folder with the input tables as views."""
    import duckdb

    cache = {}

    def connect(data_dir):
        if data_dir not in cache:
            con = duckdb.connect()
            for t in ("book_train", "book_test", "trade_train", "targets"):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
            cache[data_dir] = con
        return cache[data_dir]

    return connect
