from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hubgraph-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("hubgraph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    """The sf0.01 tables: the scale the query tests compare against DuckDB."""
    return os.path.join(_data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def small_tables_dir():
    return os.path.join(_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_tables_dir():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(_data_dir(), "odd")


@pytest.fixture()
def tmp_out(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def duckdb_rows():
    """Sorted result rows of DuckDB SQL over the tables of one folder."""
    import duckdb

    def run(tables_dir: str, sql: str) -> list[tuple]:
        con = duckdb.connect()
        for name in ("arcs", "edge_lines", "value_lines", "seed_lists"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(tables_dir, name)}.parquet'")
        return sorted((tuple(r) for r in con.execute(sql).fetchall()), key=lambda r: [(v is not None, v) for v in r])

    return run
