"""Shared fixtures: one local Spark session, the test tables, and DuckDB views over them."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (required)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="votecast-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("votecast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in ("posts", "post_embeddings", "runs", "run_predictions", "model_weights"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(tables_dir):
    return duck_views(tables_dir)


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return duck_views(odd_dir)


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalized_rows(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_rel_or_sql, duck, digits: int = 9):
    """Spark and DuckDB give the same multiset of rows (doubles to ``digits`` significant digits)."""
    cols = spark_df.columns
    got = normalized_rows([tuple(r) for r in spark_df.collect()], digits)
    res = duck.execute(duck_rel_or_sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = normalized_rows(res.fetchall(), digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    diffs = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
