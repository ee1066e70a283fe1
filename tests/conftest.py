"""Shared fixtures: one local Spark session, the test-data folder, and a
DuckDB runner over the same tables."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from starforge.session import build_session
from starforge.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starforge-test-")
    session = build_session("local[4]", shuffle_partitions=8, conf={
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL with the source tables registered as views."""
    import duckdb

    con = duckdb.connect()
    for name in SCHEMAS:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return _norm(tuple(value))
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list, expected: list) -> None:
    """Order-insensitive comparison with a small float tolerance."""
    a = sorted((_norm(tuple(r)) for r in actual), key=repr)
    e = sorted((_norm(tuple(r)) for r in expected), key=repr)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y), f"row {i} differs:\n  spark : {x}\n  duckdb: {y}"


def spark_rows(df) -> list[tuple]:
    out = []
    for row in df.collect():
        vals = []
        for v in row:
            if hasattr(v, "toArray"):
                v = v.toArray().tolist()
            if isinstance(v, dict):
                v = dict(v)
            vals.append(v)
        out.append(tuple(vals))
    return out
