"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "accounts",
    "price_history",
    "churn_outcomes",
    "churn_scores",
    "campaigns",
    "retention_playbook",
    "offer_events",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="churnwise-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("churnwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.churnwise.outputDir", os.path.join(scratch, "out"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict().items()} for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [{n: _norm(v) for n, v in zip(names, row)} for row in cur.fetchall()]


def values_close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if a == b:
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_rows_match(got: list[dict], want: list[dict], keys: list[str] | None, rel=1e-9, abs_tol=1e-9):
    """Compare two row sets column by column; order is ignored (rows keyed by
    ``keys`` when given, else sorted by their full contents)."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not got:
        return
    cols = list(want[0].keys())
    assert set(got[0].keys()) >= set(cols), f"missing columns {set(cols) - set(got[0].keys())}"

    def sort_key(r):
        ks = keys if keys else cols
        return tuple((r[k] is None, str(r[k]) if not isinstance(r[k], (int, float)) else r[k]) for k in ks)

    if keys:
        g = {tuple(r[k] for k in keys): r for r in got}
        w = {tuple(r[k] for k in keys): r for r in want}
        assert g.keys() == w.keys(), f"keys differ: {sorted(map(str, set(g) ^ set(w)))[:5]}"
        pairs = [(g[k], w[k]) for k in w]
    else:
        pairs = list(zip(sorted(got, key=sort_key), sorted(want, key=sort_key)))
    for gr, wr in pairs:
        for c in cols:
            assert values_close(gr[c], wr[c], rel, abs_tol), f"column {c}: {gr[c]!r} != {wr[c]!r} in {wr}"
