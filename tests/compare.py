"""Helpers that compare a Spark result with a DuckDB result as multisets,
with a relative tolerance for floating-point values."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "activity_log", "song_catalog", "access_log", "bike_trips", "film", "film_category",
    "film_actor", "inventory", "rental_store", "rental_customer", "rental", "rental_payment",
    "lineitem", "orders", "part", "supplier", "customer", "nation", "region", "documents",
    "bike_stations", "customer_reviews",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places=9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("f", float(f"{v:.{places}g}"))
    if isinstance(v, int):
        return ("n", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise_rows(rows, places=9):
    return [tuple(_norm(v, places) for v in r) for r in rows]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(x, y, rel):
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        if x and x[0] == "f" and y[0] == "f":
            return math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-12)
        return all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same(spark_rows, duck_rows, ordered=False, places=17, rel=1e-9):
    """Equal as multisets (or lists when ``ordered``); floats within ``rel``."""
    a, b = normalise_rows(spark_rows, places), normalise_rows(duck_rows, places)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        # Sort on a coarse rounding so near-equal floats line up; rows it makes equal go by their full values.
        ka, kb = normalise_rows(spark_rows, 6), normalise_rows(duck_rows, 6)
        a = [r for _, r in sorted(zip(ka, a), key=lambda p: (_key(p[0]), _key(p[1])))]
        b = [r for _, r in sorted(zip(kb, b), key=lambda p: (_key(p[0]), _key(p[1])))]
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, rel), f"row {i}: {x} != {y}"
