"""Order-insensitive comparison of query results with reference SQL results."""

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

import lakeshore

SQL_DIR = Path(lakeshore.__file__).parent / "plans" / "sql"
TABLES = (
    "shop_orders",
    "order_lines",
    "catalog_products",
    "buyers",
    "merchants",
    "order_payments",
    "activity_responses",
)


def reference_rows(sql_name: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql((SQL_DIR / f"{sql_name}.sql").read_text())
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _same_row(x, y) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif u != v:
            return False
    return True


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows):
    assert list(actual_cols) == list(expected_cols)
    a, e = normalized(actual_rows), normalized(expected_rows)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if not _same_row(x, y)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
