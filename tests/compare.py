"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "borrowers",
    "loans",
    "monthly_performance",
    "ecl_lgd_parameters",
    "ecl_ead_parameters",
    "ecl_scenario_weights",
    "ecl_watchlist",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", Decimal(v).normalize())
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff_rows(expected, actual, limit: int = 5) -> str:
    e, a = normalized(expected), normalized(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"missing from result: {missing}\nunexpected in result: {extra}"


def same_rows(expected, actual) -> bool:
    return normalized(expected) == normalized(actual)
