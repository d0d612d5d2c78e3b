"""Small hand-made loan books written as landing folders for the tests."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import SparkSession

from loanlens.sources import schemas

D = Decimal


def month(s: str) -> _dt.date:
    y, m = s.split("-")[:2]
    return _dt.date(int(y), int(m), 1)


def add_months(d: _dt.date, n: int) -> _dt.date:
    k = d.year * 12 + d.month - 1 + n
    return _dt.date(k // 12, k % 12 + 1, 1)


DEFAULT_LGD = [("personal_loan", 0.9, "note"), ("auto_loan", 0.6, "note"), ("mortgage", 0.25, "note"), ("credit_card", 0.95, "note")]
DEFAULT_CCF = [("personal_loan", 0.0, "note"), ("auto_loan", 0.0, "note"), ("mortgage", 0.0, "note"), ("credit_card", 0.75, "note")]
DEFAULT_SCENARIOS = [("baseline", 0.5, 1.0, 1.0), ("adverse", 0.3, 1.4, 1.1), ("upside", 0.2, 0.75, 0.95)]


def borrower(bid: str, band: str = "prime", score: int = 700, region: str = "south"):
    return (bid, "25-34", "50k_to_75k", region, band, score)


def instalment_loan(lid: str, bid: str, orig: str, product: str = "personal_loan", principal="1200.00",
                    term: int = 12, rate: float = 0.12, payment="106.62", band: str = "prime"):
    return (lid, bid, product, month(orig), D(principal), term, rate, D(payment), None, band)


def card_loan(lid: str, bid: str, orig: str, limit="1000.00", rate: float = 0.2, band: str = "prime"):
    return (lid, bid, "credit_card", month(orig), None, None, rate, None, D(limit), band)


def panel_row(lid: str, product: str, orig: str, period: int, bucket: str = "current", status: str = "active",
              begin="100.00", end="90.00", sched="10.00", actual="10.00", principal="10.00", interest="0.00",
              writeoff="0.00", recovery="0.00", draw="0.00", util=None, prepay: bool = False, ym: str | None = None):
    rm = add_months(month(orig), period)
    return (
        lid, product, period, rm, D(begin), D(draw), D(sched), D(actual), D(principal), D(interest), D(interest),
        D(end), D(writeoff), D(recovery), util, bucket, status, prepay, ym or f"{rm.year:04d}-{rm.month:02d}",
    )


def write_book(spark: SparkSession, folder: str, borrowers, loans, panel, lgd=None, ccf=None, scenarios=None,
               watchlist=()) -> str:
    tables = {
        "borrowers": (borrowers, schemas.BORROWERS),
        "loans": (loans, schemas.LOANS),
        "monthly_performance": (panel, schemas.MONTHLY_PERFORMANCE),
        "ecl_lgd_parameters": (lgd or DEFAULT_LGD, schemas.ECL_LGD_PARAMETERS),
        "ecl_ead_parameters": (ccf or DEFAULT_CCF, schemas.ECL_EAD_PARAMETERS),
        "ecl_scenario_weights": (scenarios or DEFAULT_SCENARIOS, schemas.ECL_SCENARIO_WEIGHTS),
        "ecl_watchlist": ([(w,) for w in watchlist], schemas.ECL_WATCHLIST),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
