"""Default probabilities of the backtest equal those refitted separately on each date's history."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanlens.operators import ecl, risk
from loanlens.plans import backtest
from loanlens.plans.book import LoanBook


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_separate_refits(spark, data_dir, folder):
    dates = ["2023-03-01", "2023-12-01"]
    book = LoanBook(spark, os.path.join(data_dir, folder))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in backtest.pd_backtest(spark, book.root, dates).collect()}
    expected = {}
    for date in dates:
        known = book.payments.where(F.col("report_month") <= date)
        fitted = ecl.markov_pd(ecl.transition_matrix(risk.roll_rate_observations(known)))
        pds = {tuple(r)[:3]: r["pd_12_step"] for r in fitted.collect()}
        year = book.payments.where((F.col("report_month") > date) & (F.col("report_month") <= F.add_months(F.lit(date).cast("date"), 12)))
        defaulted = {r[0] for r in year.where("delinquency_bucket = 'default'").select("loan_id").collect()}
        latest = {}
        for r in known.select("loan_id", "months_on_book", "product_type", "score_band", "delinquency_bucket", "loan_status").collect():
            latest[r[0]] = max(latest.get(r[0], r), r, key=lambda row: row["months_on_book"])
        groups = defaultdict(list)
        for r in latest.values():
            if r["loan_status"] == "active" and r["delinquency_bucket"] != "default":
                groups[tuple(r)[2:5]].append(r["loan_id"] in defaulted)
        for cell, outcomes in groups.items():
            pd, n = pds.get(cell, 0.0), len(outcomes)
            expected[date, *cell] = (n, pd, n * pd, sum(outcomes), sum(outcomes) / n)
    assert {(str(k[0]), *k[1:]) for k in found} == set(expected)
    for key, row in found.items():
        assert row == pytest.approx(expected[str(key[0]), *key[1:]], rel=1e-9), key
