"""Backtest modelled ECL, results and summary against a plain-Python recomputation.

Snapshots, realized losses, the PD term structure and the parameter tables
come from the book (the first two are checked against SQL elsewhere); the
test recomputes each modelled row, the loss beside it and the summary
cells.  Doubles are compared with a relative tolerance because sums may be
taken in any order.  The ``odd`` book carries NULL score bands and repeats.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from loanlens.plans.book import LoanBook


@pytest.fixture(scope="module")
def book(spark, data_dir):
    return LoanBook(spark, os.path.join(data_dir, "odd"))


def stage_of(bucket: str, status: str) -> int:
    if bucket in ("dpd_90_plus", "default") or status in ("defaulted", "recovery_complete"):
        return 3
    if bucket in ("dpd_30", "dpd_60"):
        return 2
    return 1


@pytest.fixture(scope="module")
def expected_modeled(book):
    pds = {(r["product_type"], r["score_band"], r["from_bucket"]): r for r in book.pd_term_structure.collect()}
    lgd = {r["product_type"]: r["lgd_rate"] for r in book.lgd_parameters.collect()}
    ccf = {r["product_type"]: r["ccf_rate"] for r in book.ead_parameters.collect()}
    out = {}
    for s in book.portfolio_snapshots().collect():
        stage = stage_of(s["delinquency_bucket"], s["loan_status"])
        p = pds.get((s["product_type"], s["score_band"], s["delinquency_bucket"]))
        if stage == 3:
            pd = 1.0
        elif p is None:
            pd = 0.0
        else:
            pd = p["pd_lifetime"] if stage == 2 else p["pd_12m"]
        bal = float(s["ending_balance_amount"])
        if s["product_type"] == "credit_card":
            limit = float(s["credit_limit_amount"] or 0)
            ead = max(0.0, bal + ccf[s["product_type"]] * (limit - bal))
        else:
            ead = max(0.0, bal)
        g = lgd[s["product_type"]]
        out[(s["snapshot_date"], s["loan_id"])] = (s["product_type"], s["score_band"], stage, pd, g, ead, pd * g * ead)
    return out


def close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_modeled_ecl_rows(book, expected_modeled):
    actual = book.modeled_ecl_backtest().collect()
    assert len(actual) == len(expected_modeled) > 0
    for r in actual:
        e = expected_modeled[(r["snapshot_date"], r["loan_id"])]
        assert (r["product_type"], r["score_band"], r["stage"]) == e[:3]
        for got, want in zip((r["pd"], r["lgd"], r["ead"], r["modeled_ecl"]), e[3:]):
            assert close(got, want), (r, e)


@pytest.fixture(scope="module")
def expected_results(book, expected_modeled):
    losses = {(r["snapshot_date"], r["loan_id"]): float(r["realized_loss"]) for r in book.realized_loss().collect()}
    return {k: (*v[:3], v[6], losses.get(k, 0.0)) for k, v in expected_modeled.items()}


def test_results_put_realized_loss_beside_every_modeled_row(book, expected_results):
    actual = book.ecl_backtest_results().collect()
    assert len(actual) == len(expected_results)
    for r in actual:
        e = expected_results[(r["snapshot_date"], r["loan_id"])]
        assert (r["product_type"], r["score_band"], r["stage"]) == e[:3]
        assert close(r["modeled_ecl"], e[3]) and close(r["realized_loss"], e[4])


def test_summary_cells(book, expected_results):
    cells = defaultdict(lambda: [0.0, 0.0, set(), 0])
    for (date, loan_id), (product, band, stage, modeled, realized) in expected_results.items():
        c = cells[(product, band, stage)]
        c[0] += modeled
        c[1] += realized
        c[2].add(loan_id)
        c[3] += 1
    actual = {(r["product_type"], r["score_band"], r["stage"]): r for r in book.backtest_summary().collect()}
    assert set(actual) == set(cells)
    assert any(k[1] is None for k in cells)
    for k, (modeled, realized, loans, n) in cells.items():
        r = actual[k]
        assert close(r["modeled_ecl_total"], modeled) and close(r["realized_loss_total"], realized)
        assert (r["loan_count"], r["snapshot_count"]) == (len(loans), n)
        assert close(r["coverage"], realized / modeled if modeled != 0 else None)
        assert close(r["bias"], realized - modeled)
