"""Source and staging checks on the ``odd`` book against plain-Python recomputations.

The ``odd`` book has orphan keys, repeated rows, product-rule breaks and
NULL segments, so every check here has something to find.
"""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pytest

from loanlens.functions import vocab
from loanlens.plans import quality as jobs
from loanlens.plans.book import LoanBook


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def book(spark, root):
    return LoanBook(spark, root)


def test_relationship_orphans(spark, root, book):
    borrowers = {r["borrower_id"] for r in book.raw_borrowers.collect()}
    loans = book.raw_loans.collect()
    loan_ids = {r["loan_id"] for r in loans}
    expected = Counter()
    for relation, children, col, parents in (
        ("loans.borrower_id->borrowers.borrower_id", loans, "borrower_id", borrowers),
        ("monthly_performance.loan_id->loans.loan_id", book.raw_panel.select("loan_id").collect(), "loan_id", loan_ids),
        ("ecl_watchlist.loan_id->loans.loan_id", book.watchlist.collect(), "loan_id", loan_ids),
    ):
        for r in children:
            if r[col] is not None and r[col] not in parents:
                expected[(relation, r[col])] += 1
    actual = {(r["relation"], r["key_value"]): r["child_row_count"] for r in jobs.check_relationship(spark, root).collect()}
    assert actual == dict(expected)
    assert any(k[0].startswith("loans.") for k in actual)


def test_product_field_rules(spark, root, book):
    expected = set()
    for r in book.loans.collect():
        fields = [r["principal_amount"], r["term_months"], r["monthly_payment_amount"]]
        if r["product_type"] == "credit_card":
            bad = any(v is not None for v in fields) or r["credit_limit_amount"] is None
        else:
            bad = any(v is None for v in fields) or r["credit_limit_amount"] is not None
        if bad:
            expected.add(("loans", r["loan_id"], None, r["product_type"]))
    for r in book.panel.select("loan_id", "months_on_book", "product_type", "utilization_rate").collect():
        card = r["product_type"] == "credit_card"
        if card == (r["utilization_rate"] is None):
            expected.add(("monthly_performance", r["loan_id"], r["months_on_book"], r["product_type"]))
    actual = [tuple(r) for r in jobs.check_product_fields(spark, root).collect()]
    assert len(actual) == len(set(actual))
    assert set(actual) == expected
    assert any(x[0] == "loans" for x in expected)


def test_principal_reconciliation(spark, root, book):
    closed = {r["loan_id"] for r in book.fct_loan_lifecycle.collect() if r["is_terminal"]}
    paid, written = Counter(), Counter()
    for r in book.fct_payment.select("loan_id", "principal_paid_amount", "principal_writeoff_amount").collect():
        paid[r["loan_id"]] += r["principal_paid_amount"]
        written[r["loan_id"]] += r["principal_writeoff_amount"]
    expected = set()
    for r in book.fct_loan_origination.collect():
        lid = r["loan_id"]
        if r["product_type"] in vocab.AMORTIZING_PRODUCTS and r["principal_amount"] is not None and lid in closed and lid in paid:
            diff = paid[lid] + written[lid] - r["principal_amount"]
            if abs(diff) > Decimal("0.02"):
                expected.add((lid, r["principal_amount"], paid[lid], written[lid], diff))
    actual = {tuple(r) for r in jobs.check_principal_reconciliation(spark, root).collect()}
    assert actual == expected


def test_sicr_and_origination_pd(spark, root, book):
    staging = book.ifrs9_staging().collect()
    expected_sicr = set()
    for r in staging:
        if r["ifrs9_stage"] != 1:
            continue
        if r["current_bucket"] == "dpd_30":
            expected_sicr.add((r["loan_id"], "dpd30"))
        if r["current_bucket"] == "dpd_60":
            expected_sicr.add((r["loan_id"], "dpd60"))
        if r["origination_pd"] > 0 and r["pd_lifetime"] / r["origination_pd"] > vocab.SICR_PD_MULTIPLE:
            expected_sicr.add((r["loan_id"], "pd_multiple"))
    assert {tuple(r) for r in jobs.check_sicr(spark, root).collect()} == expected_sicr

    pd_terms = book.pd_term_structure.collect()
    positive = {(r["product_type"], r["score_band"]) for r in pd_terms if r["pd_lifetime"] > 0}
    has_current = {(r["product_type"], r["score_band"]) for r in pd_terms if r["from_bucket"] == "current"}
    expected_orig = {
        (r["loan_id"], r["product_type"], r["score_band"])
        for r in staging
        if r["is_terminal"] is False
        and (r["product_type"], r["score_band"]) in positive
        and (r["product_type"], r["score_band"]) not in has_current
    }
    assert {tuple(r) for r in jobs.check_origination_pd(spark, root).collect()} == expected_orig
