"""Card statements on hand-worked months, and borrower versions of dated facts."""

from __future__ import annotations

import datetime as _dt
import os
from collections import Counter

from book_builder import add_months, borrower, instalment_loan, month, panel_row, write_book

from loanlens.plans import warehouse
from loanlens.plans.book import LoanBook


def card_month(card, period, spent, paid, bucket="current", end="0.00"):
    return panel_row(card, "credit_card", "2023-01", period, bucket=bucket, draw=spent, actual=paid, end=end)


def test_facts_get_the_version_valid_at_their_date(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    book = LoanBook(spark, root)
    versions = {}
    for v in book.dim_borrower_scd2.collect():
        versions.setdefault(v["borrower_id"], []).append(v)
    owner = {r["loan_id"]: r["borrower_id"] for r in book.loans.collect()}
    dated = [("booking", r["loan_id"], 0, r["origination_month"]) for r in book.fct_loan_origination.collect()]
    dated += [("state_event", r["loan_id"], r["months_on_book"], r["report_month"]) for r in book.fct_loan_state_event.collect()]
    expected = Counter()
    for fact, loan, mob, date in dated:
        valid = [
            (v["version_number"], v["delinquency_bucket"], v["score_band"])
            for v in versions.get(owner[loan], [])
            if (v["_valid_from"] or _dt.date.min) <= date < v["_valid_to"]
        ]
        assert len(valid) <= 1
        expected[(fact, loan, mob, date, owner[loan], *(valid[0] if valid else (None,) * 3))] += 1
    assert Counter(tuple(r) for r in warehouse.borrower_version_at_event(spark, root).collect()) == expected


def test_a_borrower_with_a_third_of_all_loans_loses_no_fact(spark, tmp_path):
    loans, panel = [], []
    for i in range(300):
        loan, owner = f"L{i}", "BIG" if i % 3 == 0 else f"B{i}"
        start = add_months(month("2023-01"), i % 12).isoformat()[:7]
        loans.append(instalment_loan(loan, owner, start))
        panel += [panel_row(loan, "personal_loan", start, n, bucket=("current", "dpd_30")[(n + i) % 7 == 0]) for n in (1, 2, 3)]
    people = [borrower("BIG"), *[borrower(f"B{i}") for i in range(0, 300, 2) if i % 3]]
    root = write_book(spark, str(tmp_path / "book"), people, loans, panel)
    rows = warehouse.borrower_version_at_event(spark, root).collect()
    keys = Counter((r["fact"], r["loan_id"], r["months_on_book"]) for r in rows)
    assert len(keys) == len(rows) and sum(k[0] == "booking" for k in keys) == 300
    known = {p[0] for p in people}
    assert all((r["version_number"] is not None) == (r["borrower_id"] in known) for r in rows if r["fact"] == "state_event")
