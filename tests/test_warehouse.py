"""Warehouse tables and roll rates on a small hand-built book."""

from __future__ import annotations

import datetime as _dt

import pytest
from book_builder import borrower, card_loan, instalment_loan, panel_row, write_book

from loanlens.plans.book import LoanBook


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("book"))
    borrowers = [
        borrower("B1"), borrower("B1"),  # a repeated row
        borrower("B2", band="subprime", score=550),
        borrower("B3"),  # no loans
    ]
    loans = [
        instalment_loan("L1", "B1", "2023-01"),
        instalment_loan("L2", "B1", "2023-01", band=None),
        card_loan("L3", "B2", "2023-01"),
        instalment_loan("L4", "B2", "2023-01"),  # no history
        instalment_loan("L5", "B9", "2023-01"),  # borrower missing from borrowers
    ]
    panel = []
    # L1: current, current, dpd_30, dpd_60, current (cure), paid off while current
    for p, b, s in [(1, "current", "active"), (2, "current", "active"), (3, "dpd_30", "active"),
                    (4, "dpd_60", "active"), (5, "current", "active"), (6, "current", "paid_off")]:
        panel.append(panel_row("L1", "personal_loan", "2023-01", p, b, s))
    panel.append(panel_row("L1", "personal_loan", "2023-01", 6, "current", "paid_off"))  # repeated delivery
    # L2: first row already dpd_30, then a missing month, then current
    for p, b in [(1, "dpd_30"), (2, "dpd_60"), (4, "current")]:
        panel.append(panel_row("L2", "personal_loan", "2023-01", p, b, "active"))
    # L3: card defaulting
    for p, b, s in [(1, "current", "active"), (2, "dpd_30", "active"), (3, "default", "defaulted")]:
        panel.append(panel_row("L3", "credit_card", "2023-01", p, b, s, util=0.5))
    # L5: one row
    panel.append(panel_row("L5", "personal_loan", "2023-01", 1))
    write_book(spark, folder, borrowers, loans, panel)
    return LoanBook(spark, folder)


def test_payment_fact_drops_repeats_and_keeps_known_loans(book):
    rows = book.fct_payment.collect()
    assert len(rows) == 6 + 3 + 3 + 1
    assert {r["loan_id"] for r in rows} == {"L1", "L2", "L3", "L5"}


def test_worst_bucket_across_a_borrowers_loans(book):
    rows = {(r["borrower_id"], r["report_month"]): r for r in book.borrower_monthly_delinquency.collect()}
    feb = rows[("B1", _dt.date(2023, 2, 1))]
    assert (feb["worst_bucket"], feb["worst_severity"], feb["loan_count"]) == ("dpd_30", 1, 2)
    assert rows[("B1", _dt.date(2023, 3, 1))]["worst_bucket"] == "dpd_60"


def test_scd2_versions(book):
    rows = book.dim_borrower_scd2.collect()
    b3 = [r for r in rows if r["borrower_id"] == "B3"]
    assert len(b3) == 1 and b3[0]["_valid_from"] is None and b3[0]["_is_current"] and b3[0]["version_number"] == 1
    assert not [r for r in rows if r["borrower_id"] == "B9"]
    b1 = sorted([r for r in rows if r["borrower_id"] == "B1"], key=lambda r: r["version_number"])
    # Feb dpd_30, Mar dpd_60, Apr dpd_30 (only L1 reports), May dpd_60, Jun current
    assert [r["delinquency_bucket"] for r in b1] == ["dpd_30", "dpd_60", "dpd_30", "dpd_60", "current"]
    assert sum(r["_is_current"] for r in b1) == 1
    for a, b in zip(b1, b1[1:]):
        assert a["_valid_to"] == b["_valid_from"]
    assert b1[-1]["_valid_to"] == _dt.date(9999, 12, 31)


def test_event_priority(book):
    ev = {(r["loan_id"], r["months_on_book"]): r for r in book.fct_loan_state_event.collect()}
    assert ev[("L2", 1)]["event_type"] == "origination" and ev[("L2", 1)]["to_bucket"] == "dpd_30"
    assert ev[("L2", 1)]["from_bucket"] is None
    assert ev[("L3", 3)]["event_type"] == "delinquency_transition"  # default entered
    assert ev[("L1", 6)]["event_type"] == "lifecycle_transition"
    assert ("L1", 2) not in ev


def test_lifecycle_for_loan_without_history(book):
    rows = {r["loan_id"]: r for r in book.fct_loan_lifecycle.collect()}
    l4 = rows["L4"]
    assert l4["first_payment_month"] is None and l4["is_terminal"] is None
    assert (l4["is_defaulted"], l4["is_prepaid"], l4["is_paid_off"], l4["is_recovered"]) == (False,) * 4
    l3 = rows["L3"]
    assert l3["first_dpd30_month"] == _dt.date(2023, 3, 1)
    assert l3["first_dpd60_month"] == l3["default_month"] == _dt.date(2023, 4, 1)


def test_roll_rates_with_gap_and_payoff(book):
    obs = book.roll_rate_observations(1).collect()
    cells = {(r["product_type"], r["score_band"], r["observation_period"], r["from_bucket"], r["to_bucket"]): r for r in obs}
    # L1 paid off while current counts as current -> current
    k = ("personal_loan", "prime", _dt.date(2023, 7, 1), "current", "current")
    assert cells[k]["transition_loan_count"] == 1
    # L2's gap: no observation from MOB 2 (no row at MOB 3); NULL score band is its own segment
    assert ("personal_loan", None, _dt.date(2023, 4, 1), "dpd_60", "dpd_60") not in cells
    assert cells[("personal_loan", None, _dt.date(2023, 3, 1), "dpd_30", "dpd_60")]["transition_loan_count"] == 1
    # every from-cell carries its diagonal, even when nobody stays
    for r in obs:
        diag = (r["product_type"], r["score_band"], r["observation_period"], r["from_bucket"], r["from_bucket"])
        assert diag in cells


def test_roll_rate_period_three(book):
    rows = book.roll_rate_observations(3).collect()
    # L1 at MOB 1 (current) -> MOB 4: dpd_60 came from dpd_30, not current, so it lands on the diagonal
    l1 = [r for r in rows if r["observation_period"] == _dt.date(2023, 5, 1) and r["score_band"] == "prime"
          and r["product_type"] == "personal_loan" and r["from_bucket"] == "current"]
    assert sum(r["transition_loan_count"] for r in l1 if r["to_bucket"] == "current") == 1
    # L1 at MOB 2 (current) -> MOB 5 cures from dpd_60, so it also stays on the diagonal
    for r in rows:
        assert r["period_length_months"] == 3


def test_current_state_agrees_with_panel(book):
    from loanlens.operators import quality

    assert quality.check_current_state(book.dim_loan_current_state, book.payments).count() == 0
    assert quality.check_scd2(book.dim_borrower_scd2).count() == 0
    illegal = quality.check_legal_transitions(book.fct_loan_state_event).collect()
    # the card above jumps from dpd_30 straight to default
    assert [(r["loan_id"], r["from_bucket"], r["to_bucket"]) for r in illegal] == [("L3", "dpd_30", "default")]
    assert quality.check_milestone_order(book.fct_loan_lifecycle).count() == 0


def test_results_do_not_depend_on_partitioning(spark, book):
    before = sorted(tuple(r) for r in book.fct_loan_lifecycle.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        again = LoanBook(spark, book.root)
        after = sorted(tuple(r) for r in again.fct_loan_lifecycle.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after
