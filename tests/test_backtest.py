"""Backtest window edges, snapshot ranges and the acceptance rules."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest
from book_builder import borrower, instalment_loan, panel_row, write_book

from loanlens.operators import backtest
from loanlens.plans.book import LoanBook

D = Decimal


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bt"))
    loans = [instalment_loan("L1", "B1", "2021-12"), instalment_loan("L2", "B1", "2022-03")]
    panel = [
        # L1 reports Jan 2022 .. Apr 2022 and writes off on the first backtest date
        panel_row("L1", "personal_loan", "2021-12", 1, writeoff="5.00"),
        panel_row("L1", "personal_loan", "2021-12", 2),
        panel_row("L1", "personal_loan", "2021-12", 3),
        panel_row("L1", "personal_loan", "2021-12", 4, bucket="dpd_30"),
        # L2 writes off exactly twelve months after 2022-04-01
        panel_row("L2", "personal_loan", "2022-03", 1),
        panel_row("L2", "personal_loan", "2022-03", 13, bucket="default", status="defaulted", writeoff="7.00"),
    ]
    write_book(spark, folder, [borrower("B1")], loans, panel)
    return LoanBook(spark, folder)


def test_realized_loss_window_edges(book):
    rows = {(r["snapshot_date"], r["loan_id"]): r["realized_loss"] for r in book.realized_loss().collect()}
    # L1's write-off is dated exactly 2022-01-01: outside (date, date + 12], so its later rows sum to 0
    assert rows[(_dt.date(2022, 1, 1), "L1")] == D("0.00")
    # L2's write-off on 2023-04-01 is inside the window of 2022-04-01 (end inclusive)
    assert rows[(_dt.date(2022, 4, 1), "L2")] == D("7.00")
    # nothing after April 2022 for L1, so no row on later dates
    assert (_dt.date(2022, 7, 1), "L1") not in rows


def test_snapshots_pick_latest_row_on_or_before_each_date(book):
    snaps = {(r["snapshot_date"], r["loan_id"]): r for r in book.portfolio_snapshots().collect()}
    assert snaps[(_dt.date(2022, 1, 1), "L1")]["months_on_book"] == 1
    assert snaps[(_dt.date(2022, 4, 1), "L1")]["months_on_book"] == 4
    # closed or stale loans keep their last row on later dates
    assert snaps[(_dt.date(2023, 10, 1), "L1")]["months_on_book"] == 4
    assert snaps[(_dt.date(2023, 1, 1), "L2")]["months_on_book"] == 1
    assert snaps[(_dt.date(2023, 4, 1), "L2")]["months_on_book"] == 13
    assert (_dt.date(2022, 1, 1), "L2") not in snaps


def test_modeled_ecl_requires_every_product(spark, book):
    lgd = book.lgd_parameters.filter("product_type <> 'personal_loan'")
    with pytest.raises(Exception, match="product missing"):
        backtest.modeled_ecl(book.portfolio_snapshots(), book.pd_term_structure, lgd, book.ead_parameters).collect()


def test_acceptance_rules(spark):
    summary = spark.createDataFrame(
        [("a", "x", 1, 10.0, 12.0, 6, 6), ("a", "y", 2, 10.0, 2000.0, 6, 6), ("b", "x", 1, 10.0, 0.0, 9, 9),
         ("c", "x", 1, 1.0, 1.0, 4, 4)],
        "product_type string, score_band string, stage int, modeled_ecl_total double, realized_loss_total double, "
        "loan_count bigint, snapshot_count bigint",
    )
    from pyspark.sql import functions as F

    summary = summary.withColumn("coverage", F.col("realized_loss_total") / F.col("modeled_ecl_total"))
    rows = backtest.backtest_acceptance(summary).collect()
    book_row = [r for r in rows if r["check_name"] == "book_coverage"][0]
    assert book_row["value"] == pytest.approx(2013 / 31) and not book_row["passed"]
    seg = {(r["product_type"], r["score_band"]): r["passed"] for r in rows if r["check_name"] == "segment_coverage"}
    assert seg == {("a", "x"): True, ("a", "y"): False}
