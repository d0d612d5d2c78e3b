"""A refresh with one delivery leaves the tables that a full build over the same deliveries gives."""

from __future__ import annotations

import os

import compare
import pytest
from pyspark.sql import functions as F

from loanlens.operators import refreshing, risk
from loanlens.operators.refreshing import KEYS
from loanlens.plans import refresh
from loanlens.plans.book import LoanBook


def delivered(spark, root, until) -> dict:
    book = LoanBook(spark, root)
    book.adopt("raw_panel", book.raw_panel.where(F.col("report_year_month") <= until))
    return {name: (book.table(name).columns, book.table(name).collect()) for name in KEYS}


def by_key(name, columns, rows) -> dict:
    at = [columns.index(k) for k in KEYS[name]]
    return {tuple(r[i] for i in at): tuple(r) for r in rows}


@pytest.mark.parametrize(("folder", "before", "delivery"), [("sf0.001", "2024-05", "2024-06"), ("odd", "2024-11", "2024-12")])
def test_refreshed_tables_equal_a_full_build(spark, data_dir, tmp_path, folder, before, delivery):
    root, warehouse = os.path.join(data_dir, folder), str(tmp_path / "warehouse")
    report = {r["table_name"]: r for r in refresh.refresh_after_delivery(spark, root, delivery, warehouse).collect()}
    assert set(report) == set(KEYS) and report["fct_payment"]["rows_added"] > 0
    was, now = delivered(spark, root, before), delivered(spark, root, delivery)
    standing = refresh.standing_tables(spark, warehouse)
    for name, (columns, rows) in now.items():
        found = standing[name].select(*columns).collect()
        assert compare.same_rows(rows, found), f"{name}: {compare.diff_rows(rows, found)}"
        old, new = by_key(name, *was[name]), by_key(name, columns, rows)
        changed = sum(old[k] != new[k] for k in old.keys() & new.keys())
        expected = (len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed, len(old.keys() & new.keys()) - changed)
        assert tuple(report[name])[1:] == expected, name

    again = refresh.refresh_after_delivery(spark, root, delivery, warehouse).collect()
    assert {r["table_name"]: tuple(r)[1:] for r in again} == {n: (0, 0, 0, len(rows)) for n, (_, rows) in now.items()}


def test_a_stopped_refresh_can_be_repeated(spark, data_dir, tmp_path, monkeypatch):
    root, warehouse = os.path.join(data_dir, "odd"), str(tmp_path / "warehouse")
    refresh.build_tables(spark, root, warehouse, before="2024-12")
    before = {name: t.count() for name, t in refresh.standing_tables(spark, warehouse).items()}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "_publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.take_in(spark, root, warehouse, "2024-12")
    assert {name: t.count() for name, t in refresh.standing_tables(spark, warehouse).items()} == before
    refresh.take_in(spark, root, warehouse, "2024-12")
    facts = refresh.standing_tables(spark, warehouse)["fct_payment"]
    assert facts.count() == facts.select(*KEYS["fct_payment"]).distinct().count() == len(delivered(spark, root, "2024-12")["fct_payment"][1])


def test_only_borrowers_with_late_rows_are_read_again(spark):
    columns = "borrower_id string, loan_id string, months_on_book int, report_month string"
    new = [("goes on", "L1", 4, "2024-12-01"), ("late", "L2", 2, "2024-10-01"), ("first loan", "L3", 1, "2024-12-01"), ("two loans", "L4", 1, "2024-11-01")]
    held = [("late", "L2", 3, "2024-11-01"), ("goes on", "L1", 3, "2024-11-01"), ("two loans", "L5", 7, "2024-11-01")]
    lifecycle = [("L1", 3, "2024-11-01"), ("L2", 3, "2024-11-01"), ("L3", None, None), ("L4", None, None), ("L5", 7, "2024-11-01")]
    found = refreshing.borrowers_to_reread(
        spark.createDataFrame(new, columns),
        spark.createDataFrame(held, columns),
        spark.createDataFrame(lifecycle, "loan_id string, total_months_on_book int, last_report_month string"),
    )
    assert sorted(r[0] for r in found.collect()) == ["late", "two loans"]


def test_roll_rates_pass_over_the_payments_once(spark):
    payments = spark.range(3).selectExpr(
        "'L1' AS loan_id",
        "'auto_loan' AS product_type",
        "'prime' AS score_band",
        "int(id) AS months_on_book",
        "add_months(DATE'2024-01-01', int(id)) AS report_month",
        "'active' AS loan_status",
        "'current' AS delinquency_bucket",
        "100.00 AS beginning_balance_amount",
    )
    observed = risk.roll_rate_observations(payments)
    assert observed._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert [r["transition_loan_count"] for r in observed.collect()] == [1, 1]
