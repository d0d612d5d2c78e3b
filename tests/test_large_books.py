"""Plans that stay small per task and in the driver when the book grows."""

from __future__ import annotations

import datetime as dt

import pytest
from book_builder import borrower, card_loan, instalment_loan, panel_row, write_book
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.operators import quality, staging
from loanlens.plans import backtest, build, metrics, warehouse
from loanlens.plans import quality as quality_jobs
from loanlens.plans.book import LoanBook


@pytest.fixture(scope="module")
def book_folder(spark, tmp_path_factory):
    loans = [instalment_loan("L1", "B1", "2023-01"), card_loan("L2", "B1", "2023-01")]
    panel = [panel_row("L1", "personal_loan", "2023-01", p) for p in (1, 2, 3)]
    panel += [panel_row("L2", "credit_card", "2023-01", p) for p in (1, 2)]
    panel.append(panel_row("L1", "personal_loan", "2023-01", 2, ym="2023-04"))  # delivered a second time
    return write_book(spark, str(tmp_path_factory.mktemp("large") / "book"), [borrower("B1")], loans, panel)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_account_tables_are_not_gathered_in_the_driver(spark, book_folder):
    loans = spark.read.parquet(f"{book_folder}/loans.parquet")
    panel = spark.read.parquet(f"{book_folder}/monthly_performance.parquet")
    gate = quality.gate_referential_integrity({"monthly_performance": panel}, loans)
    assert "BroadcastHashJoin" not in plan(gate)
    assert gate.first()["orphan_count"] == 0


def test_panel_is_shuffled_once_for_copies_and_windows(spark, book_folder):
    panel = staging.distinct_performance(LoanBook(spark, book_folder).staged_panel)
    rows = panel.withColumn("n", F.count("*").over(Window.partitionBy("loan_id").orderBy("months_on_book")))
    text = plan(rows)
    assert text.count("Exchange") == 1 and "HashAggregate" not in text
    assert rows.count() == 5


@pytest.mark.parametrize(
    "query",
    [
        warehouse.borrower_monthly_delinquency,
        warehouse.dim_loan_current_state,
        warehouse.loan_state_as_of,
        quality_jobs.check_legal_transitions,
        metrics.delinquency_rate,
        metrics.delinquency_rate_by_months_on_book,
        metrics.metrics_table,
        metrics.portfolio_kpis,
    ],
)
def test_parts_by_loan_do_not_grow_with_the_panel(spark, book_folder, monkeypatch, query):
    expected = query(spark, book_folder).collect()
    monkeypatch.setattr(staging, "SMALL_PANEL_ROWS", 5)
    monkeypatch.setattr(staging, "MOST_ROWS_IN_A_PART", 1)
    rows = query(spark, book_folder)
    assert "hashpartitioning(loan_id" in plan(rows) and ", 7), REPARTITION_BY_NUM" in plan(rows)
    assert sorted(rows.collect(), key=str) == sorted(expected, key=str)


def test_deliveries_are_shuffled_once(spark, book_folder):
    from loanlens.operators.deliveries import first_deliveries

    rows = first_deliveries(LoanBook(spark, book_folder).raw_panel)
    assert "Aggregate" not in plan(rows)
    months = {(r["loan_id"], r["period"]): r["report_year_month"] for r in rows.collect()}
    assert len(months) == 5 and months["L1", 2] == "2023-03"


@pytest.mark.parametrize(
    "query",
    [
        warehouse.borrower_version_at_event,
        quality_jobs.check_current_state,
        quality_jobs.check_principal_reconciliation,
        backtest.loss_parameter_backtest,
    ],
)
def test_columns_that_no_step_reads_are_not_kept(spark, book_folder, query):
    assert "utilization_rate" not in plan(query(spark, book_folder))


def test_replayed_builds_count_a_repeated_row_once(spark, book_folder):
    rows = build.monitor_builds(spark, book_folder, ("2023-03", "2023-04")).where("table_name = 'fct_payment'")
    assert {r["build"]: r["row_count"] for r in rows.collect()} == {"2023-03": 4, "2023-04": 5}


def test_checks_are_planned_a_few_at_a_time(spark, tmp_path, monkeypatch):
    planned = []

    def report(checks, run_at):
        planned.append(len(checks))
        return one_plan(checks, run_at)

    one_plan = quality.quality_report
    monkeypatch.setattr(quality, "quality_report", report)
    checks = {f"check_{n}": spark.range(n) for n in range(15)}
    quality_jobs.record_checks(checks, dt.datetime(2024, 1, 1), str(tmp_path / "history"))
    rows = spark.read.parquet(str(tmp_path / "history")).collect()
    assert {r["check_name"]: r["violation_count"] for r in rows} == {f"check_{n}": n for n in range(15)}
    assert len(rows) == 15 and max(planned) <= 6


@pytest.mark.parametrize("query", [quality_jobs.check_balance_identity, quality_jobs.check_product_fields])
def test_panel_checks_shuffle_only_the_rows_they_find(spark, tmp_path, query):
    # made up: a balance that does not add up, on a card row without utilisation, delivered twice
    wrong = [panel_row("L1", "credit_card", "2023-01", 1, end="999.00", ym=ym) for ym in ("2023-02", "2023-05")]
    root = write_book(spark, str(tmp_path / "book"), [borrower("B1")], [card_loan("L1", "B1", "2023-01")], wrong)
    rows = query(spark, root)
    assert "Window" not in plan(rows)  # which would take in the whole panel
    assert [(r["loan_id"], r["period"]) for r in rows.collect()] == [("L1", 1)]
