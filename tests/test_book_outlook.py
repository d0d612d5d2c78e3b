"""Calibration, forecast, stage movement, card statements and deliveries on a small hand-made book."""

from __future__ import annotations

import datetime as _dt
import math
import shutil
from decimal import Decimal

import pytest
from book_builder import DEFAULT_LGD, borrower, card_loan, instalment_loan, month, panel_row, write_book

from loanlens.operators import backtest, ecl, metrics
from loanlens.plans import build, landing, risk
from loanlens.plans.backtest import ParameterError
from loanlens.plans.book import LoanBook
from loanlens.sources import landing as files

D = Decimal


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    people = [borrower("B1", region=" South"), borrower("B2", region="south"), borrower("B3", region="west")]
    loans = [
        instalment_loan("L1", "B1", "2022-01", principal="1000.00"),
        instalment_loan("L2", "B2", "2022-01", principal="4000.00", term=24),
        card_loan("C1", "B3", "2022-01", rate=0.24),
    ]
    late = panel_row("L1", "personal_loan", "2022-01", 2, bucket="dpd_30", actual="0.00", ym="2022-04")
    panel = [
        panel_row("L1", "personal_loan", "2022-01", 1),
        late,
        panel_row("L1", "personal_loan", "2022-01", 3),
        panel_row("L2", "personal_loan", "2022-01", 1),
        panel_row("L2", "personal_loan", "2022-01", 2, prepay=True, status="paid_off", end="0.00"),
        panel_row("C1", "credit_card", "2022-01", 1, end="1000.00", actual="100.00"),
        panel_row("C1", "credit_card", "2022-01", 2, "dpd_30", end="1000.00", actual="0.00", sched="40.00"),
        panel_row("C1", "credit_card", "2022-01", 3, "dpd_60", end="1000.00", actual="0.00", sched="41.00"),
        panel_row("C1", "credit_card", "2022-01", 3, "dpd_60", end="1000.00", actual="0.00", sched="41.00", ym="2022-05"),
        panel_row("gone", "personal_loan", "2022-01", 1),
    ]
    return write_book(spark, str(tmp_path_factory.mktemp("outlook")), people, loans, panel)


@pytest.fixture(scope="module")
def book(spark, folder):
    return LoanBook(spark, folder)


def by_level(df):
    return {(r["product_type"], r["parameter"], r["level"]): (r["value"], r["observations"]) for r in df.collect()}


def test_originations(spark, folder):
    found = by_level(risk.calibrate_originations(spark, folder))
    assert found[None, "region_mix", "south"] == (pytest.approx(2 / 3), 3)
    assert found[None, "product_mix", "credit_card"] == (pytest.approx(1 / 3), 3)
    assert found["personal_loan", "term_mix", "24"] == (0.5, 2)
    assert found["credit_card", "credit_limit", "prime"] == (1000.0, 1)
    assert found["personal_loan", "amount_median", None] == (pytest.approx(2000.0), 2)
    assert found["personal_loan", "amount_sigma", None] == (pytest.approx(math.log(2)), 2)
    assert ("credit_card", "term_mix", None) not in found


def test_payment_behaviour(spark, folder):
    found = by_level(risk.calibrate_payment_behaviour(spark, folder))
    assert found["personal_loan", "prepayment", "prime"] == (0.25, 4)
    assert found["personal_loan", "delinquency_entry", "prime"] == (pytest.approx(1 / 3), 3)
    assert found["personal_loan", "cure", "dpd_30"] == (1.0, 1)
    assert found["credit_card", "pay_in_full", "prime"] == (1.0, 1)
    assert found["credit_card", "roll_deeper", "dpd_30"] == (1.0, 1)
    assert found["credit_card", "stay", "dpd_30"] == (0.0, 1)
    assert not any(name.startswith("recovery") for _, name, _ in found)


def test_recovery(spark):
    columns = (
        "product_type string, score_band string, loan_id string, months_on_book int, loan_status string, "
        "delinquency_bucket string, is_prepayment boolean, actual_payment_amount double, beginning_balance_amount double, "
        "draw_amount double, recovery_amount decimal(12,2), principal_writeoff_amount decimal(12,2)"
    )
    from loanlens.operators.calibration import calibrate_payment_behaviour

    def row(n, status, back, off):
        return ("auto_loan", None, "L1", n, status, "default", False, 0.0, 100.0, 0.0, D(back), D(off))

    rows = [row(5, "defaulted", "0.00", "80.00"), row(8, "recovery_complete", "20.00", "0.00")]
    found = by_level(calibrate_payment_behaviour(spark.createDataFrame(rows, columns)))
    assert found == {("auto_loan", "recovery_rate", None): (0.25, 1), ("auto_loan", "recovery_lag", None): (3.0, 1)}


def test_forecast_follows_the_matrix(spark, book):
    moves = [("current", "current", 0.5), ("current", "dpd_30", 0.5), ("dpd_30", "default", 1.0), ("default", "default", 1.0)]
    matrix = spark.createDataFrame(
        [("personal_loan", "prime", a, b, p) for a, b, p in moves],
        "product_type string, score_band string, from_bucket string, to_bucket string, probability double",
    )
    rows = ecl.delinquency_forecast(book.payments, matrix, 2).collect()
    found = {(r["product_type"], r["months_ahead"], r["delinquency_bucket"]): r["expected_accounts"] for r in rows}
    assert len(rows) == 2 * 3 * 5
    assert [found["personal_loan", n, "current"] for n in range(3)] == [1.0, 0.5, 0.25]
    assert found["personal_loan", 2, "default"] == 0.5
    # the card's segment was never seen to move, so what stands in a live bucket is lost
    assert [found["credit_card", n, "dpd_60"] for n in range(3)] == [1.0, 0.0, 0.0]
    balance = {(r["months_ahead"], r["delinquency_bucket"]): r["expected_balance"] for r in rows if r["product_type"] == "personal_loan"}
    assert balance[0, "current"] == 90.0 and balance[2, "default"] == 45.0


def test_stage_movement(spark):
    dates = ["2022-03-01", "2022-06-01", "2022-09-01"]
    modeled = spark.createDataFrame(
        [("L1", "auto_loan", month("2022-03"), 1, 1.0), ("L1", "auto_loan", month("2022-06"), 3, 5.0),
         ("L1", "auto_loan", month("2022-09"), 3, 5.0), ("L2", "auto_loan", month("2022-09"), 1, 2.0)],
        "loan_id string, product_type string, snapshot_date date, stage int, modeled_ecl double",
    )
    payments = spark.createDataFrame(
        [("L1", month("2022-03"), D("9.00")), ("L1", month("2022-04"), D("3.00")), ("L1", month("2022-06"), D("4.00"))],
        "loan_id string, report_month date, principal_writeoff_amount decimal(12,2)",
    )
    rows = {tuple(r)[1:] for r in backtest.stage_movement(modeled, payments, dates).collect()}
    june, september = month("2022-06"), month("2022-09")
    assert rows == {
        (june, "auto_loan", 1, 3, 1, 1.0, 5.0, 4.0, D("7.00")),
        (september, "auto_loan", 3, 3, 1, 5.0, 5.0, 0.0, D("0.00")),
        (september, "auto_loan", None, 1, 1, 0.0, 2.0, 2.0, D("0.00")),
    }


def test_backtest_summary_by_product_counts_accounts_once(spark):
    results = spark.createDataFrame(
        [("a", "x", 1, "L1", 2.0, 0.0), ("a", None, 2, "L1", 2.0, 6.0), ("b", "x", 1, "L2", 0.0, 1.0)],
        "product_type string, score_band string, stage int, loan_id string, modeled_ecl double, realized_loss double",
    )
    rows = {tuple(r) for r in backtest.backtest_summary(results, by=["product_type"]).collect()}
    assert rows == {("a", 4.0, 6.0, 1, 2, 1.5, 2.0), ("b", 0.0, 1.0, 1, 1, None, 1.0)}


def test_payment_metrics_by_tier(book):
    (row,) = metrics.payment_metrics_by_loan_attribute(book.fct_payment).collect()
    assert (row["credit_tier"], row["loan_months"], row["delinquent_loan_months"]) == ("prime", 8, 3)
    assert row["beginning_balance_total"] == D("800.00")
    assert row["avg_balance"] == pytest.approx((90 * 4 + 3000) / 8)


def test_deliveries(spark, folder, tmp_path):
    held = str(tmp_path / "fact")
    ledger = landing.take_in_deliveries(spark, folder, held).orderBy("report_year_month").collect()
    assert [tuple(r) for r in ledger] == [
        # received, unknown, added, repeated, late, held, new accounts, changed accounts
        ("2022-02", 4, 1, 3, 0, 0, 3, 3, 0),
        ("2022-03", 2, 0, 2, 0, 0, 5, 0, 2),
        ("2022-04", 3, 0, 3, 0, 1, 8, 0, 1),
        ("2022-05", 1, 0, 0, 1, 0, 8, 0, 0),
    ]
    fact = LoanBook(spark, folder).fct_payment
    stored = spark.read.parquet(held).select(fact.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, fact.collect()))
    again = landing.take_in_deliveries(spark, folder, held).orderBy("report_year_month").collect()
    assert again == ledger and spark.read.parquet(held).count() == 8
    # a run that stopped with only one month written is finished by the next
    partial = str(tmp_path / "partial")
    shutil.copytree(f"{held}/report_year_month=2022-03", f"{partial}/report_year_month=2022-03")
    resumed = landing.take_in_deliveries(spark, folder, partial).orderBy("report_year_month").collect()
    assert resumed == ledger and spark.read.parquet(partial).count() == 8


def test_parameter_files_keep_notes(spark, tmp_path):
    notes = ['a "quoted", note', " outer\nline\r\nbreaks \\", "", "größer"]
    rows = [(product, 0.1 + i / 3, notes[i]) for i, (product, _, _) in enumerate(DEFAULT_LGD)]
    table = spark.createDataFrame(rows, files.schemas.ECL_LGD_PARAMETERS)
    path = files.write_parameter_csv(table, str(tmp_path / "lgd.csv"))
    assert {tuple(r) for r in files.read_parameter_csv(spark, path, "ecl_lgd_parameters").collect()} == set(rows)
    (tmp_path / "broken.csv").write_text("product_type,lgd_rate,lgd_source_note\nauto_loan,much,note\n")
    with pytest.raises(Exception, match="MALFORMED|malformed|Malformed"):
        files.read_parameter_csv(spark, str(tmp_path / "broken.csv"), "ecl_lgd_parameters").collect()


def test_report_from_parameter_files(spark, folder, tmp_path):
    for name, table in files.read_parameters(spark, folder).items():
        changed = table.selectExpr("product_type", "lgd_rate + 5 AS lgd_rate", "lgd_source_note") if "lgd" in name else table
        files.write_parameter_csv(changed, str(tmp_path / f"{name}.csv"))
    with pytest.raises(ParameterError):
        risk.ecl_report_from_parameter_files(spark, folder, str(tmp_path))
    report = {r["product_type"]: r for r in risk.ecl_report_from_parameter_files(spark, folder).collect()}
    assert report["credit_card"]["loan_count"] == 1 and report["credit_card"]["ccf_rate"] == 0.75
    assert report["personal_loan"]["loan_count"] == 2 and report["personal_loan"]["lgd_source_note"] == "note"


def test_a_failing_gate_stops_publication(spark, folder, tmp_path):
    # nobody in this book defaults, so the allowance of stage 1 is zero, which the gate rejects
    with pytest.raises(build.GateFailure, match="gate_stage_ecl_positive"):
        build.build_credit_warehouse(spark, folder, str(tmp_path))
    assert build.published_build(spark, str(tmp_path)) is None
    results = spark.read.parquet(f"{tmp_path}/quality_results")
    assert results.where("check_name = 'gate_stage_ecl_positive' AND NOT passed").count() == 1
