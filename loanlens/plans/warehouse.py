"""Warehouse jobs: each reads a landing folder and returns one warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import quality
from loanlens.operators import warehouse as wh
from loanlens.operators.staging import STAGED_PANEL_COLUMNS
from loanlens.plans.book import LoanBook
from loanlens.session import new_run_folder
from loanlens.sources import landing


def stage_landing_book(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the landing book with fixed schemas, publish the staged tables, run the column tests.

    The staged borrowers, loans and panel are written under ``out`` (a new
    folder under the checkpoint folder by default), together with the
    results of the not-null, uniqueness, accepted-value and relationship
    checks.  Returns the staged panel as published: every stored row,
    repeats kept.
    """
    book = LoanBook(spark, root, materialize=False)
    out = out or new_run_folder(spark, "staging")
    landing.write_table(book.staged_borrowers, f"{out}/stg_borrowers")
    landing.write_table(book.staged_loans, f"{out}/stg_loans")
    landing.write_table(book.staged_panel, f"{out}/stg_monthly_performance")
    raw = {"borrowers": book.raw_borrowers, "loans": book.raw_loans, "monthly_performance": book.raw_panel}
    checks = {
        "check_not_null": quality.check_not_null(raw),
        "check_unique": quality.check_unique(raw),
        "check_accepted_values": quality.check_accepted_values(raw),
        "check_relationship": quality.check_relationship(
            book.raw_borrowers, book.raw_loans, book.raw_panel, book.watchlist
        ),
    }
    quality.append_history(quality.quality_report(checks), f"{out}/quality_results")
    return spark.read.parquet(f"{out}/stg_monthly_performance").select(*STAGED_PANEL_COLUMNS)


def dim_loan(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).dim_loan


def fct_loan_origination(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).fct_loan_origination


def fct_payment(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).fct_payment


def borrower_monthly_delinquency(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).borrower_monthly_delinquency


def dim_borrower_scd2(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).dim_borrower_scd2


def fct_loan_state_event(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).fct_loan_state_event


def dim_loan_current_state(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).dim_loan_current_state


def fct_loan_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).fct_loan_lifecycle


def loan_state_as_of(spark: SparkSession, root: str, as_of: str = "2023-12-01") -> DataFrame:
    return wh.loan_state_as_of(LoanBook(spark, root, materialize=False).fct_loan_state_event, as_of)


def borrower_version_as_of(spark: SparkSession, root: str) -> DataFrame:
    book = LoanBook(spark, root, materialize=False)
    return wh.borrower_version_as_of(book.payments, book.borrowers, book.borrower_monthly_delinquency)


def borrower_version_at_event(spark: SparkSession, root: str) -> DataFrame:
    columns = ["loan_id", "borrower_id", "months_on_book", "report_month", "product_type", "delinquency_bucket", "loan_status"]
    book = LoanBook(spark, root, payment_columns=columns)
    return wh.borrower_version_at_event(book.fct_loan_origination, book.fct_loan_state_event, book.dim_borrower_scd2)
