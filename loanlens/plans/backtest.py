"""Backtest jobs: snapshots, modelled ECL, realized loss, summary, acceptance and the run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions import vocab
from loanlens.operators import backtest as bt
from loanlens.operators import quality
from loanlens.operators.warehouse import RISK_COLUMNS
from loanlens.plans.book import LoanBook, risk_book
from loanlens.session import new_run_folder
from loanlens.sources import landing

log = logging.getLogger(__name__)


def portfolio_snapshots(spark: SparkSession, root: str, dates=vocab.BACKTEST_DATES) -> DataFrame:
    return risk_book(spark, root).portfolio_snapshots(dates)


def modeled_ecl_backtest(spark: SparkSession, root: str, dates=vocab.BACKTEST_DATES) -> DataFrame:
    return risk_book(spark, root).modeled_ecl_backtest(dates)


def realized_loss(
    spark: SparkSession, root: str, dates=vocab.BACKTEST_DATES, horizon_months: int = vocab.BACKTEST_HORIZON_MONTHS
) -> DataFrame:
    return risk_book(spark, root).realized_loss(dates, horizon_months)


def ecl_backtest_results(spark: SparkSession, root: str, dates=vocab.BACKTEST_DATES) -> DataFrame:
    return risk_book(spark, root).ecl_backtest_results(dates)


def backtest_summary(spark: SparkSession, root: str, dates=vocab.BACKTEST_DATES) -> DataFrame:
    return risk_book(spark, root).backtest_summary(dates)


def backtest_summary_by_product(spark: SparkSession, root: str, dates=vocab.BACKTEST_DATES) -> DataFrame:
    return bt.backtest_summary(risk_book(spark, root).ecl_backtest_results(dates), by=["product_type"])


def ecl_stage_movement(spark: SparkSession, root: str, dates=vocab.QUARTER_END_MONTHS) -> DataFrame:
    book = risk_book(spark, root)
    return bt.stage_movement(book.modeled_ecl_backtest(dates), book.payments, dates)


def backtest_acceptance(spark: SparkSession, root: str, dates=vocab.BACKTEST_DATES) -> DataFrame:
    return risk_book(spark, root).backtest_acceptance(dates)


class ParameterError(ValueError):
    """The ECL parameter tables violate their rules."""


def require_valid(violations: DataFrame) -> None:
    """Raise :class:`ParameterError` with the number of violations of each rule, if there are any."""
    broken = {r["check_name"]: r["count"] for r in violations.groupBy("check_name").count().collect()}
    if broken:
        raise ParameterError(f"invalid ECL parameters, violations by rule: {broken}")


def ecl_backtest_report(
    spark: SparkSession, root: str, out: str | None = None, dates=vocab.BACKTEST_DATES
) -> DataFrame:
    """Validate parameters, backtest every date in one pass, write the summary CSV, state acceptance.

    Raises :class:`ParameterError` before any backtest work when the
    parameters are invalid.  The summary and acceptance CSVs go under
    ``out`` (a new folder under the checkpoint folder by default).  Returns
    the summary as written.
    """
    book = risk_book(spark, root)
    violations = quality.validate_parameters(book.scenarios, book.lgd_parameters, book.ead_parameters)
    require_valid(violations)
    out = out or new_run_folder(spark, "backtest")
    summary_path = f"{out}/backtest_summary"
    landing.write_table(book.backtest_summary(dates), f"{out}/backtest_summary_table")
    summary = spark.read.parquet(f"{out}/backtest_summary_table")
    landing.export_report(summary, summary_path)
    acceptance = bt.backtest_acceptance(summary)
    landing.export_report(acceptance, f"{out}/backtest_acceptance")
    failed = acceptance.filter("NOT passed").count()
    log.info("backtest acceptance: %s check(s) failed; summary at %s", failed, summary_path)
    return summary


def loss_parameter_backtest(spark: SparkSession, root: str) -> DataFrame:
    book = LoanBook(spark, root, payment_columns=[*RISK_COLUMNS, "interest_rate"])
    return bt.loss_parameter_backtest(book.payments, book.lgd_parameters, book.ead_parameters)


def pd_backtest(spark: SparkSession, root: str, dates=vocab.BACKTEST_DATES) -> DataFrame:
    return bt.pd_backtest(risk_book(spark, root).payments, dates)
