"""Risk and ECL jobs: roll rates, vintages, prepayment, PD, staging, allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions import vocab
from loanlens.operators import calibration, ecl, quality, risk
from loanlens.plans.backtest import require_valid
from loanlens.plans.book import LoanBook, risk_book
from loanlens.session import new_run_folder
from loanlens.sources import landing


def roll_rate_at_risk(spark: SparkSession, root: str, period_months: int = 1) -> DataFrame:
    return risk.roll_rate_at_risk(LoanBook(spark, root, materialize=False).payments, period_months)


def roll_rate_observations(spark: SparkSession, root: str, period_months: int = 1) -> DataFrame:
    return LoanBook(spark, root, materialize=False).roll_rate_observations(period_months)


def roll_rate_matrix(spark: SparkSession, root: str, period_months: int = 1) -> DataFrame:
    return LoanBook(spark, root, materialize=False).roll_rate_matrix(period_months)


def roll_rate_matrix_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Roll-rate mart over three-month observation periods: where accounts stand a quarter later."""
    return roll_rate_matrix(spark, root, period_months=3)


def vintage_cohorts(spark: SparkSession, root: str, granularity: str = "quarter") -> DataFrame:
    return LoanBook(spark, root, materialize=False).vintage_cohorts(granularity)


def vintage_curve(
    spark: SparkSession, root: str, granularity: str = "quarter", max_mob: int = vocab.VINTAGE_MAX_MOB
) -> DataFrame:
    return LoanBook(spark, root, materialize=False).vintage_curve(granularity, max_mob)


def cohort_payment_spine(spark: SparkSession, root: str, granularity: str = "quarter") -> DataFrame:
    return LoanBook(spark, root, materialize=False).cohort_payment_spine(granularity)


def prepayment_speed(spark: SparkSession, root: str, granularity: str = "quarter") -> DataFrame:
    return LoanBook(spark, root, materialize=False).prepayment_speed(granularity)


def transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).transition_matrix


def markov_pd(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).markov_pd


def vintage_lifetime_pd(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).vintage_lifetime_pd


def pd_term_structure(spark: SparkSession, root: str) -> DataFrame:
    return risk_book(spark, root).pd_term_structure


def ifrs9_staging(
    spark: SparkSession, root: str, multiple: float = vocab.SICR_PD_MULTIPLE, delta: float = vocab.SICR_PD_DELTA
) -> DataFrame:
    return risk_book(spark, root).ifrs9_staging(multiple, delta)


def ead_by_loan(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).ead_by_loan


def lgd_by_loan(spark: SparkSession, root: str) -> DataFrame:
    return LoanBook(spark, root, materialize=False).lgd_by_loan


def ecl_components(spark: SparkSession, root: str, discounting: bool = False) -> DataFrame:
    return risk_book(spark, root).ecl_components(discounting)


def ecl_allowance(spark: SparkSession, root: str, discounting: bool = False) -> DataFrame:
    return risk_book(spark, root).ecl_allowance(discounting)


def ecl_summary(spark: SparkSession, root: str, discounting: bool = False) -> DataFrame:
    return risk_book(spark, root).ecl_summary(discounting)


def ecl_allowance_discounted(spark: SparkSession, root: str) -> DataFrame:
    """The allowance in present value."""
    return risk_book(spark, root).ecl_allowance(discounting=True)


def delinquency_forecast(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    book = risk_book(spark, root)
    return ecl.delinquency_forecast(book.payments, book.transition_matrix, months)


def calibrate_originations(spark: SparkSession, root: str) -> DataFrame:
    book = LoanBook(spark, root, materialize=False)
    return calibration.calibrate_originations(book.borrowers, book.loans)


def calibrate_payment_behaviour(spark: SparkSession, root: str) -> DataFrame:
    return calibration.calibrate_payment_behaviour(LoanBook(spark, root, materialize=False).fct_payment)


def ecl_report_from_parameter_files(spark: SparkSession, root: str, parameter_root: str | None = None) -> DataFrame:
    """Reserves per product from parameters kept as CSV files, one folder or file per table in ``parameter_root``.

    Without ``parameter_root`` the book's own parameter tables are first written as such files.
    Stops on a malformed line and on parameters that break their rules.
    """
    if parameter_root is None:
        parameter_root = new_run_folder(spark, "parameters")
        for name, table in landing.read_parameters(spark, root).items():
            landing.write_parameter_csv(table, f"{parameter_root}/{name}.csv")
    book = risk_book(spark, root)
    for key, name in {
        "lgd": "ecl_lgd_parameters",
        "ead": "ecl_ead_parameters",
        "scenarios": "ecl_scenario_weights",
        "watchlist": "ecl_watchlist",
    }.items():
        book.adopt(key, landing.read_parameter_csv(spark, f"{parameter_root}/{name}.csv", name))
    require_valid(quality.validate_parameters(book.scenarios, book.lgd_parameters, book.ead_parameters))
    return ecl.reserves_by_product(book.allowance_rows(), book.lgd_parameters, book.ead_parameters)
