"""Metric and dashboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import metrics, reports
from loanlens.plans.book import LoanBook
from loanlens.session import new_run_folder
from loanlens.sources import landing


def origination_volume(spark: SparkSession, root: str) -> DataFrame:
    return metrics.origination_volume(LoanBook(spark, root, materialize=False).fct_loan_origination)


def default_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.default_rate(LoanBook(spark, root, materialize=False).fct_loan_lifecycle)


def avg_balance(spark: SparkSession, root: str) -> DataFrame:
    return metrics.avg_balance(LoanBook(spark, root, materialize=False).fct_payment)


def portfolio_yield(spark: SparkSession, root: str) -> DataFrame:
    return metrics.portfolio_yield(LoanBook(spark, root, materialize=False).fct_payment)


def delinquency_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.delinquency_rate(LoanBook(spark, root, materialize=False).fct_payment).select(
        "report_month", "product_type", "delinquent_loan_months", "loan_months", "delinquency_rate"
    )


def prepayment_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.prepayment_metrics(LoanBook(spark, root, materialize=False).prepayment_speed("quarter"))


def vintage_loss_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.vintage_loss_curve(LoanBook(spark, root, materialize=False).vintage_curve("quarter"))


def default_rate_by_credit_tier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Default rate by origination credit tier, also written as a CSV report."""
    book = LoanBook(spark, root, materialize=False)
    result = metrics.metric_by_loan_attribute(book.fct_loan_lifecycle, book.fct_loan_origination)
    out = out or new_run_folder(spark, "metrics")
    landing.write_table(result, f"{out}/default_rate_by_credit_tier_table")
    written = spark.read.parquet(f"{out}/default_rate_by_credit_tier_table")
    landing.export_report(written, f"{out}/default_rate_by_credit_tier")
    return written


def payment_metrics_by_credit_tier(spark: SparkSession, root: str) -> DataFrame:
    return metrics.payment_metrics_by_loan_attribute(LoanBook(spark, root, materialize=False).fct_payment)


def default_rate_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per origination quarter and product: how each vintage has performed so far."""
    return metrics.default_rate(
        LoanBook(spark, root, materialize=False).fct_loan_lifecycle,
        by=("product_type",),
        time_grain="quarter",
        time_alias="origination_quarter",
    )


def delinquency_rate_by_months_on_book(spark: SparkSession, root: str) -> DataFrame:
    """Delinquency rate per product and months on book, pooled over report months: the seasoning curve."""
    return metrics.delinquency_rate(
        LoanBook(spark, root, materialize=False).fct_payment,
        by=("product_type", "months_on_book"),
        time_grain=None,
    )


def origination_volume_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return metrics.origination_volume(
        LoanBook(spark, root, materialize=False).fct_loan_origination,
        by=("product_type",),
        time_grain="quarter",
        time_alias="origination_quarter",
    )


def metrics_table(spark: SparkSession, root: str) -> DataFrame:
    book = LoanBook(spark, root, materialize=False)
    return metrics.metrics_table(book.fct_loan_origination, book.fct_loan_lifecycle, book.fct_payment)


def portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    book = LoanBook(spark, root, materialize=False)
    return reports.portfolio_kpis(book.fct_loan_origination, book.fct_loan_lifecycle, book.fct_payment)


def origination_by_product(spark: SparkSession, root: str) -> DataFrame:
    return reports.origination_by_product(LoanBook(spark, root, materialize=False).fct_loan_origination)


def cohort_risk(spark: SparkSession, root: str) -> DataFrame:
    book = LoanBook(spark, root, materialize=False)
    return reports.cohort_risk(book.fct_loan_lifecycle, book.fct_loan_origination)


def vintage_report(spark: SparkSession, root: str, product: str | None = None) -> DataFrame:
    return reports.vintage_report(LoanBook(spark, root, materialize=False).vintage_curve("quarter"), product)


def prepayment_report(spark: SparkSession, root: str, product: str | None = None) -> DataFrame:
    return reports.prepayment_report(LoanBook(spark, root, materialize=False).prepayment_speed("quarter"), product)


SOURCE_LAYERS = {
    "borrowers": "landing",
    "loans": "landing",
    "monthly_performance": "landing",
    "ecl_lgd_parameters": "parameters",
    "ecl_ead_parameters": "parameters",
    "ecl_scenario_weights": "parameters",
    "ecl_watchlist": "parameters",
}


def table_footprint(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: (layer, landing.read_table(spark, root, name)) for name, layer in SOURCE_LAYERS.items()}
    return reports.table_footprint(tables)


def layer_footprint(spark: SparkSession, root: str) -> DataFrame:
    return reports.layer_footprint(table_footprint(spark, root))
