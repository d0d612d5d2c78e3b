"""Landing jobs: write the book as partitioned Parquet and read chosen months back."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import completeness, deliveries, warehouse
from loanlens.plans.book import LoanBook
from loanlens.session import new_run_folder
from loanlens.sources import landing, schemas


def write_landing_book(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write borrowers, loans and the panel under ``out``; return the panel as read back.

    The panel is partitioned by its stored ``report_year_month`` (late rows
    stay in the delivery month they arrived in).
    """
    book = LoanBook(spark, root, materialize=False)
    out = out or new_run_folder(spark, "landing")
    landing.write_landing(book.raw_borrowers, book.raw_loans, book.raw_panel, out)
    return landing.read_performance(spark, out).select("loan_id", "period", "report_month", "report_year_month")


def read_performance_months(
    spark: SparkSession, root: str, months: Iterable[str] | None = ("2024-06", "2025-01")
) -> DataFrame:
    """Stored panel rows of the given ``yyyy-MM`` delivery months (None: all), repeats kept.

    Reads the landing folder in place.  Where the panel is partitioned by
    delivery month, only the wanted partitions are opened.
    """
    return landing.read_performance(spark, root, months).select(
        "loan_id", "period", "report_month", "report_year_month", "delinquency_bucket", "ending_balance"
    )


def delivery_completeness(spark: SparkSession, root: str, missing_path: str | None = None) -> DataFrame:
    """Report per month and product how complete the panel is; list the missing accounts with their months.

    The list is written as Parquet to ``missing_path``, by default in a new folder.
    """
    book = LoanBook(spark, root, materialize=False)
    months = completeness.account_months(book.loans, book.raw_panel)
    missing = months.where("delay is null").select("loan_id", "product_type", "report_month")
    landing.write_table(missing, missing_path or new_run_folder(spark, "missing"))
    return completeness.delivery_completeness(months)


def take_in_deliveries(spark: SparkSession, root: str, fact_root: str | None = None) -> DataFrame:
    """Add each panel delivery to the payment fact, oldest first, and return the ledger of deliveries.

    The fact lies under ``fact_root`` (a new folder by default), one partition per
    delivery.  A loan-month belongs to the oldest delivery that brought it, so one pass
    over the panel fills all partitions.  Rows that are there already add nothing: a run
    that stopped can be repeated over the same folder.
    """
    book = LoanBook(spark, root)
    fact_root = fact_root or new_run_folder(spark, "payments")
    schema = deliveries.new_payments(book.raw_panel, book.loans, None).schema

    def held() -> DataFrame:
        return spark.read.schema(schema).parquet(fact_root)

    try:
        before = held()
    except AnalysisException:  # the first run: no folder yet
        before = None
    rows = deliveries.new_payments(book.raw_panel, book.loans, before)
    landing.write_partitions(rows, fact_root, mode="append")
    return deliveries.delivery_ledger(book.raw_panel, book.loans, held())
