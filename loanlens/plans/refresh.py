"""Refresh after a delivery: warehouse tables and risk marts that grow with each month of the panel.

Every refresh writes to a build folder of its own and ends by naming that build in
``_published``.  Until then readers see the tables as they stood, and what a stopped
refresh left behind is never read, so it can simply be run again.

The payment fact is made of the parts that all builds added.  The other tables are
written whole, and the newest build holds them.  Files of the payment fact also hold the
loan's origination month, by which prepayment speeds are grouped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import refreshing, staging, warehouse
from loanlens.plans.book import LoanBook
from loanlens.plans.build import new_build_id
from loanlens.session import new_run_folder, stored
from loanlens.sources import landing, schemas

FACT_FILE_COLUMNS = [*warehouse.PAYMENT_COLUMNS, "origination_month"]


def _published(spark: SparkSession, root: str) -> list[str]:
    try:
        return sorted(r["value"] for r in spark.read.text(f"{root}/_published/*").collect())
    except AnalysisException:
        return []


def _publish(spark: SparkSession, root: str, build: str) -> None:
    spark.createDataFrame([(build,)], "value string").coalesce(1).write.text(f"{root}/_published/{build}")


def standing_tables(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """The tables as the last finished refresh left them, by name."""
    builds = _published(spark, warehouse_root)
    if not builds:
        raise LookupError(f"no tables under {warehouse_root}")
    parts = {name: builds if name == "fct_payment" else builds[-1:] for name in refreshing.KEYS}
    tables = {name: spark.read.parquet(*[f"{warehouse_root}/{b}/{name}" for b in of]) for name, of in parts.items()}
    return tables | {"fct_payment": warehouse.fct_payment(tables["fct_payment"])}


def _book(spark: SparkSession, landing_root: str) -> LoanBook:
    book = LoanBook(spark, landing_root)
    book.adopt("loans", stored(staging.distinct_loans(book.staged_loans), "loans"))
    return book


def build_tables(spark: SparkSession, landing_root: str, warehouse_root: str, before: str) -> None:
    """Build the tables from all deliveries earlier than the month ``before`` (``yyyy-MM``)."""
    book = _book(spark, landing_root)
    book.adopt("raw_panel", book.raw_panel.where(F.col(schemas.PANEL_PARTITION) < before))
    build = new_build_id()
    facts = f"{warehouse_root}/{build}/fct_payment"
    landing.write_table(warehouse.payment_rows(book.panel, book.loans).select(*FACT_FILE_COLUMNS), facts)
    book.adopt("payments", spark.read.parquet(facts))
    for name in refreshing.KEYS:
        if name == "fct_payment":
            continue
        path = f"{warehouse_root}/{build}/{name}"
        landing.write_table(book.table(name), path)
        if name.startswith(("fct_loan", "dim_")):
            book.adopt(name, spark.read.parquet(path))
    _publish(spark, warehouse_root, build)


def take_in(spark: SparkSession, landing_root: str, warehouse_root: str, delivery: str) -> DataFrame:
    """Bring the tables under ``warehouse_root`` up to date with one delivery; return what changed per table.

    Rows of the delivery that the payment fact holds already add nothing.
    """
    old = standing_tables(spark, warehouse_root)
    book = _book(spark, landing_root)
    build = new_build_id()

    def write(name: str, rows: DataFrame) -> DataFrame:
        landing.write_table(rows, f"{warehouse_root}/{build}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{warehouse_root}/{build}/{name}")

    panel = staging.distinct_performance(staging.stage_performance(landing.read_performance(spark, landing_root, [delivery])))
    panel = stored(panel, "delivery")
    months = [r[0] for r in panel.select("report_month").distinct().collect()]
    facts = old["fct_payment"]
    held = facts.where(F.col("report_month").isin(months)).select(*refreshing.KEYS["fct_payment"])
    added = warehouse.payment_rows(panel, book.loans).join(held, held.columns, "left_anti").select(*FACT_FILE_COLUMNS)
    new = write("fct_payment", added)
    now = {"fct_payment": warehouse.fct_payment(new)}

    people = stored(new.select("borrower_id").distinct(), "borrowers")
    loans = book.loans.join(people, "borrower_id", "left_semi")
    accounts = stored(loans.select("loan_id"), "accounts")
    touched = {name: people if name == "dim_borrower_scd2" else accounts for name in refreshing.KEYS if name.startswith(("fct", "dim"))}
    lifecycle = old["fct_loan_lifecycle"].join(accounts, "loan_id", "left_semi")

    since = F.lit(min((m for m in months if m), default=None)).cast("date")
    reread = stored(refreshing.borrowers_to_reread(new, facts.where(F.col("report_month") >= since), lifecycle), "reread")
    history = stored(facts.select(*refreshing.HISTORY).join(reread, "borrower_id", "left_semi"), "history")
    reread_accounts = stored(loans.join(reread, "borrower_id", "left_semi").select("loan_id"), "reread_accounts")
    ends = lifecycle.join(new, "loan_id", "left_semi").join(reread_accounts, "loan_id", "left_anti")
    ends = stored(ends.select("loan_id", F.col("total_months_on_book").alias("months_on_book"), "last_report_month"), "ends")
    end_months = [r[0] for r in ends.select("last_report_month").distinct().collect()]
    last = facts.where(F.col("report_month").isin(end_months)).select(*refreshing.HISTORY)
    last = stored(last.join(ends, refreshing.KEYS["fct_payment"], "left_semi"), "last_rows")
    before = history.unionByName(last)
    after = before.unionByName(new.select(*refreshing.HISTORY))

    events = warehouse.fct_loan_state_event(after).join(last, refreshing.KEYS["fct_loan_state_event"], "left_anti")
    now["fct_loan_state_event"] = write("fct_loan_state_event", refreshing.replaced(old["fct_loan_state_event"], reread_accounts, events))
    states = warehouse.dim_loan_current_state(now["fct_loan_state_event"].join(accounts, "loan_id", "left_semi"))
    now["dim_loan_current_state"] = write("dim_loan_current_state", refreshing.replaced(old["dim_loan_current_state"], accounts, states))
    lives = warehouse.lifecycle_of_milestones(loans, warehouse.later_milestones(lifecycle, new))
    now["fct_loan_lifecycle"] = write("fct_loan_lifecycle", refreshing.replaced(old["fct_loan_lifecycle"], accounts, lives))
    borrowers = book.borrowers.join(people, "borrower_id", "left_semi")
    known = old["dim_borrower_scd2"].join(people, "borrower_id", "left_semi").join(reread, "borrower_id", "left_anti")
    payments = history.unionByName(new.select(*refreshing.HISTORY))
    versions = refreshing.refreshed_versions(borrowers, known, payments)
    now["dim_borrower_scd2"] = write("dim_borrower_scd2", refreshing.replaced(old["dim_borrower_scd2"], people, versions))
    now["roll_rate_matrix"] = write("roll_rate_matrix", refreshing.refreshed_roll_rates(old["roll_rate_matrix"], before, after))
    book.adopt("fct_loan_lifecycle", now["fct_loan_lifecycle"])
    now["vintage_curve"] = write("vintage_curve", book.vintage_curve())
    now["prepayment_speed"] = write("prepayment_speed", refreshing.refreshed_prepayment_speed(old["prepayment_speed"], new))
    _publish(spark, warehouse_root, build)

    reports = []
    for name, table in now.items():
        sides = [old[name], table]
        if name == "fct_payment":  # it only ever grows, by the rows just written
            sides[0] = table.limit(0)
            table = table.unionByName(old[name])
        elif name in touched:
            sides = [side.join(touched[name], touched[name].columns, "left_semi") for side in sides]
        rows = table.agg(F.count("*").alias("_rows"))
        reports.append(refreshing.changes(name, *sides).crossJoin(rows))
    report = reduce(DataFrame.unionByName, reports)
    unchanged = F.col("_rows") - F.col("rows_added") - F.col("rows_changed")
    return report.withColumn("rows_unchanged", unchanged).drop("_rows")


def refresh_after_delivery(
    spark: SparkSession, landing_root: str, delivery: str = "2024-12", warehouse_root: str | None = None
) -> DataFrame:
    """Take in one panel delivery (``yyyy-MM``) and return rows added, removed, changed and unchanged per table.

    Where ``warehouse_root`` (a new folder by default) holds no tables yet, they are first
    built from all earlier deliveries.
    """
    warehouse_root = (warehouse_root or new_run_folder(spark, "refresh")).rstrip("/")
    if not _published(spark, warehouse_root):
        build_tables(spark, landing_root, warehouse_root, before=delivery)
    return take_in(spark, landing_root, warehouse_root, delivery)
