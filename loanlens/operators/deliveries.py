"""Monthly deliveries of the panel: what each adds to the payment fact, and a ledger of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import columns as C
from loanlens.operators import staging, warehouse
from loanlens.sources.schemas import PANEL_PARTITION

KEY = ["loan_id", "months_on_book"]


def first_deliveries(panel: DataFrame) -> DataFrame:
    """Each loan-month of the panel once, in the month of the oldest delivery that brought it.

    Repeated rows are whole copies apart from their delivery.
    """
    key = ["loan_id", "period", "product_type", "delinquency_bucket", "loan_status"]
    return staging.first_of_copies(panel, key, PANEL_PARTITION)


def new_payments(panel: DataFrame, loans: DataFrame, held: DataFrame | None) -> DataFrame:
    """Payment-fact rows of known accounts that are not ``held`` yet, each with its first delivery."""
    staged = staging.stage_performance(first_deliveries(panel), PANEL_PARTITION)
    rows = warehouse.payment_rows(staged, loans).select(*warehouse.PAYMENT_COLUMNS, PANEL_PARTITION)
    return rows if held is None else C.join_accounts(rows, held.select(*KEY), KEY, "left_anti")


def delivery_ledger(panel: DataFrame, loans: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per delivery: rows received, unknown, added, repeated and late, and accounts new or changed.

    ``fact`` is the payment fact with the delivery that brought each row in
    ``report_year_month``.  An account has changed if the bucket or status of its
    highest month held is another one after the delivery.
    """
    known = loans.select("loan_id", F.lit(True).alias("_known"))
    received = (
        panel.groupBy(PANEL_PARTITION, "loan_id").agg(F.count("*").alias("_rows"))
        .join(known, "loan_id", "left")
        .groupBy(PANEL_PARTITION)
        .agg(F.sum("_rows").alias("rows_received"), F.sum(F.when(F.col("_known").isNull(), F.col("_rows")).otherwise(0)).alias("rows_unknown"))
    )
    delivered = F.to_date(F.concat(F.col(PANEL_PARTITION), F.lit("-01")))
    state = F.struct("months_on_book", "delinquency_bucket", "loan_status")
    accounts = fact.groupBy("loan_id", PANEL_PARTITION).agg(
        F.count("*").alias("_added"),
        F.count_if(F.col("report_month") < delivered).alias("_late"),
        F.max(state).alias("_newest"),
    )
    earlier = Window.partitionBy("loan_id").orderBy(PANEL_PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    accounts = accounts.withColumn("_before", F.max("_newest").over(earlier))
    newer = F.col("_newest.months_on_book") > F.col("_before.months_on_book")
    differs = (F.col("_newest.delinquency_bucket") != F.col("_before.delinquency_bucket")) | (
        F.col("_newest.loan_status") != F.col("_before.loan_status")
    )
    added = accounts.groupBy(PANEL_PARTITION).agg(
        F.sum("_added").alias("rows_added"),
        F.sum("_late").alias("rows_late"),
        F.count_if(F.col("_before").isNull()).alias("accounts_new"),
        F.count_if(newer & differs).alias("accounts_changed"),
    )
    so_far = Window.orderBy(PANEL_PARTITION).rowsBetween(Window.unboundedPreceding, 0)  # one row per delivery
    ledger = received.join(added, PANEL_PARTITION, "left").fillna(0)
    return ledger.select(
        PANEL_PARTITION,
        "rows_received",
        "rows_unknown",
        "rows_added",
        (F.col("rows_received") - F.col("rows_unknown") - F.col("rows_added")).alias("rows_repeated"),
        "rows_late",
        F.sum("rows_added").over(so_far).alias("rows_held"),
        "accounts_new",
        "accounts_changed",
    )
