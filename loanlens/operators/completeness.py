"""Which account months the panel should hold, and which of them arrived on time, late or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import columns as C
from loanlens.sources.schemas import PANEL_PARTITION


def account_months(loans: DataFrame, panel: DataFrame) -> DataFrame:
    """Every month in which a loan is due in the panel, with ``delay`` in months; null if no row came.

    ``loans`` has one row per loan, ``panel`` the stored rows with their delivery month.  A loan is due
    from the month after its origination until it is paid off or recovered, else until the latest
    month that any loan reports.
    """
    closed = F.col("loan_status").isin("paid_off", "recovery_complete")
    closings = panel.where(closed).groupBy("loan_id").agg(F.min("report_month").alias("_closed"))
    latest = panel.agg(F.max("report_month").alias("_latest"))  # one row
    start, end = F.add_months("origination_month", 1), F.coalesce("_closed", "_latest")
    due = (
        loans.select("loan_id", "product_type", "origination_month")
        .join(closings, "loan_id", "left")
        .crossJoin(latest)
        .where(start <= end)
        .select("loan_id", "product_type", F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("report_month"))
    )
    delivered = F.to_date(F.concat(F.min(PANEL_PARTITION), F.lit("-01")))
    arrivals = panel.groupBy("loan_id", "report_month").agg(delivered.alias("_delivered"))
    delay = F.greatest(C.months_between_whole("_delivered", "report_month"), F.lit(0))
    return due.join(arrivals, ["loan_id", "report_month"], "left").select(
        "loan_id", "product_type", "report_month", F.when(F.col("_delivered").isNotNull(), delay).alias("delay")
    )


def delivery_completeness(months: DataFrame) -> DataFrame:
    """Accounts due, on time, late and missing per month and product, from :func:`account_months`."""
    counted = months.groupBy("report_month", "product_type").agg(
        F.count("*").alias("accounts_due"),
        F.count_if(F.col("delay") == 0).alias("on_time"),
        F.count_if(F.col("delay") > 0).alias("late"),
        F.count_if(F.col("delay").isNull()).alias("missing"),
        F.coalesce(F.max("delay"), F.lit(0)).alias("longest_delay"),
    )
    return counted.withColumn("on_time_rate", F.col("on_time") / F.col("accounts_due"))
