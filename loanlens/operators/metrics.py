"""Governed portfolio metrics.

A metric is a named set of measures over one fact table.  Ratios are always
ratios of sums at the requested grain, never averages of finer ratios, so a
metric sliced by any dimension aggregates consistently.  Every function takes
the fact and optional ``by`` dimensions, a time grain and a filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanlens.functions import columns as C

TOTAL = DecimalType(22, 2)


def _prepare(
    facts: DataFrame,
    by: Sequence[str] = (),
    time_col: str | None = None,
    time_grain: str | None = None,
    time_alias: str | None = None,
    where: Column | str | None = None,
) -> tuple[DataFrame, list[str]]:
    df = facts if where is None else facts.filter(where)
    keys = list(by)
    if time_grain is not None:
        if time_col is None:
            raise ValueError("this fact has no time column")
        alias = time_alias or f"{time_col}_{time_grain}"
        df = df.withColumn(alias, F.trunc(F.col(time_col), time_grain))
        keys = [alias] + keys
    return df, keys


def _grouped(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def origination_volume(
    originations: DataFrame,
    by: Sequence[str] = ("product_type", "score_band"),
    time_grain: str | None = None,
    where: Column | str | None = None,
    time_alias: str | None = None,
) -> DataFrame:
    """``loan_count`` and ``origination_volume`` (principal sum; cards add nothing)."""
    df, keys = _prepare(originations, by, "origination_month", time_grain, time_alias, where)
    return _grouped(
        df,
        keys,
        F.count("*").cast("long").alias("loan_count"),
        F.sum("principal_amount").cast(TOTAL).alias("origination_volume"),
    )


def default_rate(
    lifecycle: DataFrame,
    by: Sequence[str] = ("product_type",),
    where: Column | str | None = None,
    time_grain: str | None = None,
    time_alias: str | None = None,
) -> DataFrame:
    """``defaulted_loans`` / ``lifecycle_loans`` over the lifecycle fact.

    A ``time_grain`` slices by origination month, quarter or year (the
    vintage), keeping each account in the cohort it was booked in.
    """
    df, keys = _prepare(lifecycle, by, "origination_month", time_grain, time_alias, where)
    return _grouped(
        df,
        keys,
        F.count_if(F.col("is_defaulted")).cast("long").alias("defaulted_loans"),
        F.count("*").cast("long").alias("lifecycle_loans"),
    ).withColumn("default_rate", C.safe_ratio("defaulted_loans", "lifecycle_loans"))


def avg_balance(
    payments: DataFrame,
    by: Sequence[str] = (),
    time_grain: str | None = "month",
    where: Column | str | None = None,
) -> DataFrame:
    """Mean ending balance per loan-month: exact decimal sum, then one division."""
    df, keys = _prepare(payments, by, "report_month", time_grain, "report_month", where)
    return _grouped(
        df,
        keys,
        F.count("*").cast("long").alias("loan_months"),
        F.sum("ending_balance_amount").alias("_bal"),
    ).select(*keys, "loan_months", C.safe_ratio("_bal", "loan_months").alias("avg_balance"))


def portfolio_yield(
    payments: DataFrame,
    by: Sequence[str] = (),
    time_grain: str | None = "month",
    where: Column | str | None = None,
) -> DataFrame:
    """Interest charged over opening balance; monthly, not annualised."""
    df, keys = _prepare(payments, by, "report_month", time_grain, "report_month", where)
    return _grouped(
        df,
        keys,
        F.sum("interest_charged_amount").cast(TOTAL).alias("interest_charged_total"),
        F.sum("beginning_balance_amount").cast(TOTAL).alias("beginning_balance_total"),
    ).withColumn("portfolio_yield", C.safe_ratio("interest_charged_total", "beginning_balance_total"))


def delinquency_rate(
    payments: DataFrame,
    by: Sequence[str] = ("product_type",),
    time_grain: str | None = "month",
    where: Column | str | None = None,
) -> DataFrame:
    """Delinquent loan-months (dpd_30 to default, post-default months included) over loan-months."""
    df, keys = _prepare(payments, by, "report_month", time_grain, "report_month", where)
    return _grouped(
        df,
        keys,
        F.count_if(C.is_delinquent("delinquency_bucket")).cast("long").alias("delinquent_loan_months"),
        F.count("*").cast("long").alias("loan_months"),
    ).withColumn("delinquency_rate", C.safe_ratio("delinquent_loan_months", "loan_months"))


def prepayment_metrics(
    speed: DataFrame,
    by: Sequence[str] = ("origination_cohort_quarter", "product_type"),
    where: Column | str | None = None,
) -> DataFrame:
    """SMM = prepaid / performing pool over summed balances; CPR applied after aggregation."""
    df, keys = _prepare(speed, by, where=where)
    agg = _grouped(
        df,
        keys,
        F.sum("prepaid_balance").cast(TOTAL).alias("prepaid_balance"),
        F.sum("performing_pool_balance").cast(TOTAL).alias("performing_pool_balance"),
    )
    smm = C.safe_ratio("prepaid_balance", "performing_pool_balance")
    return agg.withColumn("smm", smm).withColumn(
        "cpr", F.lit(1.0) - F.pow(F.lit(1.0) - F.col("smm"), F.lit(12.0))
    )


def vintage_loss_curve(
    curve: DataFrame,
    by: Sequence[str] = ("product_type", "months_on_book"),
    where: Column | str | None = None,
) -> DataFrame:
    """Cumulative defaults over cohort exposure (loan counts) across the cohorts present."""
    df, keys = _prepare(curve, by, where=where)
    return _grouped(
        df,
        keys,
        F.sum("cumulative_default_count").cast("long").alias("cumulative_defaults"),
        F.sum("cohort_loan_count").cast("long").alias("cohort_exposure"),
    ).withColumn("vintage_loss_curve", C.safe_ratio("cumulative_defaults", "cohort_exposure"))


def metric_by_loan_attribute(
    lifecycle: DataFrame, originations: DataFrame, attribute: str = "score_band", alias: str = "credit_tier"
) -> DataFrame:
    """Default rate sliced by an origination attribute via one many-to-one join on loan_id."""
    attrs = originations.select("loan_id", F.col(attribute).alias(alias))
    joined = C.join_accounts(lifecycle.select("loan_id", "is_defaulted"), attrs, how="left")
    return default_rate(joined, by=(alias,))


def payment_metrics_by_loan_attribute(
    payments: DataFrame, attribute: str = "score_band", alias: str = "credit_tier"
) -> DataFrame:
    """Delinquency rate, yield and average balance by an attribute that the loan had at origination."""
    sums = payments.groupBy(F.col(attribute).alias(alias)).agg(
        F.count("*").alias("loan_months"),
        F.count_if(C.is_delinquent("delinquency_bucket")).alias("delinquent_loan_months"),
        F.sum("interest_charged_amount").cast(TOTAL).alias("interest_charged_total"),
        F.sum("beginning_balance_amount").cast(TOTAL).alias("beginning_balance_total"),
        F.sum("ending_balance_amount").alias("_ending"),
    )
    return sums.select(
        alias,
        "loan_months",
        "delinquent_loan_months",
        C.safe_ratio("delinquent_loan_months", "loan_months").alias("delinquency_rate"),
        "interest_charged_total",
        "beginning_balance_total",
        C.safe_ratio("interest_charged_total", "beginning_balance_total").alias("portfolio_yield"),
        C.safe_ratio("_ending", "loan_months").alias("avg_balance"),
    )


def metrics_table(originations: DataFrame, lifecycle: DataFrame, payments: DataFrame) -> DataFrame:
    """Metrics of different facts side by side per product, each aggregated on its own fact first."""
    o = origination_volume(originations, by=("product_type",))
    d = default_rate(lifecycle, by=("product_type",)).select("product_type", "default_rate")
    p = _grouped(
        payments,
        ["product_type"],
        F.count_if(C.is_delinquent("delinquency_bucket")).alias("_dl"),
        F.count("*").alias("_lm"),
        F.sum("interest_charged_amount").alias("_ic"),
        F.sum("beginning_balance_amount").alias("_bb"),
    ).select(
        "product_type",
        C.safe_ratio("_dl", "_lm").alias("delinquency_rate"),
        C.safe_ratio("_ic", "_bb").alias("portfolio_yield"),
    )
    out = C.null_safe_join(o, d, ["product_type"], "full_outer")
    out = C.null_safe_join(out, p, ["product_type"], "full_outer")
    return out.select(
        "product_type", "loan_count", "origination_volume", "default_rate", "delinquency_rate", "portfolio_yield"
    )
