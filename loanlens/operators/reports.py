"""Dashboard reports and cost proxies built on the warehouse and marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import columns as C
from loanlens.operators import metrics


def portfolio_kpis(originations: DataFrame, lifecycle: DataFrame, payments: DataFrame) -> DataFrame:
    """One headline row: loans, volume, default rate, average balance, yield, delinquency.

    Three global aggregates (one row each) are combined with cross joins of
    single rows.
    """
    o = metrics.origination_volume(originations, by=())
    d = metrics.default_rate(lifecycle, by=()).select("default_rate")
    p = payments.agg(
        F.sum("ending_balance_amount").alias("_eb"),
        F.count("*").alias("_lm"),
        F.sum("interest_charged_amount").alias("_ic"),
        F.sum("beginning_balance_amount").alias("_bb"),
        F.count_if(C.is_delinquent("delinquency_bucket")).alias("_dl"),
    ).select(
        C.safe_ratio("_eb", "_lm").alias("avg_balance"),
        C.safe_ratio("_ic", "_bb").alias("portfolio_yield"),
        C.safe_ratio("_dl", "_lm").alias("delinquency_rate"),
    )
    return o.crossJoin(d).crossJoin(p).select(
        "loan_count", "origination_volume", "default_rate", "avg_balance", "portfolio_yield", "delinquency_rate"
    )


def origination_by_product(originations: DataFrame) -> DataFrame:
    """Loan count and volume by product and tier, ordered by product then tier."""
    return metrics.origination_volume(originations).orderBy("product_type", "score_band")


def cohort_risk(lifecycle: DataFrame, originations: DataFrame) -> DataFrame:
    """Lifetime default and prepayment shares by origination tier and product."""
    tiers = originations.select("loan_id", F.col("score_band").alias("_tier"))
    j = C.join_accounts(lifecycle.select("loan_id", "product_type", "is_defaulted", "is_prepaid"), tiers, how="left")
    return j.groupBy(F.col("_tier").alias("score_band"), "product_type").agg(
        F.count("*").cast("long").alias("loan_count"),
        F.avg(F.col("is_defaulted").cast("double")).alias("default_share"),
        F.avg(F.col("is_prepaid").cast("double")).alias("prepayment_share"),
    )


def vintage_report(curve: DataFrame, product: str | None = None) -> DataFrame:
    """Loss curve per cohort and MOB summed across tiers (and products unless one is given)."""
    df = curve if product is None else curve.filter(F.col("product_type") == product)
    return (
        df.groupBy("origination_cohort_quarter", "months_on_book")
        .agg(
            F.sum("cumulative_default_count").cast("long").alias("defaults"),
            F.sum("cohort_loan_count").cast("long").alias("loans"),
        )
        .withColumn("loss_rate", C.safe_ratio("defaults", "loans"))
        .orderBy("origination_cohort_quarter", "months_on_book")
    )


def prepayment_report(speed: DataFrame, product: str | None = None) -> DataFrame:
    """SMM and CPR curves where CPR is defined, optionally for one product."""
    df = speed if product is None else speed.filter(F.col("product_type") == product)
    return (
        df.filter(F.col("cpr_rate").isNotNull())
        .select("origination_cohort_quarter", "product_type", "months_on_book", "smm_rate", "cpr_rate")
        .orderBy("origination_cohort_quarter", "product_type", "months_on_book")
    )


def table_footprint(tables: Mapping[str, tuple[str, DataFrame]]) -> DataFrame:
    """Rows, columns and cells per table as a cost proxy; ``tables`` maps name to (layer, df)."""
    parts = []
    for name, (layer, df) in tables.items():
        ncols = len(df.columns)
        parts.append(
            df.agg(F.count("*").cast("long").alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(layer).alias("layer"),
                "row_count",
                F.lit(ncols).cast("int").alias("column_count"),
                (F.col("row_count") * F.lit(ncols)).cast("long").alias("cell_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_footprint(footprint: DataFrame) -> DataFrame:
    """Tables, rows and cells per layer, largest first."""
    return (
        footprint.groupBy("layer")
        .agg(
            F.count("*").cast("long").alias("table_count"),
            F.sum("row_count").cast("long").alias("row_count"),
            F.sum("cell_count").cast("long").alias("cell_count"),
        )
        .orderBy(F.desc("cell_count"))
    )
