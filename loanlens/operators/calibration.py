"""Parameters of the book as it was observed: who borrows what, and how accounts behave.

Both tables are long: one row per product, parameter and level, with the value
and the number of rows behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import columns as C
from loanlens.functions import vocab

ENTRY = "struct<product_type:string,parameter:string,level:string,number:double>"
OUTPUT = ["product_type", "parameter", "level", "value", "observations"]


def _entry(parameter: str, level, product=None, number=None, where=None) -> F.Column:
    """One observation of a parameter; null, and so left out, without a level or where ``where`` fails."""
    none = F.lit(None)
    row = F.struct(
        none if product is None else product, F.lit(parameter), level.cast("string"), none if number is None else number
    ).cast(ENTRY)
    counts = level.isNotNull() if where is None else level.isNotNull() & where
    return F.when(counts, row)


def _observed(df: DataFrame, *entries: F.Column) -> DataFrame:
    """Count and mean of every product, parameter and level."""
    return (
        df.select(F.inline(F.array_compact(F.array(*entries))))
        .groupBy("product_type", "parameter", "level")
        .agg(F.count("*").alias("observations"), F.avg("number").alias("value"))
    )


def _shares(counts: DataFrame) -> DataFrame:
    total = F.sum("observations").over(Window.partitionBy("product_type", "parameter"))
    return counts.withColumn("value", F.col("observations") / total).withColumn("observations", total).select(*OUTPUT)


def calibrate_originations(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Product, term and borrower mixes, interest rates, card limits and loan amounts.

    Takes distinct borrowers and loans.  A mix holds shares that add up to 1,
    over the rows that have the attribute.  Regions are compared in lower case
    without outer white space.  Amounts are described by the median and sigma of
    a log-normal distribution, with the smallest and largest seen.
    """
    region = F.lower(F.regexp_replace("region", r"^\s+|\s+$", ""))
    people = _observed(
        borrowers,
        _entry("score_band_mix", F.col("score_band")),
        _entry("age_band_mix", F.col("age_band")),
        _entry("income_band_mix", F.col("income_band")),
        _entry("region_mix", region),
    )
    product, band = F.col("product_type"), F.col("score_band")
    instalment, card = C.is_amortizing(product), C.is_revolving(product)
    booked = _observed(
        loans,
        _entry("product_mix", product),
        _entry("term_mix", F.col("term_months"), product, where=instalment),
        _entry("interest_rate", band, product, F.col("interest_rate"), F.col("interest_rate").isNotNull()),
        _entry("credit_limit", band, product, F.col("credit_limit_amount"), card & F.col("credit_limit_amount").isNotNull()),
    )
    is_mix = F.col("parameter").endswith("_mix")

    amount = F.col("principal_amount").cast("double")
    amounts = loans.where(instalment & (amount > 0)).groupBy("product_type").agg(
        F.count("*").alias("observations"),
        F.exp(F.avg(F.ln(amount))).alias("amount_median"),
        F.stddev_pop(F.ln(amount)).alias("amount_sigma"),
        F.min(amount).alias("amount_min"),
        F.max(amount).alias("amount_max"),
    )
    names = ["amount_median", "amount_sigma", "amount_min", "amount_max"]
    amounts = amounts.unpivot(["product_type", "observations"], names, "parameter", "value").withColumn(
        "level", F.lit(None).cast("string")
    )
    return (
        _shares(people.unionByName(booked.where(is_mix)))
        .unionByName(booked.where(~is_mix).select(*OUTPUT))
        .unionByName(amounts.select(*OUTPUT))
    )


def calibrate_payment_behaviour(payments: DataFrame) -> DataFrame:
    """Monthly rates of prepayment, delinquency entry, cure and deepening, and recovery after default.

    A month counts if it is an account's first, which starts in ``current``, or if
    the account was active in the month before, whose bucket it starts in.
    Months are first counted per product, score band and start bucket, and only
    those few counts are turned into rates.
    """
    by_month = Window.partitionBy("loan_id").orderBy("months_on_book")
    before = F.lag(F.struct("months_on_book", "loan_status", "delinquency_bucket")).over(by_month)
    follows = (before["months_on_book"] == F.col("months_on_book") - 1) & (before["loan_status"] == "active")
    months = payments.select(
        "product_type",
        "score_band",
        F.when(F.col("months_on_book") == 1, "current").when(follows, before["delinquency_bucket"]).alias("start"),
        (F.col("delinquency_bucket") == "current").alias("ends_current"),
        "is_prepayment",
        (F.col("actual_payment_amount") == 0).alias("unpaid"),
        (F.col("beginning_balance_amount") + F.col("draw_amount")).alias("owed"),
        "actual_payment_amount",
    )
    paid_in_full = (F.col("owed") > 0) & (F.col("actual_payment_amount") >= F.col("owed"))
    cells = months.where(F.col("start").isNotNull()).groupBy("product_type", "score_band", "start").agg(
        F.count("*").alias("months"),
        F.count_if("is_prepayment").alias("prepaid"),
        F.count_if(~F.col("is_prepayment") & ~F.col("ends_current")).alias("entered"),
        F.count_if("ends_current").alias("ended_current"),
        F.count_if(F.col("ends_current") & paid_in_full).alias("full"),
        F.count_if(~F.col("ends_current") & F.col("unpaid")).alias("deeper"),
    )
    card, current = C.is_revolving("product_type"), F.col("start") == "current"
    late = F.col("start").isin(*vocab.LIVE_BUCKETS[1:])

    def rate(parameter: str, where, level: str, hits, of) -> F.Column:
        return F.when(where, F.struct(F.lit(parameter).alias("parameter"), F.col(level).alias("level"), hits.alias("hits"), of.alias("of")))

    n, cured, deeper = F.col("months"), F.col("ended_current"), F.col("deeper")
    rates = F.array(
        rate("prepayment", current & ~card, "score_band", F.col("prepaid"), n),
        rate("delinquency_entry", current, "score_band", F.col("entered"), n - F.col("prepaid")),
        rate("pay_in_full", current & card, "score_band", F.col("full"), cured),
        rate("cure", late, "start", cured, n),
        rate("roll_deeper", late, "start", deeper, n),
        rate("stay", late, "start", n - cured - deeper, n),
    )
    monthly = (
        cells.select("product_type", F.inline(F.array_compact(rates)))
        .groupBy("product_type", "parameter", "level")
        .agg(F.sum("hits").alias("hits"), F.sum("of").alias("observations"))
        .where("observations > 0")
        .withColumn("value", F.col("hits") / F.col("observations"))
    )

    def first_month(condition) -> F.Column:
        return F.min(F.when(condition, F.col("months_on_book")))

    recovered = payments.groupBy("product_type", "loan_id").agg(
        F.sum("recovery_amount").alias("recovered"),
        F.sum("principal_writeoff_amount").alias("written_off"),
        first_month(F.col("delinquency_bucket") == "default").alias("defaulted"),
        first_month(F.col("loan_status") == "recovery_complete").alias("complete"),
    ).where("complete IS NOT NULL")
    lag = F.col("complete") - F.col("defaulted")
    totals = recovered.groupBy("product_type").agg(
        C.safe_ratio(F.sum("recovered"), F.sum("written_off")).alias("rate"),
        F.count("*").alias("loans"),
        F.avg(lag).alias("lag"),
        F.count(lag).alias("lags"),
    )
    recovery = totals.select(
        "product_type",
        F.inline(
            F.array(
                F.struct(F.lit("recovery_rate").alias("parameter"), F.col("rate").alias("value"), F.col("loans").alias("observations")),
                F.struct(F.lit("recovery_lag").alias("parameter"), F.col("lag").alias("value"), F.col("lags").alias("observations")),
            )
        ),
    ).where("observations > 0").withColumn("level", F.lit(None).cast("string"))
    return monthly.select(*OUTPUT).unionByName(recovery.select(*OUTPUT))
