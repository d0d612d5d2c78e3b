"""Risk marts: roll rates, vintage curves and prepayment speeds.

Heavy work happens per loan (one window pass over the payment rows) and is
then reduced by aggregates with map-side combining.  Everything keyed by
segment (product_type, score_band) is small after that first reduction:
segments x months x buckets.  Segment joins are NULL-safe so a NULL score
band stays its own segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanlens.functions import columns as C
from loanlens.functions import vocab

SEGMENT = ["product_type", "score_band"]
ROLL_CELL = SEGMENT + ["observation_period", "from_bucket"]


# ---------------------------------------------------------------- roll rates


def roll_rate_at_risk_rows(payments: DataFrame, period_months: int = 1) -> DataFrame:
    """Per-row roll observations: active rows at month m with a row at m + k.

    One window over each loan's months gives the row k months later and the
    bucket preceding that later row.  Gaps in the panel are respected: for one
    month that is the next row if it is a month later, for more a range frame.  The ``active`` filter comes after the window,
    so closing rows still serve as the later row.  ``known_from`` is the month
    in which both rows had been reported.
    """
    k = int(period_months)
    if k < 1:
        raise ValueError("period_months must be at least 1")
    w = Window.partitionBy("loan_id").orderBy("months_on_book")

    def later_value(column: str) -> Column:
        return F.lead(column).over(w) if k == 1 else F.first(column).over(w.rangeBetween(k, k))

    rows = payments.select(
        "loan_id",
        "product_type",
        "score_band",
        "months_on_book",
        "report_month",
        "loan_status",
        "delinquency_bucket",
        "beginning_balance_amount",
        F.lag("delinquency_bucket").over(w).alias("_prev_bucket"),
    )
    later = rows.select(
        "*",
        later_value("months_on_book").alias("_later_mob"),
        later_value("delinquency_bucket").alias("_later_bucket"),
        later_value("_prev_bucket").alias("_later_prev"),
        later_value("report_month").alias("_later_month"),
    )
    moved = (~F.col("_later_bucket").eqNullSafe(F.col("_later_prev"))) & F.col("_later_prev").eqNullSafe(
        F.col("delinquency_bucket")
    )
    return later.filter((F.col("_later_mob") == F.col("months_on_book") + k) & (F.col("loan_status") == "active")).select(
        "loan_id",
        "product_type",
        "score_band",
        F.add_months("report_month", k).alias("observation_period"),
        F.col("delinquency_bucket").alias("from_bucket"),
        F.when(moved, F.col("_later_bucket")).otherwise(F.col("delinquency_bucket")).alias("to_bucket"),
        F.col("beginning_balance_amount").alias("balance"),
        F.greatest("report_month", "_later_month").alias("known_from"),
    )


def roll_rate_at_risk(payments: DataFrame, period_months: int = 1) -> DataFrame:
    """Accounts and opening balance at risk per segment, period and starting bucket."""
    rows = roll_rate_at_risk_rows(payments, period_months)
    return rows.groupBy(*ROLL_CELL).agg(
        F.count("*").cast("int").alias("at_risk_loan_count"),
        F.sum("balance").cast(DecimalType(18, 2)).alias("at_risk_balance"),
    ).select(
        *SEGMENT,
        "observation_period",
        "from_bucket",
        F.lit(int(period_months)).alias("period_length_months"),
        "at_risk_loan_count",
        "at_risk_balance",
    )


def roll_rate_moves(payments: DataFrame, period_months: int = 1) -> DataFrame:
    """Accounts ``n`` and balance ``bal`` per cell and bucket they moved to.  Moves of disjoint accounts add up."""
    rows = roll_rate_at_risk_rows(payments, period_months)
    return rows.groupBy(*ROLL_CELL, "to_bucket").agg(F.count("*").alias("n"), F.sum("balance").alias("bal"))


def roll_rate_observations(payments: DataFrame, period_months: int = 1) -> DataFrame:
    """Moves between buckets per cell, with a diagonal row for every at-risk cell."""
    return observations_of_moves(roll_rate_moves(payments, period_months), period_months)


def observations_of_moves(movers: DataFrame, period_months: int = 1) -> DataFrame:
    """Observations from the moves of all accounts.

    Each move also brings an empty one from its bucket to itself, and totals are summed over the cell's
    few rows, so the moves, which take a pass over all loan-months, are found only once.
    """
    money = DecimalType(18, 2)
    move = F.struct("to_bucket", F.col("n").cast("long").alias("n"), F.col("bal").cast(money).alias("bal"), F.col("bal").alias("at_risk"))
    stay = F.struct(
        F.col("from_bucket").alias("to_bucket"),
        F.lit(0).cast("long").alias("n"),
        F.lit(0).cast(money).alias("bal"),
        F.lit(None).cast(movers.schema["bal"].dataType).alias("at_risk"),
    )
    cells = (
        movers.select(*ROLL_CELL, F.inline(F.array(move, stay)))
        .groupBy(*ROLL_CELL, "to_bucket")
        .agg(F.sum("n").alias("n"), F.sum("bal").alias("bal"), F.sum("at_risk").alias("at_risk"))
    )
    cell = Window.partitionBy(*ROLL_CELL)
    totals = cells.withColumns({"at_risk_loan_count": F.sum("n").over(cell), "at_risk_balance": F.sum("at_risk").over(cell)})
    return totals.select(
        *SEGMENT,
        "observation_period",
        "from_bucket",
        "to_bucket",
        F.lit(int(period_months)).alias("period_length_months"),
        F.col("n").cast("int").alias("transition_loan_count"),
        F.col("bal").cast(money).alias("transition_balance"),
        F.col("at_risk_loan_count").cast("int").alias("at_risk_loan_count"),
        F.col("at_risk_balance").cast(money).alias("at_risk_balance"),
        (F.col("at_risk_loan_count") < vocab.LOW_COUNT_THRESHOLD).alias("is_low_count_cell"),
    )


def roll_rate_matrix(observations: DataFrame) -> DataFrame:
    """Count- and balance-based transition rates, half up to 6 places; NULL on a 0 denominator."""
    return observations.select(
        *SEGMENT,
        "observation_period",
        "from_bucket",
        "to_bucket",
        "period_length_months",
        "transition_loan_count",
        "at_risk_loan_count",
        "transition_balance",
        "at_risk_balance",
        C.round_half_up(C.safe_ratio("transition_loan_count", "at_risk_loan_count"), 6, 10).alias(
            "transition_rate"
        ),
        C.round_half_up(C.safe_ratio("transition_balance", "at_risk_balance"), 6, 10).alias(
            "transition_balance_rate"
        ),
        "is_low_count_cell",
    )


# ------------------------------------------------------------------- vintage


def vintage_loans(loans: DataFrame, lifecycle: DataFrame, granularity: str = "quarter") -> DataFrame:
    """Per loan: cohort, exposure, last months on book, default and prepayment MOB."""
    lc = lifecycle.select(
        "loan_id", "total_months_on_book", "default_month", "prepayment_month"
    )
    accounts = loans.select(
        "loan_id",
        "product_type",
        "score_band",
        "origination_month",
        C.cohort("origination_month", granularity).alias("origination_cohort_quarter"),
        (F.coalesce("principal_amount", F.lit(0)) + F.coalesce("credit_limit_amount", F.lit(0))).alias(
            "exposure"
        ),
    )
    return C.join_accounts(accounts, lc, how="left").select(
        "*",
        C.months_between_whole("default_month", "origination_month").alias("default_mob"),
        C.months_between_whole("prepayment_month", "origination_month").alias("prepayment_mob"),
    )


VINTAGE_CELL = ["origination_cohort_quarter", "product_type", "score_band"]


def vintage_cohorts(loans: DataFrame, lifecycle: DataFrame, granularity: str = "quarter") -> DataFrame:
    """Cohort size, principal (limit for cards) and highest MOB per cohort and segment."""
    per_loan = vintage_loans(loans, lifecycle, granularity)
    return per_loan.groupBy(*VINTAGE_CELL).agg(
        F.count("*").cast("int").alias("cohort_loan_count"),
        F.sum("exposure").cast(DecimalType(18, 2)).alias("cohort_principal"),
        F.max("total_months_on_book").cast("int").alias("max_mob"),
    )


def vintage_curve(
    loans: DataFrame,
    lifecycle: DataFrame,
    granularity: str = "quarter",
    max_mob: int = vocab.VINTAGE_MAX_MOB,
    censor_threshold: int = vocab.VINTAGE_CENSOR_THRESHOLD,
) -> DataFrame:
    """Cumulative default and prepayment rates by MOB per cohort cell.

    Instead of joining every loan to every MOB, defaults and prepayments are
    counted per (cell, MOB) in one aggregate, joined to a dense MOB spine of
    at most ``max_mob`` rows per cell, and accumulated with a running sum
    over the cell's spine (bounded by ``max_mob`` rows).
    """
    per_loan = vintage_loans(loans, lifecycle, granularity)
    cells = per_loan.groupBy(*VINTAGE_CELL).agg(
        F.count("*").alias("N"),
        F.sum("exposure").cast(DecimalType(18, 2)).alias("cohort_principal"),
        F.max("total_months_on_book").alias("max_mob"),
    )
    # MOB at which each event starts to count; events before MOB 1 count from MOB 1.
    events = per_loan.select(
        *VINTAGE_CELL,
        F.when(F.col("default_month").isNotNull(), F.greatest(F.col("default_mob"), F.lit(1))).alias("d_mob"),
        F.when(
            F.col("default_month").isNull() & F.col("prepayment_month").isNotNull(),
            F.greatest(F.col("prepayment_mob"), F.lit(1)),
        ).alias("p_mob"),
    )
    d_counts = (
        events.filter(F.col("d_mob").isNotNull())
        .groupBy(*VINTAGE_CELL, F.col("d_mob").alias("months_on_book"))
        .agg(F.count("*").alias("d_new"))
    )
    p_counts = (
        events.filter(F.col("p_mob").isNotNull())
        .groupBy(*VINTAGE_CELL, F.col("p_mob").alias("months_on_book"))
        .agg(F.count("*").alias("p_new"))
    )
    top = F.least(F.col("max_mob"), F.lit(int(max_mob)))
    spine = cells.filter(F.col("max_mob").isNotNull() & (top >= 1)).select(
        *VINTAGE_CELL,
        "N",
        "cohort_principal",
        F.explode(F.sequence(F.lit(1), top.cast("int"))).alias("months_on_book"),
    )
    keys = VINTAGE_CELL + ["months_on_book"]
    # Events past the last spine MOB never count; earlier ones accumulate.
    dense = C.null_safe_join(spine, d_counts, keys, "left")
    dense = C.null_safe_join(dense, p_counts, keys, "left")
    w = Window.partitionBy(*VINTAGE_CELL).orderBy("months_on_book").rowsBetween(
        Window.unboundedPreceding, 0
    )
    acc = dense.select(
        *keys,
        "N",
        "cohort_principal",
        F.sum(F.coalesce("d_new", F.lit(0))).over(w).alias("D"),
        F.sum(F.coalesce("p_new", F.lit(0))).over(w).alias("P"),
    )
    survivors = F.col("N") - F.col("D")
    at_risk = survivors - F.col("P")
    return acc.select(
        *VINTAGE_CELL,
        F.col("months_on_book").cast("int").alias("months_on_book"),
        F.col("N").cast("int").alias("cohort_loan_count"),
        "cohort_principal",
        F.col("D").cast("int").alias("cumulative_default_count"),
        F.col("P").cast("int").alias("cumulative_prepayment_count"),
        survivors.cast("int").alias("surviving_non_defaulted_count"),
        at_risk.cast("int").alias("loans_at_risk_count"),
        C.round_half_up(C.safe_ratio("D", "N"), 6, 10).alias("cumulative_default_rate"),
        C.round_half_up(C.safe_ratio(F.col("P"), survivors), 6, 10).alias("cumulative_prepayment_rate"),
        (at_risk < int(censor_threshold)).alias("is_censored"),
    )


# ---------------------------------------------------------------- prepayment


def cohort_payment_spine(payments: DataFrame, granularity: str = "quarter") -> DataFrame:
    """Loan-months tagged with cohort and product family, with unscheduled principal."""
    extra = F.greatest(
        F.col("actual_payment_amount") - F.col("scheduled_payment_amount"), F.lit(0)
    )
    return payments.select(
        "loan_id",
        "months_on_book",
        "report_month",
        C.cohort("origination_month", granularity).alias("origination_cohort_quarter"),
        "product_type",
        "score_band",
        F.coalesce(C.is_amortizing("product_type"), F.lit(False)).alias("is_amortizing"),
        "loan_status",
        "is_prepayment",
        "beginning_balance_amount",
        "scheduled_payment_amount",
        "actual_payment_amount",
        F.when(F.col("is_prepayment"), extra)
        .otherwise(F.lit(0))
        .cast(DecimalType(12, 2))
        .alias("unscheduled_principal"),
    )


def prepayment_speed(spine: DataFrame) -> DataFrame:
    """SMM and CPR of amortizing loans per cohort, product and MOB."""
    return prepayment_rates(prepayment_sums(spine))


def prepayment_sums(spine: DataFrame) -> DataFrame:
    """Balances and accounts behind the prepayment speeds.  Sums of disjoint loan-months add up.

    The spine has one row per loan and MOB, so within a (cohort, product,
    MOB) group each loan appears once and conditional counts are exact
    distinct counts without a distinct aggregate.
    """
    pool = (F.col("loan_status") == "active") & ~F.col("is_prepayment")
    return (
        spine.filter(F.col("is_amortizing"))
        .groupBy("origination_cohort_quarter", "product_type", "months_on_book")
        .agg(
            F.sum(F.when(pool, F.col("beginning_balance_amount")).otherwise(F.lit(0)))
            .cast(DecimalType(18, 2))
            .alias("performing_pool_balance"),
            F.sum("unscheduled_principal").cast(DecimalType(18, 2)).alias("prepaid_balance"),
            F.count_if(pool).cast("long").alias("eligible_loan_count"),
            F.count_if(F.col("is_prepayment")).cast("long").alias("prepaying_loan_count"),
        )
    )


def prepayment_rates(sums: DataFrame) -> DataFrame:
    """SMM and CPR from the summed balances."""
    smm = F.when(
        F.col("performing_pool_balance") != 0, C.safe_ratio("prepaid_balance", "performing_pool_balance")
    )
    cpr = F.lit(1.0) - F.pow(F.lit(1.0) - F.col("_smm"), F.lit(12.0))
    return sums.withColumn("_smm", smm).select(
        "origination_cohort_quarter",
        "product_type",
        F.col("months_on_book").cast("int").alias("months_on_book"),
        "performing_pool_balance",
        "prepaid_balance",
        "eligible_loan_count",
        "prepaying_loan_count",
        C.round_half_up("_smm", 6, 10).alias("smm_rate"),
        C.round_half_up(cpr, 6, 10).alias("cpr_rate"),
    )
