"""Dimensional warehouse: dimensions, facts, versioned borrowers, loan-state events.

Inputs are staged, one-row-per-key DataFrames (see ``operators.staging``).
The panel is only ever windowed by loan or by borrower, never by segment,
so window partitions stay bounded by an account's months on book.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import columns as C
from loanlens.functions import vocab


# ---------------------------------------------------------------- dimensions


def dim_date(spark: SparkSession, start: str = "2020-01-01", end: str = "2030-01-01") -> DataFrame:
    """Daily calendar over ``[start, end)``; fiscal periods equal calendar ones."""
    days = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days
    d = F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int"))
    return (
        spark.range(0, max(days, 0))
        .select(d.alias("date_day"))
        .select(
            C.date_key("date_day").alias("date_key"),
            "date_day",
            (F.weekday("date_day") + 1).alias("iso_day_of_week"),
            F.date_format("date_day", "EEEE").alias("day_name"),
            F.dayofmonth("date_day").alias("day_of_month"),
            F.dayofyear("date_day").alias("day_of_year"),
            F.weekofyear("date_day").alias("iso_week_of_year"),
            F.month("date_day").alias("month_of_year"),
            F.date_format("date_day", "MMMM").alias("month_name"),
            F.quarter("date_day").alias("quarter_of_year"),
            F.year("date_day").alias("year_number"),
            (F.weekday("date_day") >= 5).alias("is_weekend"),
            F.month("date_day").alias("fiscal_month"),
            F.quarter("date_day").alias("fiscal_quarter"),
            F.year("date_day").alias("fiscal_year"),
        )
    )


PRODUCT_ROWS = (
    ("personal_loan", "Personal Loan", "installment"),
    ("auto_loan", "Auto Loan", "installment"),
    ("mortgage", "Mortgage", "installment"),
    ("credit_card", "Credit Card", "revolving"),
)


def dim_product(spark: SparkSession) -> DataFrame:
    """The four products with display name, family and flags."""
    df = spark.createDataFrame(
        list(PRODUCT_ROWS), "product_type string, product_name string, product_family string"
    )
    return df.select(
        C.surrogate_key("product_type").alias("product_key"),
        "product_type",
        "product_name",
        "product_family",
        C.is_amortizing("product_type").alias("is_amortizing"),
        C.is_revolving("product_type").alias("is_revolving"),
    )


def dim_loan(loans: DataFrame) -> DataFrame:
    """One row per account with terms, keys and product flags."""
    return loans.select(
        "loan_id",
        "borrower_id",
        "product_type",
        "origination_month",
        C.date_key("origination_month").alias("origination_date_key"),
        "principal_amount",
        F.col("term_months").cast("int").alias("term_months"),
        "interest_rate",
        "monthly_payment_amount",
        "credit_limit_amount",
        "score_band",
        F.coalesce(C.is_amortizing("product_type"), F.lit(False)).alias("is_amortizing"),
        F.coalesce(C.is_revolving("product_type"), F.lit(False)).alias("is_revolving"),
    )


def fct_loan_origination(loans: DataFrame) -> DataFrame:
    """One origination fact per account, history or not."""
    return loans.select(
        "loan_id",
        "borrower_id",
        "product_type",
        "score_band",
        "origination_month",
        C.date_key("origination_month").alias("origination_date_key"),
        "principal_amount",
        "credit_limit_amount",
        F.col("term_months").cast("int").alias("term_months"),
        "interest_rate",
        "monthly_payment_amount",
    )


# --------------------------------------------------------------------- facts

PAYMENT_COLUMNS = [
    "loan_id",
    "months_on_book",
    "report_month",
    "report_date_key",
    "borrower_id",
    "product_type",
    "score_band",
    "beginning_balance_amount",
    "draw_amount",
    "scheduled_payment_amount",
    "actual_payment_amount",
    "principal_paid_amount",
    "interest_paid_amount",
    "interest_charged_amount",
    "ending_balance_amount",
    "principal_writeoff_amount",
    "recovery_amount",
    "utilization_rate",
    "delinquency_bucket",
    "loan_status",
    "is_prepayment",
    "is_paid_in_full",
    "is_missed_payment",
]

# What staging, the loss models and the backtest read of the payment rows.
RISK_COLUMNS = [
    "loan_id",
    "months_on_book",
    "report_month",
    "product_type",
    "score_band",
    "beginning_balance_amount",
    "ending_balance_amount",
    "credit_limit_amount",
    "principal_writeoff_amount",
    "recovery_amount",
    "delinquency_bucket",
    "loan_status",
    "is_prepayment",
]


def payment_rows(panel: DataFrame, loans: DataFrame) -> DataFrame:
    """Panel rows of known accounts with the loan's attributes attached.

    This is the payment fact plus the loan terms the risk marts need
    (origination month, limit, rate, term), so they are joined only once.
    """
    attrs = loans.select(
        "loan_id",
        "borrower_id",
        F.col("score_band"),
        "origination_month",
        "credit_limit_amount",
        "principal_amount",
        "interest_rate",
        "term_months",
        "monthly_payment_amount",
        F.col("product_type").alias("loan_product_type"),
    )
    return C.join_accounts(panel, attrs).select(
        "*",
        C.date_key("report_month").alias("report_date_key"),
        (F.col("actual_payment_amount") >= F.col("scheduled_payment_amount")).alias("is_paid_in_full"),
        (F.col("actual_payment_amount") == 0).alias("is_missed_payment"),
    )


def fct_payment(payments: DataFrame) -> DataFrame:
    """Payment fact: each loan-month of a known account with its flags."""
    return payments.select(*PAYMENT_COLUMNS)


def borrower_monthly_delinquency(payments: DataFrame) -> DataFrame:
    """Worst bucket across a borrower's accounts in each report month.

    The map-side partial aggregate collapses a borrower's many accounts
    before the shuffle, so a very large borrower does not overload one task.
    """
    return (
        payments.groupBy("borrower_id", "report_month")
        .agg(
            F.max(C.severity("delinquency_bucket")).alias("worst_severity"),
            F.count_distinct("loan_id").alias("loan_count"),
        )
        .select(
            "borrower_id",
            "report_month",
            C.bucket_name("worst_severity").alias("worst_bucket"),
            F.col("worst_severity").cast("int").alias("worst_severity"),
            F.col("loan_count").cast("long").alias("loan_count"),
        )
    )


def borrower_versions(monthly: DataFrame) -> DataFrame:
    """Change points of each borrower's worst bucket, with validity ranges.

    The monthly table has one row per borrower-month, so each window
    partition is bounded by the number of report months.
    """
    w = Window.partitionBy("borrower_id").orderBy("report_month")
    changes = (
        monthly.withColumn("_prev", F.lag("worst_bucket").over(w))
        .withColumn("_first", F.lag("report_month").over(w).isNull())
        .filter(F.col("_first") | ~F.col("worst_bucket").eqNullSafe(F.col("_prev")))
    )
    wv = Window.partitionBy("borrower_id").orderBy("report_month")
    nxt = F.lead("report_month").over(wv)
    return changes.select(
        "borrower_id",
        F.row_number().over(wv).cast("int").alias("version_number"),
        F.col("worst_bucket").alias("delinquency_bucket"),
        F.col("report_month").alias("_valid_from"),
        F.coalesce(nxt, F.to_date(F.lit(vocab.OPEN_END_DATE))).alias("_valid_to"),
        nxt.isNull().alias("_is_current"),
    )


def dim_borrower_scd2(borrowers: DataFrame, monthly: DataFrame) -> DataFrame:
    """Versioned borrower dimension: a version per change of the worst bucket.

    Attributes are attached after the change points are found, so they are
    not carried through every month.  Borrowers with no history get one open
    version with a NULL bucket and NULL ``_valid_from``.
    """
    versions = borrower_versions(monthly)
    attrs = borrowers.select(
        "borrower_id",
        "age_band",
        "income_band",
        "region",
        "score_band",
        F.col("credit_score").cast("int").alias("credit_score"),
    )
    joined = attrs.join(versions, "borrower_id", "left")
    return joined.select(
        "borrower_id",
        F.coalesce("version_number", F.lit(1)).cast("int").alias("version_number"),
        "age_band",
        "income_band",
        "region",
        "score_band",
        "credit_score",
        "delinquency_bucket",
        "_valid_from",
        F.coalesce("_valid_to", F.to_date(F.lit(vocab.OPEN_END_DATE))).alias("_valid_to"),
        F.coalesce("_is_current", F.lit(True)).alias("_is_current"),
    )


def borrower_version_as_of(payments: DataFrame, borrowers: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each payment fact with the borrower version valid in its report month.

    The version valid in month m is the count of change points up to m, a
    running count over the borrower's months.  Facts then join on
    (borrower_id, report_month), an equi-join that spreads a large borrower
    over its months instead of a range join on the borrower alone.
    """
    w = Window.partitionBy("borrower_id").orderBy("report_month")
    changed = (F.lag("report_month").over(w).isNull()) | ~F.col("worst_bucket").eqNullSafe(
        F.lag("worst_bucket").over(w)
    )
    by_month = (
        monthly.withColumn("_chg", changed.cast("int"))
        .withColumn(
            "version_number",
            F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
        )
        .withColumn("version_bucket", F.col("worst_bucket"))
        .join(
            borrowers.select("borrower_id", F.col("score_band").alias("version_score_band")),
            "borrower_id",
            "inner",
        )
        .select("borrower_id", "report_month", "version_number", "version_bucket", "version_score_band")
    )
    return payments.select("loan_id", "months_on_book", "report_month", "borrower_id").join(
        by_month, ["borrower_id", "report_month"], "left"
    ).select(
        "loan_id",
        "months_on_book",
        "report_month",
        "borrower_id",
        "version_number",
        "version_bucket",
        "version_score_band",
    )


def with_borrower_version(facts: DataFrame, versions: DataFrame, month: str) -> DataFrame:
    """Dated facts with the borrower version valid in their ``month``; every fact stays once.

    ``facts`` has ``borrower_id``, ``versions`` is the versioned borrower dimension.  Adds
    ``version_number``, ``version_bucket`` and ``version_score_band``, null where no version was
    valid.  Versions are looked up once per borrower and month, and facts join that result on
    both, so a borrower with very many facts spreads over its months.
    """
    dates = facts.select("borrower_id", month).distinct()
    ranges = versions.select(
        F.col("borrower_id").alias("_borrower"),
        "version_number",
        F.col("delinquency_bucket").alias("version_bucket"),
        F.col("score_band").alias("version_score_band"),
        "_valid_from",
        "_valid_to",
    )
    begun = F.col("_valid_from").isNull() | (F.col("_valid_from") <= F.col(month))
    valid = dates.join(ranges, (F.col("borrower_id") == F.col("_borrower")) & begun & (F.col(month) < F.col("_valid_to")))
    return facts.join(valid.drop("_borrower", "_valid_from", "_valid_to"), ["borrower_id", month], "left")


def borrower_version_at_event(originations: DataFrame, events: DataFrame, versions: DataFrame) -> DataFrame:
    """Loan bookings and loan-state events with the borrower's version at that time."""
    booked = originations.select(
        F.lit("booking").alias("fact"), "loan_id", F.lit(0).alias("months_on_book"), F.col("origination_month").alias("event_month"), "borrower_id"
    )
    changed = C.join_accounts(events, originations.select("loan_id", "borrower_id")).select(
        F.lit("state_event").alias("fact"), "loan_id", "months_on_book", F.col("report_month").alias("event_month"), "borrower_id"
    )
    return with_borrower_version(booked.unionByName(changed), versions, "event_month").select(
        *booked.columns, "version_number", "version_bucket", "version_score_band"
    )


# -------------------------------------------------------------- loan state


def fct_loan_state_event(payments: DataFrame) -> DataFrame:
    """Loan-state event log: at most one event per loan-month.

    Priority: the first row is ``origination``; else a bucket change is a
    ``delinquency_transition``; else a status change into a terminal status
    is a ``lifecycle_transition``.  Both lags come from one window.
    """
    w = Window.partitionBy("loan_id").orderBy("months_on_book")
    prev_b = F.lag("delinquency_bucket").over(w)
    prev_s = F.lag("loan_status").over(w)
    first = F.lag("months_on_book").over(w).isNull()
    staged = payments.select(
        "loan_id",
        "months_on_book",
        "report_month",
        "product_type",
        "delinquency_bucket",
        "loan_status",
        prev_b.alias("from_bucket"),
        prev_s.alias("from_status"),
        first.alias("_first"),
    )
    event = (
        F.when(F.col("_first"), F.lit("origination"))
        .when(~F.col("delinquency_bucket").eqNullSafe(F.col("from_bucket")), F.lit("delinquency_transition"))
        .when(
            ~F.col("loan_status").eqNullSafe(F.col("from_status"))
            & C.is_terminal_status("loan_status"),
            F.lit("lifecycle_transition"),
        )
    )
    return (
        staged.withColumn("event_type", event)
        .filter(F.col("event_type").isNotNull())
        .select(
            "loan_id",
            F.col("months_on_book").cast("int").alias("months_on_book"),
            "report_month",
            "event_type",
            "product_type",
            F.when(~F.col("_first"), F.col("from_bucket")).alias("from_bucket"),
            F.col("delinquency_bucket").alias("to_bucket"),
            F.when(~F.col("_first"), F.col("from_status")).alias("from_status"),
            F.col("loan_status").alias("to_status"),
        )
    )


def latest_event_state(events: DataFrame) -> DataFrame:
    """Latest event per loan (highest months on book) via ``max_by``: one aggregate."""
    latest = F.max_by(
        F.struct("to_bucket", "to_status", "months_on_book", "report_month", "event_type"),
        "months_on_book",
    )
    return events.groupBy("loan_id").agg(latest.alias("e")).select(
        "loan_id",
        F.col("e.to_bucket").alias("current_bucket"),
        F.col("e.to_status").alias("current_status"),
        F.col("e.months_on_book").cast("int").alias("last_event_months_on_book"),
        F.col("e.report_month").alias("last_event_month"),
        F.col("e.event_type").alias("last_event_type"),
        C.is_terminal_status("e.to_status").alias("is_terminal"),
    )


def dim_loan_current_state(events: DataFrame) -> DataFrame:
    """Each account's bucket and status from its latest state event."""
    return latest_event_state(events)


def loan_state_as_of(events: DataFrame, as_of: str = "2023-12-01") -> DataFrame:
    """Replay the event log to ``as_of``: the state after the last event on or before it."""
    d = F.to_date(F.lit(str(as_of)))
    state = latest_event_state(events.filter(F.col("report_month") <= d))
    return state.select(
        "loan_id",
        d.alias("as_of"),
        "current_bucket",
        "current_status",
        "last_event_months_on_book",
        "last_event_month",
        "is_terminal",
    )


# ----------------------------------------------------------------- lifecycle

MILESTONE_NAMES = (
    "first_payment",
    "first_dpd30",
    "first_dpd60",
    "first_dpd90",
    "default",
    "payoff",
    "prepayment",
    "recovery",
)


def _milestone_conditions():
    sev = C.severity("delinquency_bucket")
    return (
        ("first_payment", F.lit(True)),
        ("first_dpd30", sev >= 1),
        ("first_dpd60", sev >= 2),
        ("first_dpd90", sev >= 3),
        ("default", F.col("delinquency_bucket") == "default"),
        ("payoff", F.col("loan_status") == "paid_off"),
        ("prepayment", F.col("is_prepayment")),
        ("recovery", F.col("loan_status") == "recovery_complete"),
    )


def lifecycle_milestones(payments: DataFrame) -> DataFrame:
    """Per loan: first month of each milestone and the last observed row; one aggregate."""
    aggs = [
        F.min(F.when(cond, F.col("report_month"))).alias(f"{name}_month")
        for name, cond in _milestone_conditions()
    ]
    last = F.max_by(
        F.struct("report_month", "months_on_book", "loan_status", "ending_balance_amount"),
        "months_on_book",
    ).alias("_last")
    return payments.groupBy("loan_id").agg(*aggs, last)


def fct_loan_lifecycle(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Accumulating snapshot: one row per account with milestones and outcome flags."""
    return lifecycle_of_milestones(loans, lifecycle_milestones(payments))


def later_milestones(lifecycle: DataFrame, payments: DataFrame) -> DataFrame:
    """Milestones of accounts whose ``lifecycle`` is known and that have more ``payments`` since."""
    names = [f"{name}_month" for name in MILESTONE_NAMES]
    last = F.struct(
        F.col("last_report_month").alias("report_month"),
        F.col("total_months_on_book").alias("months_on_book"),
        F.col("final_status").alias("loan_status"),
        F.col("final_ending_balance").alias("ending_balance_amount"),
    )
    known = lifecycle.select("loan_id", *names, last.alias("_last"))
    both = known.unionByName(lifecycle_milestones(payments)).groupBy("loan_id")
    return both.agg(*[F.min(c).alias(c) for c in names], F.max_by("_last", "_last.months_on_book").alias("_last"))


def lifecycle_of_milestones(loans: DataFrame, milestones: DataFrame) -> DataFrame:
    """Lifecycle rows of ``loans`` from their milestones; a loan without any keeps its row."""
    joined = C.join_accounts(loans.select("loan_id", "product_type", "score_band", "origination_month"), milestones, how="left")
    month_cols = []
    for name in MILESTONE_NAMES:
        month_cols += [F.col(f"{name}_month"), C.date_key(f"{name}_month").alias(f"{name}_date_key")]
    final_status = F.col("_last.loan_status")
    return joined.select(
        "loan_id",
        "product_type",
        "score_band",
        "origination_month",
        *month_cols,
        F.col("_last.report_month").alias("last_report_month"),
        F.col("_last.months_on_book").cast("int").alias("total_months_on_book"),
        final_status.alias("final_status"),
        F.col("_last.ending_balance_amount").alias("final_ending_balance"),
        F.col("default_month").isNotNull().alias("is_defaulted"),
        F.col("prepayment_month").isNotNull().alias("is_prepaid"),
        F.col("payoff_month").isNotNull().alias("is_paid_off"),
        F.col("recovery_month").isNotNull().alias("is_recovered"),
        F.when(final_status.isNotNull(), C.is_terminal_status(final_status)).alias("is_terminal"),
    )
