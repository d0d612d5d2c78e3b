"""Staging: rename and widen landing columns; no rows are changed.

Staging keeps repeated rows (the uniqueness checks report them); the
``distinct_*`` helpers give the one-row-per-key views the warehouse uses.
Repeats are whole copies, so keeping any one row per key is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PANEL_MONEY = (
    ("beginning_balance", "beginning_balance_amount"),
    ("draw_amount", "draw_amount"),
    ("scheduled_payment", "scheduled_payment_amount"),
    ("actual_payment", "actual_payment_amount"),
    ("principal_paid", "principal_paid_amount"),
    ("interest_paid", "interest_paid_amount"),
    ("interest_charged", "interest_charged_amount"),
    ("ending_balance", "ending_balance_amount"),
    ("principal_writeoff", "principal_writeoff_amount"),
    ("recovery_amount", "recovery_amount"),
)

#: Landing names of the staged columns that have new ones.
LANDED_NAMES = {
    **{new: old for old, new in PANEL_MONEY},
    "months_on_book": "period",
    "monthly_payment_amount": "monthly_payment",
    "credit_limit_amount": "credit_limit",
}

STAGED_PANEL_COLUMNS = (
    ["loan_id", "product_type", "months_on_book", "report_month"]
    + [new for _, new in PANEL_MONEY]
    + ["utilization_rate", "delinquency_bucket", "loan_status", "is_prepayment"]
)


def stage_borrowers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "borrower_id",
        "age_band",
        "income_band",
        "region",
        "score_band",
        F.col("credit_score").cast("int").alias("credit_score"),
    )


def stage_loans(raw: DataFrame) -> DataFrame:
    return raw.select(
        "loan_id",
        "borrower_id",
        "product_type",
        "origination_month",
        "principal_amount",
        F.col("term_months").cast("int").alias("term_months"),
        "interest_rate",
        F.col("monthly_payment").alias("monthly_payment_amount"),
        F.col("credit_limit").alias("credit_limit_amount"),
        "score_band",
    )


def stage_performance(raw: DataFrame, *keep: str) -> DataFrame:
    """``period`` becomes ``months_on_book``; money columns gain ``_amount``; columns named in ``keep`` stay."""
    return raw.select(
        "loan_id",
        "product_type",
        F.col("period").cast("int").alias("months_on_book"),
        "report_month",
        *[F.col(old).alias(new) for old, new in PANEL_MONEY],
        "utilization_rate",
        "delinquency_bucket",
        "loan_status",
        "is_prepayment",
        *keep,
    )


def distinct_borrowers(staged: DataFrame) -> DataFrame:
    """One row per borrower; repeated borrower rows are whole copies."""
    return staged.repartition("borrower_id").distinct()


def distinct_loans(staged: DataFrame) -> DataFrame:
    """One row per loan; repeated loan rows are whole copies.

    Loans are dealt by ``loan_id`` first, so joins on it need no second shuffle.
    """
    return staged.repartition("loan_id").distinct()


#: Panels of more rows are dealt into parts of a known size.
SMALL_PANEL_ROWS = 5_000_000
MOST_ROWS_IN_A_PART = 1_500_000


def dealt_by_loan(rows: DataFrame) -> DataFrame:
    """Panel rows dealt by ``loan_id``, into parts that do not grow with the panel.

    A task sorts and groups its part in memory.  Adaptive execution joins small parts until they hold
    64 MB as compressed for the shuffle, which unfold to gigabytes, so only a small panel is left to it.
    Counting the rows of Parquet files reads no columns.
    """
    count = rows.count()
    if count <= SMALL_PANEL_ROWS:
        return rows.repartition("loan_id")
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, count // MOST_ROWS_IN_A_PART + 1), "loan_id")


def first_of_copies(rows: DataFrame, key: list[str], oldest: str) -> DataFrame:
    """Of the panel rows that are equal in ``key``, the one lowest in the column ``oldest``.

    ``key`` begins with the loan and its month.  Rows are dealt by loan and sorted by ``key``, which
    joins and windows by loan build on, so the panel is shuffled and sorted only once.  A sort
    spills what memory cannot hold, while a hash table of the keys would grow with the panel.
    """
    place = F.row_number().over(Window.partitionBy(*key).orderBy(oldest))
    return dealt_by_loan(rows).withColumn("_place", place).where("_place = 1").drop("_place")


#: Equal in all copies of a panel row, and begins with the loan and its month.
PANEL_KEY = ["loan_id", "months_on_book", "product_type", "delinquency_bucket", "loan_status"]


def distinct_performance(staged: DataFrame) -> DataFrame:
    """One row per (loan_id, months_on_book).

    Rows that share a key are whole copies, so keeping any one of them is exact, and
    columns that a query never reads are not read here either.
    """
    return first_of_copies(staged, PANEL_KEY, "months_on_book")
