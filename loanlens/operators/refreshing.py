"""Warehouse tables brought up to date with new payment rows instead of being built again.

Most new rows carry on where an account's history ends, so the account's last payment row and
the stored tables tell all that is needed of it.  Only borrowers with late rows have their whole
history read again.

* state events and borrower versions carry on from the known ones, or replace them where the
  history was read again;
* account lifecycles take the milestones of the new rows;
* counts and sums (roll rates, prepayment speeds) take what the new rows add, less what the same
  accounts had added before;
* the vintage curve is built from the refreshed account lifecycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import columns as C
from loanlens.operators import risk, warehouse

#: Columns that identify a row of each refreshed table.
KEYS = {
    "fct_payment": ["loan_id", "months_on_book"],
    "fct_loan_state_event": ["loan_id", "months_on_book"],
    "dim_loan_current_state": ["loan_id"],
    "fct_loan_lifecycle": ["loan_id"],
    "dim_borrower_scd2": ["borrower_id", "version_number"],
    "roll_rate_matrix": [*risk.ROLL_CELL, "to_bucket"],
    "vintage_curve": [*risk.VINTAGE_CELL, "months_on_book"],
    "prepayment_speed": ["origination_cohort_quarter", "product_type", "months_on_book"],
}
#: Payment-fact columns that account and borrower tables and roll rates are made of.
HISTORY = [
    "loan_id",
    "borrower_id",
    "months_on_book",
    "report_month",
    "product_type",
    "score_band",
    "beginning_balance_amount",
    "ending_balance_amount",
    "delinquency_bucket",
    "loan_status",
    "is_prepayment",
]


def replaced(table: DataFrame, touched: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` with ``rows`` in place of those whose key is in ``touched``, a frame of that one key column."""
    return table.join(touched, touched.columns, "left_anti").unionByName(rows)


def refreshed_roll_rates(matrix: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Roll-rate mart after the history of some accounts changed from ``before`` to ``after``."""
    cell = [*risk.ROLL_CELL, "to_bucket"]
    held = matrix.select(*cell, F.col("transition_loan_count").cast("long").alias("n"), F.col("transition_balance").alias("bal"))
    gone = risk.roll_rate_moves(before).withColumns({"n": -F.col("n"), "bal": -F.col("bal")})
    moves = held.unionByName(gone).unionByName(risk.roll_rate_moves(after)).groupBy(*cell).agg(F.sum("n").alias("n"), F.sum("bal").alias("bal"))
    return risk.roll_rate_matrix(risk.observations_of_moves(moves.where("n > 0")))


def refreshed_prepayment_speed(speed: DataFrame, new_payments: DataFrame) -> DataFrame:
    """Prepayment speeds with the loan-months of ``new_payments`` added."""
    added = risk.prepayment_sums(risk.cohort_payment_spine(new_payments))
    key = KEYS["prepayment_speed"]
    sums = [f for f in added.schema if f.name not in key]
    both = speed.select(*added.columns).unionByName(added).groupBy(*key)
    return risk.prepayment_rates(both.agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums]))


def borrowers_to_reread(new: DataFrame, held: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Borrowers whose ``new`` payment rows do not all come after what is known of them.

    ``held`` has at least the known payment rows of the months of the new ones and of later months.
    """
    last = lifecycle.select("loan_id", F.col("total_months_on_book").alias("_last"), "last_report_month")
    first = F.col("_last").isNull()
    later = (F.col("months_on_book") > F.col("_last")) & F.col("last_report_month").isNotNull()
    carries_on = F.col("report_month").isNotNull() & (first | F.coalesce(later, F.lit(False)))
    late_rows = C.join_accounts(new, last, how="left").where(~carries_on).select("borrower_id")
    starts = new.groupBy("borrower_id").agg(F.min("report_month").alias("_start"))
    ends = held.groupBy("borrower_id").agg(F.max("report_month").alias("_end"))
    late_months = C.join_accounts(starts, ends, "borrower_id").where("_end >= _start").select("borrower_id")
    return late_rows.unionByName(late_months).distinct()


def refreshed_versions(borrowers: DataFrame, known: DataFrame, payments: DataFrame) -> DataFrame:
    """Versions of ``borrowers`` whose ``payments`` follow the ``known`` versions.

    Each known version stands for the month in which it began.
    """
    months = warehouse.borrower_monthly_delinquency(payments).select("borrower_id", "report_month", "worst_bucket")
    began = known.where("_valid_from IS NOT NULL OR delinquency_bucket IS NOT NULL").select(
        "borrower_id", F.col("_valid_from").alias("report_month"), F.col("delinquency_bucket").alias("worst_bucket")
    )
    return warehouse.dim_borrower_scd2(borrowers, began.unionByName(months))


def changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Number of rows added, removed and changed between two states of the table ``name``.

    Rows are matched by the table's key, where null equals null.
    """
    key = KEYS[name]
    values = F.struct(F.lit(True), *[c for c in after.columns if c not in key])
    none = F.lit(None)
    sides = before.select(*key, values.alias("_old"), none.alias("_new")).unionByName(
        after.select(*key, none.alias("_old"), values.alias("_new"))
    )
    old, new = F.col("_old"), F.col("_new")
    return sides.groupBy(*key).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")).agg(
        F.lit(name).alias("table_name"),
        F.count_if(old.isNull()).alias("rows_added"),
        F.count_if(new.isNull()).alias("rows_removed"),
        F.count_if(old.isNotNull() & new.isNotNull() & (old != new)).alias("rows_changed"),
    )
