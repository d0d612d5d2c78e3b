"""Landing and parameter schemas: every read names its types explicitly."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


BORROWERS = _schema(
    ("borrower_id", StringType()),
    ("age_band", StringType()),
    ("income_band", StringType()),
    ("region", StringType()),
    ("score_band", StringType()),
    ("credit_score", ShortType()),
)

LOANS = _schema(
    ("loan_id", StringType()),
    ("borrower_id", StringType()),
    ("product_type", StringType()),
    ("origination_month", DateType()),
    ("principal_amount", MONEY),
    ("term_months", ShortType()),
    ("interest_rate", DoubleType()),
    ("monthly_payment", MONEY),
    ("credit_limit", MONEY),
    ("score_band", StringType()),
)

MONTHLY_PERFORMANCE = _schema(
    ("loan_id", StringType()),
    ("product_type", StringType()),
    ("period", ShortType()),
    ("report_month", DateType()),
    ("beginning_balance", MONEY),
    ("draw_amount", MONEY),
    ("scheduled_payment", MONEY),
    ("actual_payment", MONEY),
    ("principal_paid", MONEY),
    ("interest_paid", MONEY),
    ("interest_charged", MONEY),
    ("ending_balance", MONEY),
    ("principal_writeoff", MONEY),
    ("recovery_amount", MONEY),
    ("utilization_rate", DoubleType()),
    ("delinquency_bucket", StringType()),
    ("loan_status", StringType()),
    ("is_prepayment", BooleanType()),
    ("report_year_month", StringType()),
)

ECL_LGD_PARAMETERS = _schema(
    ("product_type", StringType()),
    ("lgd_rate", DoubleType()),
    ("lgd_source_note", StringType()),
)

ECL_EAD_PARAMETERS = _schema(
    ("product_type", StringType()),
    ("ccf_rate", DoubleType()),
    ("ccf_source_note", StringType()),
)

ECL_SCENARIO_WEIGHTS = _schema(
    ("scenario_name", StringType()),
    ("scenario_weight", DoubleType()),
    ("pd_scalar", DoubleType()),
    ("lgd_scalar", DoubleType()),
)

ECL_WATCHLIST = _schema(("loan_id", StringType()))

LANDING = {
    "borrowers": BORROWERS,
    "loans": LOANS,
    "monthly_performance": MONTHLY_PERFORMANCE,
}

PARAMETERS = {
    "ecl_lgd_parameters": ECL_LGD_PARAMETERS,
    "ecl_ead_parameters": ECL_EAD_PARAMETERS,
    "ecl_scenario_weights": ECL_SCENARIO_WEIGHTS,
    "ecl_watchlist": ECL_WATCHLIST,
}

ALL_TABLES = {**LANDING, **PARAMETERS}

# Partition column of the stored panel.
PANEL_PARTITION = "report_year_month"
