"""Quality jobs: column tests, contracts, parameters, invariants, gates and the report."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import quality as q
from loanlens.operators.staging import PANEL_KEY
from loanlens.operators.warehouse import RISK_COLUMNS
from loanlens.plans.book import LoanBook, risk_book
from loanlens.session import new_run_folder, stored
from loanlens.sources import landing, schemas


def _raw(book: LoanBook) -> dict[str, DataFrame]:
    return {"borrowers": book.raw_borrowers, "loans": book.raw_loans, "monthly_performance": book.raw_panel}


def stored_schemas(spark: SparkSession, root: str) -> dict:
    """The schemas the landing files actually carry (read from file metadata)."""
    out = {}
    for name in schemas.LANDING:
        try:
            out[name] = spark.read.parquet(landing.table_path(root, name)).schema
        except AnalysisException:
            out[name] = spark.read.parquet(f"{root.rstrip('/')}/{name}").schema
    return out


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return q.check_not_null(_raw(LoanBook(spark, root, materialize=False)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return q.check_unique(_raw(LoanBook(spark, root, materialize=False)))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return q.check_accepted_values(_raw(LoanBook(spark, root, materialize=False)))


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    b = LoanBook(spark, root, materialize=False)
    return q.check_relationship(b.raw_borrowers, b.raw_loans, b.raw_panel, b.watchlist)


def check_contract(spark: SparkSession, root: str) -> DataFrame:
    return q.check_contract(spark, stored_schemas(spark, root))


def schema_changes(spark: SparkSession, root: str, previous: dict | None = None) -> DataFrame:
    prev = q.schema_rows(spark, previous or schemas.LANDING)
    cur = q.schema_rows(spark, stored_schemas(spark, root))
    return q.schema_changes(prev, cur)


def validate_parameters(spark: SparkSession, root: str) -> DataFrame:
    b = LoanBook(spark, root, materialize=False)
    return q.validate_parameters(b.scenarios, b.lgd_parameters, b.ead_parameters)


def check_score_bands(spark: SparkSession, root: str) -> DataFrame:
    return q.check_score_bands(LoanBook(spark, root, materialize=False).borrowers)


def check_product_fields(spark: SparkSession, root: str) -> DataFrame:
    b = LoanBook(spark, root, materialize=False)
    return q.check_product_fields(b.loans, b.staged_panel, PANEL_KEY)


def check_current_state(spark: SparkSession, root: str) -> DataFrame:
    b = risk_book(spark, root)
    return q.check_current_state(b.dim_loan_current_state, b.payments)


def check_milestone_order(spark: SparkSession, root: str) -> DataFrame:
    return q.check_milestone_order(LoanBook(spark, root, materialize=False).fct_loan_lifecycle)


def check_payment_rows(spark: SparkSession, root: str) -> DataFrame:
    return q.check_payment_rows(LoanBook(spark, root, materialize=False).fct_payment)


def check_principal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    b = LoanBook(spark, root, payment_columns=[*RISK_COLUMNS, "principal_paid_amount"])
    return q.check_principal_reconciliation(b.payments, b.fct_loan_origination, b.fct_loan_lifecycle)


def check_balance_identity(spark: SparkSession, root: str) -> DataFrame:
    return q.check_balance_identity(LoanBook(spark, root, materialize=False).staged_panel, PANEL_KEY)


def check_scd2(spark: SparkSession, root: str) -> DataFrame:
    return q.check_scd2(LoanBook(spark, root, materialize=False).dim_borrower_scd2)


def check_legal_transitions(spark: SparkSession, root: str) -> DataFrame:
    return q.check_legal_transitions(LoanBook(spark, root, materialize=False).fct_loan_state_event)


def check_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    return q.check_roll_rates(LoanBook(spark, root, materialize=False).roll_rate_matrix(1))


def check_vintage_monotonic(spark: SparkSession, root: str) -> DataFrame:
    return q.check_vintage_monotonic(LoanBook(spark, root, materialize=False).vintage_curve("quarter"))


def check_vintage_bounds(spark: SparkSession, root: str) -> DataFrame:
    return q.check_vintage_bounds(LoanBook(spark, root, materialize=False).vintage_curve("quarter"))


def check_prepayment_bounds(spark: SparkSession, root: str) -> DataFrame:
    return q.check_prepayment_bounds(LoanBook(spark, root, materialize=False).prepayment_speed("quarter"))


def check_ecl_bounds(spark: SparkSession, root: str) -> DataFrame:
    return q.check_ecl_bounds(risk_book(spark, root).ecl_allowance())


def check_stage_horizon(spark: SparkSession, root: str) -> DataFrame:
    return q.check_stage_horizon(risk_book(spark, root).ecl_allowance())


def check_sicr(spark: SparkSession, root: str) -> DataFrame:
    return q.check_sicr(risk_book(spark, root).ifrs9_staging())


def check_origination_pd(spark: SparkSession, root: str) -> DataFrame:
    b = risk_book(spark, root)
    return q.check_origination_pd(b.ifrs9_staging(), b.pd_term_structure)


def check_weighted_ecl(spark: SparkSession, root: str) -> DataFrame:
    return q.check_weighted_ecl(risk_book(spark, root).ecl_allowance())


def gate_stage_ecl_positive(spark: SparkSession, root: str) -> DataFrame:
    return q.gate_stage_ecl_positive(risk_book(spark, root).ecl_summary())


def gate_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    b = LoanBook(spark, root)
    return q.gate_referential_integrity(gated_facts(b), b.dim_loan)


def gated_facts(b: LoanBook) -> dict[str, DataFrame]:
    return {
        "fct_payment": b.fct_payment,
        "fct_loan_origination": b.fct_loan_origination,
        "fct_loan_state_event": b.fct_loan_state_event,
        "fct_loan_lifecycle": b.fct_loan_lifecycle,
        "ecl_allowance": b.ecl_allowance(),
    }


def gate_row_count(spark: SparkSession, root: str, low: int = 20_000, high: int = 120_000) -> DataFrame:
    return q.gate_row_count(LoanBook(spark, root, materialize=False).raw_loans, low, high)


def volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return q.volume_anomalies(LoanBook(spark, root, materialize=False).raw_panel)


SHARED_BY_CHECKS = (
    "fct_loan_state_event",
    "fct_loan_lifecycle",
    ("allowance_rows", False),
    ("vintage_curve", "quarter", 99),
)


def all_checks(spark: SparkSession, root: str, book: LoanBook | None = None) -> dict[str, DataFrame]:
    """Every check, gate and monitor over one book, by name.

    Tables that several checks read are materialised once first, unless the
    caller passes a book whose tables are already published.
    """
    b = book
    if b is None:
        b = LoanBook(spark, root)
        b.share(*SHARED_BY_CHECKS)
    raw = _raw(b)
    allowance = b.ecl_allowance()
    staging = b.ifrs9_staging()
    curve = b.vintage_curve("quarter")
    speed = b.prepayment_speed("quarter")
    landed = stored_schemas(spark, root)
    return {
        "check_not_null": q.check_not_null(raw),
        "check_unique": q.check_unique(raw),
        "check_accepted_values": q.check_accepted_values(raw),
        "check_relationship": q.check_relationship(b.raw_borrowers, b.raw_loans, b.raw_panel, b.watchlist),
        "check_contract": q.check_contract(spark, landed),
        "validate_parameters": q.validate_parameters(b.scenarios, b.lgd_parameters, b.ead_parameters),
        "check_product_fields": q.check_product_fields(b.loans, b.staged_panel, PANEL_KEY),
        "check_current_state": q.check_current_state(b.dim_loan_current_state, b.payments),
        "check_milestone_order": q.check_milestone_order(b.fct_loan_lifecycle),
        "check_payment_rows": q.check_payment_rows(b.fct_payment),
        "check_principal_reconciliation": q.check_principal_reconciliation(
            b.fct_payment, b.fct_loan_origination, b.fct_loan_lifecycle
        ),
        "check_balance_identity": q.check_balance_identity(b.staged_panel, PANEL_KEY),
        "check_scd2": q.check_scd2(b.dim_borrower_scd2),
        "check_legal_transitions": q.check_legal_transitions(b.fct_loan_state_event),
        "check_roll_rates": q.check_roll_rates(b.roll_rate_matrix(1)),
        "check_vintage_monotonic": q.check_vintage_monotonic(curve),
        "check_vintage_bounds": q.check_vintage_bounds(curve),
        "check_prepayment_bounds": q.check_prepayment_bounds(speed),
        "check_ecl_bounds": q.check_ecl_bounds(allowance),
        "check_stage_horizon": q.check_stage_horizon(allowance),
        "check_sicr": q.check_sicr(staging),
        "check_origination_pd": q.check_origination_pd(staging, b.pd_term_structure),
        "check_weighted_ecl": q.check_weighted_ecl(allowance),
        "gate_stage_ecl_positive": q.gate_stage_ecl_positive(b.ecl_summary()),
        "gate_referential_integrity": q.gate_referential_integrity(gated_facts(b), b.dim_loan),
        "gate_row_count": q.gate_row_count(b.raw_loans),
        "volume_anomalies": q.volume_anomalies(b.raw_panel),
        "schema_changes": q.schema_changes(q.schema_rows(spark, schemas.LANDING), q.schema_rows(spark, landed)),
    }


#: Checks that run as one plan.
CHECKS_AT_ONCE = 6


def record_checks(checks: Mapping[str, DataFrame], run_at: _dt.datetime, history: str) -> None:
    """Run the checks, a few at a time, and append their rows to ``history`` in one write.

    So the plans and broadcast tables that Spark's driver holds at once do not grow with the number of checks.
    """
    names = list(checks)
    groups = [names[i : i + CHECKS_AT_ONCE] for i in range(0, len(names), CHECKS_AT_ONCE)]
    parts = [stored(q.quality_report({name: checks[name] for name in group}, run_at), "checks") for group in groups]
    q.append_history(reduce(DataFrame.unionByName, parts), history)


def quality_report(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Run every check, append the rows to the results history, return them."""
    run_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    path = history_path or f"{new_run_folder(spark, 'quality')}/quality_results"
    record_checks(all_checks(spark, root), run_at, path)
    return spark.read.parquet(path).filter(F.col("run_at") == F.lit(run_at).cast("timestamp"))
