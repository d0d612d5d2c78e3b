"""Full refresh of the credit warehouse: stage, build, test, gate, publish.

Every run writes a complete new build under ``<warehouse>/builds/<build_id>``.
The blocking gates run against the written tables; only when they pass is
the build marked published by writing ``<warehouse>/_published/<build_id>``.
Readers take the newest published build, so a run that stops part way (or
fails a gate) leaves the previous publication in place, and a rerun simply
writes a new build: the result is the same tables every time, and nothing
earlier is rewritten or deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import vocab
from loanlens.operators import deliveries, ecl, monitoring, staging
from loanlens.operators import quality as q
from loanlens.operators import warehouse as wh
from loanlens.plans import quality as quality_jobs
from loanlens.plans.backtest import require_valid
from loanlens.plans.book import LoanBook
from loanlens.session import new_run_folder, stored
from loanlens.sources import landing, schemas


class GateFailure(RuntimeError):
    """A blocking quality gate failed; the build was not published."""


def _write(df: DataFrame, path: str) -> DataFrame:
    landing.write_table(df, path)
    return df.sparkSession.read.parquet(path)


def published_build(spark: SparkSession, warehouse_root: str) -> str | None:
    """Folder of the newest published build, or None."""
    try:
        marks = spark.read.text(f"{warehouse_root.rstrip('/')}/_published/*")
    except AnalysisException:
        return None
    rows = marks.select(F.max("value").alias("b")).collect()
    latest = rows[0]["b"] if rows else None
    return f"{warehouse_root.rstrip('/')}/builds/{latest}" if latest else None


def new_build_id() -> str:
    """An id whose order is that of time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_tables(
    book: LoanBook, write: Callable[[str, str, DataFrame], DataFrame], discounting: bool = False
) -> dict[str, DataFrame]:
    """Write every warehouse table and mart of ``book`` with ``write(layer, name, rows)``, which returns them as written.

    Later tables are built from the written ones, which are returned by name.
    """
    tables: dict[str, DataFrame] = {}

    def publish(name: str, key: tuple | None, df: DataFrame, layer: str) -> DataFrame:
        written = tables[name] = write(layer, name, df)
        if key is not None:
            book.adopt(key, written)
        return written

    publish("dim_date", None, wh.dim_date(book.spark), "dwh")
    publish("dim_product", None, wh.dim_product(book.spark), "dwh")
    for name in (
        "dim_loan",
        "fct_loan_origination",
        "fct_payment",
        "dim_borrower_scd2",
        "fct_loan_state_event",
        "dim_loan_current_state",
        "fct_loan_lifecycle",
    ):
        publish(name, (name,), book.table(name), "dwh")
    publish("roll_rate_matrix", ("roll_rate_matrix", 1), book.roll_rate_matrix(1), "mart_risk")
    publish("vintage_curve", ("vintage_curve", "quarter", 99), book.vintage_curve("quarter"), "mart_risk")
    publish("prepayment_speed", ("prepayment_speed", "quarter"), book.prepayment_speed("quarter"), "mart_risk")
    allowance_rows = publish("allowance_rows", ("allowance_rows", discounting), book.allowance_rows(discounting), "int")
    publish("ecl_allowance", None, allowance_rows.select(*ecl.COMPONENT_COLUMNS), "mart_finance")
    publish("ecl_summary", ("ecl_summary", discounting), ecl.ecl_summary(allowance_rows), "mart_finance")
    return tables


def require_gates(book: LoanBook, tables: dict[str, DataFrame], history: str, build_id: str) -> None:
    """Run all checks and gates on written tables, keep their results in ``history``; a failed blocking gate raises."""
    spark = book.spark
    checks = quality_jobs.all_checks(spark, book.root, book)
    checks["gate_stage_ecl_positive"] = q.gate_stage_ecl_positive(tables["ecl_summary"])
    facts = ("fct_payment", "fct_loan_origination", "fct_loan_state_event", "fct_loan_lifecycle", "ecl_allowance")
    checks["gate_referential_integrity"] = q.gate_referential_integrity({f: tables[f] for f in facts}, tables["dim_loan"])
    run_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    quality_jobs.record_checks(checks, run_at, history)
    blocking = (
        spark.read.parquet(history)
        .filter((F.col("run_at") == F.lit(run_at).cast("timestamp")) & (F.col("severity") == "blocking"))
        .filter(~F.col("passed"))
        .collect()
    )
    if blocking:
        raise GateFailure(f"blocking gates failed: {[r['check_name'] for r in blocking]}; build {build_id} not published")


def build_credit_warehouse(
    spark: SparkSession,
    landing_root: str,
    warehouse_root: str | None = None,
    discounting: bool = False,
) -> DataFrame:
    """Build every warehouse table and mart from ``landing_root``; return the published ECL summary.

    Steps: read the seven inputs with fixed schemas; validate parameters
    (stop on a violation); publish the dimensions, facts and marts to a new
    build folder; run all column tests, invariants and gates into the
    quality history; stop before publication when a blocking gate fails.
    """
    warehouse_root = (warehouse_root or new_run_folder(spark, "warehouse")).rstrip("/")
    book = LoanBook(spark, landing_root)
    require_valid(q.validate_parameters(book.scenarios, book.lgd_parameters, book.ead_parameters))

    build_id = new_build_id()
    out = f"{warehouse_root}/builds/{build_id}"
    tables = write_tables(book, lambda layer, name, df: _write(df, f"{out}/{layer}/{name}"), discounting)
    require_gates(book, tables, f"{warehouse_root}/quality_results", build_id)
    monitoring.record_build(build_id, tables, f"{warehouse_root}/build_history")
    spark.createDataFrame([(build_id,)], "value string").coalesce(1).write.text(
        f"{warehouse_root}/_published/{build_id}"
    )
    return spark.read.parquet(f"{published_build(spark, warehouse_root)}/mart_finance/ecl_summary")


def judge_published_builds(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Row counts and columns of all builds published under ``warehouse_root``, with anomalies flagged."""
    return monitoring.judge_builds(spark.read.parquet(f"{warehouse_root.rstrip('/')}/build_history"))


def monitor_builds(
    spark: SparkSession,
    landing_root: str,
    builds: Sequence[str] = ("2024-02", "2024-05", "2024-08", "2024-11", "2025-02"),
    history: str | None = None,
) -> DataFrame:
    """Replay the builds after the given panel deliveries, so that the monitor starts with a history.

    Each build sees the panel as delivered until then.  Replaying a build again replaces its entry.
    The payment rows of all builds are prepared once, each with the delivery that first brought it.
    """
    history = history or f"{new_run_folder(spark, 'builds')}/build_history"
    whole = LoanBook(spark, landing_root)
    panel = staging.stage_performance(deliveries.first_deliveries(whole.raw_panel), schemas.PANEL_PARTITION)
    payments = stored(wh.payment_rows(panel, whole.loans), "payments")
    for build in builds:
        book = LoanBook(spark, landing_root)
        book.adopt("loans", whole.loans)
        book.adopt("payments", payments.where(F.col(schemas.PANEL_PARTITION) <= build))
        monitoring.record_build(build, {"fct_payment": book.fct_payment, "ecl_summary": book.ecl_summary()}, history)
    return monitoring.judge_builds(spark.read.parquet(history))


LOAN_COLUMNS = [
    "loan_id",
    "borrower_id",
    "product_type",
    "origination_month",
    "principal_amount",
    "term_months",
    "interest_rate",
    "monthly_payment_amount",
    "credit_limit_amount",
    "score_band",
]


def published_book(spark: SparkSession, landing_root: str, warehouse_root: str) -> LoanBook:
    """A book whose warehouse tables are those of the newest published build.

    Only the parameter tables and the watchlist are read from ``landing_root``.
    The payment rows the marts need are the published payment fact joined
    once to the loan terms of the published loan dimension; each mart reads
    only the columns it uses from those files.
    """
    folder = published_build(spark, warehouse_root)
    if folder is None:
        raise LookupError(f"no published build under {warehouse_root}")

    def read(layer: str, name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{layer}/{name}")

    book = LoanBook(spark, landing_root)
    dim_loan = book.adopt("dim_loan", read("dwh", "dim_loan"))
    book.adopt("loans", dim_loan.select(*LOAN_COLUMNS))
    facts = book.adopt("fct_payment", read("dwh", "fct_payment"))
    terms = dim_loan.select(
        "loan_id",
        "origination_month",
        "credit_limit_amount",
        "principal_amount",
        "interest_rate",
        "term_months",
        "monthly_payment_amount",
        F.col("product_type").alias("loan_product_type"),
    )
    book.adopt("payments", facts.join(terms, "loan_id", "inner"))
    for name in (
        "fct_loan_origination",
        "dim_borrower_scd2",
        "fct_loan_state_event",
        "dim_loan_current_state",
        "fct_loan_lifecycle",
    ):
        book.adopt(name, read("dwh", name))
    book.adopt(("vintage_curve", "quarter", vocab.VINTAGE_MAX_MOB), read("mart_risk", "vintage_curve"))
    book.adopt(("prepayment_speed", "quarter"), read("mart_risk", "prepayment_speed"))
    return book


def refresh_ecl_marts(
    spark: SparkSession, landing_root: str, warehouse_root: str, discounting: bool = False
) -> DataFrame:
    """Recompute the ECL summary from the published warehouse and the current parameters.

    This is the refresh to run when only the ECL parameters, scenarios or
    watchlist change: the PD model, staging, EAD, LGD and the allowance are
    rebuilt from the published facts without touching the landing panel.
    """
    return published_book(spark, landing_root, warehouse_root).ecl_summary(discounting)
