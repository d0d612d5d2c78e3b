"""Data-quality checks, gates, monitors and credit invariants.

A check returns its violating rows, so an empty result means it passes;
the report-style checks (``check_not_null``, the gates) return one row per
item with a ``passed`` flag.  Checks scan each table once and aggregate
with map-side combining; none collects rows to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.functions import columns as C
from loanlens.functions import vocab
from loanlens.sources import schemas

# Columns the landing contract declares required.
REQUIRED_COLUMNS = {
    "borrowers": ["borrower_id", "age_band", "income_band", "region", "score_band", "credit_score"],
    "loans": ["loan_id", "borrower_id", "product_type", "origination_month", "interest_rate", "score_band"],
    "monthly_performance": [f.name for f in schemas.MONTHLY_PERFORMANCE.fields if f.name != "utilization_rate"],
}

# Keys that must be unique per table.
UNIQUE_KEYS = {
    "borrowers": ["borrower_id"],
    "loans": ["loan_id"],
    "monthly_performance": ["loan_id", "period"],
}

# Accepted values of each categorical column.
ACCEPTED_VALUES = {
    "borrowers": {
        "age_band": vocab.AGE_BANDS,
        "income_band": vocab.INCOME_BANDS,
        "region": vocab.REGIONS,
        "score_band": vocab.SCORE_BANDS,
    },
    "loans": {"product_type": vocab.PRODUCTS, "score_band": vocab.SCORE_BANDS},
    "monthly_performance": {
        "product_type": vocab.PRODUCTS,
        "delinquency_bucket": vocab.BUCKETS,
        "loan_status": vocab.STATUSES,
    },
}

SEGMENT = ["product_type", "score_band"]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _broken_rules(df: DataFrame, rules: Sequence[tuple[str, F.Column]], *columns: str) -> DataFrame:
    """``columns`` and the rule's name for each rule that a row breaks, in one pass over ``df``."""
    names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))
    return df.select(*columns, F.explode(names).alias("rule"))


# ------------------------------------------------------------ column tests


def check_not_null(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """NULL counts of required columns, one row per (table, column); one scan per table."""
    parts = []
    for table, cols in required.items():
        if table not in tables:
            continue
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
        parts.append(
            counts.select(F.explode(pairs).alias("p")).select(
                F.lit(table).alias("table_name"),
                F.col("p.column_name").alias("column_name"),
                F.col("p.null_count").cast("long").alias("null_count"),
                (F.col("p.null_count") == 0).alias("passed"),
            )
        )
    return _union(parts)


def check_unique(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = UNIQUE_KEYS) -> DataFrame:
    """Key values stored more than once, with their row counts."""
    parts = []
    for table, cols in keys.items():
        if table not in tables:
            continue
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in cols]) if len(cols) > 1 else F.col(cols[0]).cast("string")
        parts.append(
            tables[table]
            .groupBy(key.alias("key_value"))
            .agg(F.count("*").cast("long").alias("row_count"))
            .filter(F.col("row_count") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "row_count")
        )
    return _union(parts)


def check_accepted_values(
    tables: Mapping[str, DataFrame], accepted: Mapping[str, Mapping[str, Sequence[str]]] = ACCEPTED_VALUES
) -> DataFrame:
    """Non-NULL values outside each column's list (exact match), with row counts."""
    parts = []
    for table, spec in accepted.items():
        if table not in tables:
            continue
        bad = F.array(
            *[
                F.when(
                    F.col(c).isNotNull() & ~F.col(c).isin(*vals),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
                )
                for c, vals in spec.items()
            ]
        )
        parts.append(
            tables[table]
            .select(F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("b"))
            .groupBy(F.col("b.column_name").alias("column_name"), F.col("b.value").alias("value"))
            .agg(F.count("*").cast("long").alias("row_count"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count")
        )
    return _union(parts)


def relationship_orphans(child: DataFrame, col: str, parent: DataFrame, key: str, relation: str) -> DataFrame:
    """Non-NULL foreign keys with no parent row, with the child rows carrying each."""
    counts = child.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value")).agg(
        F.count("*").cast("long").alias("child_row_count")
    )
    parents = parent.select(F.col(key).alias("key_value")).distinct()
    return C.join_accounts(counts, parents, "key_value", "left_anti").select(
        F.lit(relation).alias("relation"), "key_value", "child_row_count"
    )


def check_relationship(borrowers: DataFrame, loans: DataFrame, panel: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Orphans of loans -> borrowers, panel -> loans and watchlist -> loans."""
    return _union(
        [
            relationship_orphans(loans, "borrower_id", borrowers, "borrower_id", "loans.borrower_id->borrowers.borrower_id"),
            relationship_orphans(panel, "loan_id", loans, "loan_id", "monthly_performance.loan_id->loans.loan_id"),
            relationship_orphans(watchlist, "loan_id", loans, "loan_id", "ecl_watchlist.loan_id->loans.loan_id"),
        ]
    )


def schema_rows(spark: SparkSession, schemas_by_table: Mapping[str, StructType]) -> DataFrame:
    """(table_name, column_name, type) rows of a set of schemas."""
    rows = [
        (t, f.name, f.dataType.simpleString(), i)
        for t, s in schemas_by_table.items()
        for i, f in enumerate(s.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, type string, position int")


def check_contract(spark: SparkSession, stored: Mapping[str, StructType], contracts: Mapping[str, StructType] = schemas.LANDING) -> DataFrame:
    """Columns missing, extra or of another type than the declared contract."""
    exp = schema_rows(spark, {t: contracts[t] for t in stored if t in contracts}).select(
        "table_name", "column_name", F.col("type").alias("expected_type")
    )
    act = schema_rows(spark, {t: s for t, s in stored.items() if t in contracts}).select(
        "table_name", "column_name", F.col("type").alias("actual_type")
    )
    j = exp.join(act, ["table_name", "column_name"], "full_outer")
    return j.filter(~F.col("expected_type").eqNullSafe(F.col("actual_type"))).select(
        "table_name", "column_name", "expected_type", "actual_type"
    )


def schema_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between two (table_name, column_name, type) snapshots."""
    p = previous.select("table_name", "column_name", F.col("type").alias("previous_type"))
    c = current.select("table_name", "column_name", F.col("type").alias("current_type"))
    j = p.join(c, ["table_name", "column_name"], "full_outer")
    change = (
        F.when(F.col("previous_type").isNull(), F.lit("added"))
        .when(F.col("current_type").isNull(), F.lit("removed"))
        .otherwise(F.lit("retyped"))
    )
    return j.filter(~F.col("previous_type").eqNullSafe(F.col("current_type"))).select(
        "table_name", "column_name", change.alias("change"), "previous_type", "current_type"
    )


def validate_parameters(scenarios: DataFrame, lgd: DataFrame, ccf: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Weights must sum to 1 within ``tolerance``; LGD and CCF rates must lie in [0, 1]."""
    weights = scenarios.agg(F.sum("scenario_weight").alias("value")).filter(
        F.col("value").isNull() | (F.abs(F.col("value") - F.lit(1.0)) > F.lit(tolerance))
    ).select(F.lit("weight_sum").alias("check_name"), F.lit("all").alias("item"), F.col("value").cast("double"))

    def out_of_range(df: DataFrame, col: str, name: str) -> DataFrame:
        v = F.col(col)
        return df.filter(v.isNull() | (v < 0) | (v > 1)).select(
            F.lit(name).alias("check_name"), F.col("product_type").alias("item"), v.cast("double").alias("value")
        )

    return _union([weights, out_of_range(lgd, "lgd_rate", "lgd_range"), out_of_range(ccf, "ccf_rate", "ccf_range")])


# ------------------------------------------------------------------- gates


def gate_stage_ecl_positive(summary: DataFrame, stages: Sequence[int] = (1, 2)) -> DataFrame:
    """For each stage, the smallest per-scenario ECL total must be above 0; a missing stage fails."""
    per = (
        summary.filter(F.col("scenario_name") != vocab.WEIGHTED_SCENARIO)
        .groupBy("ifrs9_stage", "scenario_name")
        .agg(F.sum("total_ecl_amount").alias("_t"))
        .groupBy("ifrs9_stage")
        .agg(F.min("_t").cast("decimal(28,6)").alias("min_scenario_ecl"))
    )
    wanted = summary.sparkSession.createDataFrame([(int(s),) for s in stages], "ifrs9_stage int")
    return wanted.join(per, "ifrs9_stage", "left").select(
        "ifrs9_stage",
        "min_scenario_ecl",
        F.coalesce(F.col("min_scenario_ecl") > 0, F.lit(False)).alias("passed"),
        F.lit("blocking").alias("severity"),
    )


def gate_referential_integrity(facts: Mapping[str, DataFrame], dim_loan: DataFrame) -> DataFrame:
    """Orphan rows of each fact against the loan dimension."""
    keys = dim_loan.select("loan_id").distinct()
    parts = [
        C.join_accounts(df.select("loan_id"), keys, how="left_anti").agg(F.count("*").cast("long").alias("orphan_count")).select(
            F.lit(name).alias("table_name"), "orphan_count"
        )
        for name, df in facts.items()
    ]
    return _union(parts).select(
        "table_name", "orphan_count", (F.col("orphan_count") == 0).alias("passed"), F.lit("blocking").alias("severity")
    )


def gate_row_count(loans: DataFrame, low: int = 20_000, high: int = 120_000) -> DataFrame:
    """Distinct loans must lie in the inclusive band [low, high]; a warning."""
    return loans.agg(F.count_distinct("loan_id").cast("long").alias("row_count")).select(
        "row_count",
        F.lit(int(low)).cast("long").alias("low"),
        F.lit(int(high)).cast("long").alias("high"),
        F.col("row_count").between(int(low), int(high)).alias("passed"),
        F.lit("warn").alias("severity"),
    )


def volume_anomalies(panel: DataFrame, time_col: str = "report_month", min_history: int = 3, threshold: float = 3.0) -> DataFrame:
    """Report months whose stored row count is unusual against all earlier months.

    Counts per month are tiny (one row per month), so the trailing statistics
    use an unpartitioned window over the monthly counts only.
    """
    counts = panel.groupBy(F.col(time_col).alias("report_month")).agg(F.count("*").cast("long").alias("row_count"))
    w = Window.orderBy("report_month").rowsBetween(Window.unboundedPreceding, -1)
    stats = counts.select(
        "report_month",
        "row_count",
        F.count("row_count").over(w).alias("_n"),
        F.avg("row_count").over(w).alias("_mean"),
        F.stddev_samp("row_count").over(w).alias("_sd"),
    )
    enough = F.col("_n") >= int(min_history)
    mean = F.when(enough, F.col("_mean"))
    sd = F.when(enough, F.col("_sd"))
    z = F.when(enough & (F.col("_sd") != 0), (F.col("row_count") - F.col("_mean")) / F.col("_sd"))
    return stats.select(
        "report_month",
        "row_count",
        mean.alias("trailing_mean"),
        sd.alias("trailing_sd"),
        z.alias("z_score"),
        F.coalesce(F.abs(z) > F.lit(float(threshold)), F.lit(False)).alias("is_anomaly"),
    )


# -------------------------------------------------------- credit invariants


def check_score_bands(borrowers: DataFrame) -> DataFrame:
    """Borrowers whose stored score band is not that of their credit score, with the band it should be.

    A score outside all bands has none, and is reported too.
    """
    expected = C.score_band("credit_score")
    return borrowers.where(~F.col("score_band").eqNullSafe(expected) | expected.isNull()).select(
        "borrower_id", F.col("credit_score").cast("int").alias("credit_score"), "score_band", expected.alias("expected_band")
    )


def _once(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """One of the rows that are equal in ``key``; all rows if no key is given."""
    return rows.dropDuplicates(list(key)) if key else rows


def check_product_fields(loans: DataFrame, panel: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Cards carry a limit only; instalment loans principal, term and payment, no limit.

    If ``panel`` may hold copies of a row, name the columns that tell rows apart in ``key``.  Copies
    are dropped among the rows found, so the panel itself is not shuffled.
    """
    card = F.col("product_type") == "credit_card"
    has_p = F.col("principal_amount").isNotNull()
    has_t = F.col("term_months").isNotNull()
    has_m = F.col("monthly_payment_amount").isNotNull()
    has_l = F.col("credit_limit_amount").isNotNull()
    bad_loan = F.when(card, has_p | has_t | has_m | ~has_l).otherwise(~has_p | ~has_t | ~has_m | has_l)
    a = loans.filter(bad_loan).select(
        F.lit("loans").alias("source"), "loan_id", F.lit(None).cast("int").alias("period"), "product_type"
    )
    util = F.col("utilization_rate").isNotNull()
    b = _once(panel.filter(F.when(card, ~util).otherwise(util)), key).select(
        F.lit("monthly_performance").alias("source"),
        "loan_id",
        F.col("months_on_book").cast("int").alias("period"),
        "product_type",
    )
    return a.unionByName(b)


def check_current_state(state: DataFrame, payments: DataFrame) -> DataFrame:
    """Accounts whose event-derived state differs from their latest panel row."""
    last = payments.groupBy("loan_id").agg(
        F.max_by(F.struct("delinquency_bucket", "loan_status"), "months_on_book").alias("_l")
    )
    j = C.join_accounts(state, last)
    diff = ~F.col("current_bucket").eqNullSafe(F.col("_l.delinquency_bucket")) | ~F.col("current_status").eqNullSafe(
        F.col("_l.loan_status")
    )
    return j.filter(diff).select(
        "loan_id",
        F.col("current_bucket").alias("event_bucket"),
        F.col("current_status").alias("event_status"),
        F.col("_l.delinquency_bucket").alias("panel_bucket"),
        F.col("_l.loan_status").alias("panel_status"),
    )


def check_milestone_order(lifecycle: DataFrame) -> DataFrame:
    """Lifecycles whose 30/60/90/default milestones have gaps or run out of order."""
    ms = ["first_dpd30_month", "first_dpd60_month", "first_dpd90_month", "default_month"]
    bad = F.lit(False)
    for i, later in enumerate(ms):
        for earlier in ms[:i]:
            gap = F.col(later).isNotNull() & F.col(earlier).isNull()
            order = F.col(later).isNotNull() & F.col(earlier).isNotNull() & (F.col(later) < F.col(earlier))
            bad = bad | gap | order
    return lifecycle.filter(bad).select("loan_id", *ms)


def check_payment_rows(payments: DataFrame) -> DataFrame:
    """Negative closing balances, and rows both paid in full and missed while something was due."""
    rules = [
        ("negative_balance", F.col("ending_balance_amount") < 0),
        ("paid_and_missed", (F.col("scheduled_payment_amount") > 0) & F.col("is_paid_in_full") & F.col("is_missed_payment")),
    ]
    found = _broken_rules(payments, rules, "loan_id", "months_on_book", "ending_balance_amount")
    return found.select("loan_id", "months_on_book", "rule", "ending_balance_amount")


def check_principal_reconciliation(payments: DataFrame, originations: DataFrame, lifecycle: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Closed instalment loans whose principal paid plus written off misses the principal."""
    closed = lifecycle.filter(F.col("is_terminal")).select("loan_id")
    loans = originations.filter(C.is_amortizing("product_type") & F.col("principal_amount").isNotNull()).select(
        "loan_id", "principal_amount"
    )
    loans = C.join_accounts(loans, closed, how="left_semi")
    sums = payments.groupBy("loan_id").agg(
        F.sum("principal_paid_amount").cast("decimal(18,2)").alias("principal_paid"),
        F.sum("principal_writeoff_amount").cast("decimal(18,2)").alias("written_off"),
    )
    j = C.join_accounts(loans, sums)
    diff = (F.col("principal_paid") + F.col("written_off") - F.col("principal_amount")).cast("decimal(18,2)")
    return j.select("loan_id", "principal_amount", "principal_paid", "written_off", diff.alias("difference")).filter(
        F.abs(F.col("difference")) > F.lit(tolerance)
    )


def check_balance_identity(panel: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Rows breaking ending = beginning + draw + interest charged - interest paid - principal paid - write-off.

    ``key`` is that of :func:`check_product_fields`.
    """
    expected = (
        F.col("beginning_balance_amount")
        + F.col("draw_amount")
        + F.col("interest_charged_amount")
        - F.col("interest_paid_amount")
        - F.col("principal_paid_amount")
        - F.col("principal_writeoff_amount")
    )
    diff = (F.col("ending_balance_amount") - expected).cast("decimal(14,2)")
    return _once(panel.filter(diff != 0), key).select(
        "loan_id", F.col("months_on_book").cast("int").alias("period"), diff.alias("difference")
    )


def check_scd2(dim_borrower: DataFrame) -> DataFrame:
    """Borrowers without exactly one current row; non-rising valid_from; broken valid_to chain."""
    borrower = Window.partitionBy("borrower_id")
    w = borrower.orderBy("version_number")
    first, previous = F.row_number().over(w) == 1, F.lag("_valid_from").over(w)
    following = F.lead(F.struct("_valid_from")).over(w)
    rules = [
        ("current_count", first & (F.count_if("_is_current").over(borrower) != 1)),
        ("valid_from", previous.isNotNull() & F.coalesce(F.col("_valid_from") <= previous, F.lit(True))),
        ("valid_to", following.isNotNull() & ~F.col("_valid_to").eqNullSafe(following["_valid_from"])),
    ]
    judged = dim_borrower.select("borrower_id", "version_number", *[broken.alias(f"_{name}") for name, broken in rules])
    found = _broken_rules(judged, [(name, F.col(f"_{name}")) for name, _ in rules], "borrower_id", "version_number")
    version = F.when(F.col("rule") != "current_count", F.col("version_number"))
    return found.select("borrower_id", "rule", version.alias("version_number"))


def check_legal_transitions(events: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Delinquency transitions outside the twelve legal bucket moves."""
    spark = spark or events.sparkSession
    legal = F.broadcast(spark.createDataFrame(list(vocab.LEGAL_TRANSITIONS), "from_bucket string, to_bucket string"))
    moves = events.filter(F.col("event_type") == "delinquency_transition").select(
        "loan_id", "months_on_book", "from_bucket", "to_bucket"
    )
    return C.null_safe_join(moves, legal, ["from_bucket", "to_bucket"], "left_anti")


def check_roll_rates(matrix: DataFrame) -> DataFrame:
    """Cells whose counts do not sum to at-risk, negative diagonals, NULL from buckets."""
    cell = SEGMENT + ["observation_period", "from_bucket"]
    moved = F.sum("transition_loan_count").over(Window.partitionBy(*cell))
    most = F.max("at_risk_loan_count").over(Window.partitionBy(*cell))
    least = F.min("at_risk_loan_count").over(Window.partitionBy(*cell))
    first = F.row_number().over(Window.partitionBy(*cell).orderBy("to_bucket")) == 1
    judged = matrix.select(*cell, "to_bucket", "transition_loan_count", (first & ((moved != most) | (most != least))).alias("_sum"))
    rules = [
        ("sum", F.col("_sum")),
        ("negative_diagonal", (F.col("from_bucket") == F.col("to_bucket")) & (F.col("transition_loan_count") < 0)),
        ("null_from", F.col("from_bucket").isNull()),
    ]
    found = _broken_rules(judged, rules, *cell, "to_bucket")
    return found.select("rule", *cell, F.when(F.col("rule") != "sum", F.col("to_bucket")).alias("to_bucket"))


VINTAGE_CELL = ["origination_cohort_quarter", *SEGMENT]


def check_vintage_monotonic(curve: DataFrame) -> DataFrame:
    """Rows where cumulative defaults or prepayments fall from the previous MOB."""
    w = Window.partitionBy(*VINTAGE_CELL).orderBy("months_on_book")
    lagged = curve.select(
        *VINTAGE_CELL,
        "months_on_book",
        "cumulative_default_count",
        "cumulative_prepayment_count",
        F.lag("cumulative_default_count").over(w).alias("_pd"),
        F.lag("cumulative_prepayment_count").over(w).alias("_pp"),
    )
    rules = [
        ("defaults", F.col("cumulative_default_count") < F.col("_pd")),
        ("prepayments", F.col("cumulative_prepayment_count") < F.col("_pp")),
    ]
    return _broken_rules(lagged, rules, *VINTAGE_CELL, "months_on_book")


def check_vintage_bounds(curve: DataFrame) -> DataFrame:
    """Negative survivor or at-risk counts, or a prepayment rate outside [0, 1]."""
    rate = F.col("cumulative_prepayment_rate")
    rules = [
        ("survivors", F.col("surviving_non_defaulted_count") < 0),
        ("at_risk", F.col("loans_at_risk_count") < 0),
        ("prepayment_rate", rate.isNotNull() & ((rate < 0) | (rate > 1))),
    ]
    return _broken_rules(curve, rules, *VINTAGE_CELL, "months_on_book")


def check_prepayment_bounds(speed: DataFrame) -> DataFrame:
    """SMM or CPR outside [0, 1], a missing CPR, or CPR off its formula by more than 1e-5."""
    smm = F.col("smm_rate")
    cpr = F.col("cpr_rate")
    formula = F.lit(1.0) - F.pow(F.lit(1.0) - smm.cast("double"), F.lit(12.0))
    rules = [
        ("smm_range", smm.isNotNull() & ((smm < 0) | (smm > 1))),
        ("cpr_range", (cpr.isNotNull() & ((cpr < 0) | (cpr > 1))) | (cpr.isNull() & smm.isNotNull())),
        ("cpr_formula", (smm > F.lit(0.001)) & (F.abs(cpr.cast("double") - formula) > F.lit(1e-5))),
    ]
    keys = ["origination_cohort_quarter", "product_type", "months_on_book"]
    return _broken_rules(speed, rules, *keys)


def check_ecl_bounds(allowance: DataFrame) -> DataFrame:
    """Negative ECL, stage outside 1-3; on scenario rows ECL above EAD or PD outside [0, 1]."""
    scenario = F.col("scenario_name") != vocab.WEIGHTED_SCENARIO
    rules = [
        ("negative_ecl", F.col("ecl_amount") < 0),
        ("stage", ~F.col("ifrs9_stage").isin(1, 2, 3) | F.col("ifrs9_stage").isNull()),
        ("ecl_above_ead", scenario & (F.col("ecl_amount") > F.col("ead_amount"))),
        ("pd_range", scenario & ((F.col("pd_rate") < 0) | (F.col("pd_rate") > 1))),
    ]
    return _broken_rules(allowance, rules, "loan_id", "scenario_name")


def check_stage_horizon(allowance: DataFrame) -> DataFrame:
    """PD horizon inconsistent with the stage, or Stage 3 PD not 1."""
    stage = F.col("ifrs9_stage")
    horizon = F.when(stage == 1, F.col("pd_horizon") != "12m").otherwise(F.col("pd_horizon") != "lifetime")
    rules = [
        ("horizon", horizon),
        ("stage3_pd", (stage == 3) & (F.abs(F.col("pd_rate") - F.lit(1)) > F.lit(1e-4))),
    ]
    return _broken_rules(allowance, rules, "loan_id", "scenario_name")


def check_sicr(staging: DataFrame, multiple: float = vocab.SICR_PD_MULTIPLE) -> DataFrame:
    """Stage 1 accounts that are 30 or 60 DPD or above the PD multiple."""
    s1 = staging.filter(F.col("ifrs9_stage") == 1)
    rules = [
        ("dpd30", F.col("current_bucket") == "dpd_30"),
        ("dpd60", F.col("current_bucket") == "dpd_60"),
        (
            "pd_multiple",
            (F.col("origination_pd") > 0) & ((F.col("pd_lifetime") / F.col("origination_pd")) > F.lit(float(multiple))),
        ),
    ]
    return _broken_rules(s1, rules, "loan_id")


def check_origination_pd(staging: DataFrame, pd_terms: DataFrame) -> DataFrame:
    """Live accounts in segments with a positive PD that lack a PD from ``current``."""
    positive = pd_terms.filter(F.col("pd_lifetime") > 0).select(*SEGMENT).distinct()
    has_current = pd_terms.filter(F.col("from_bucket") == "current").select(*SEGMENT).distinct()
    live = staging.filter(F.col("is_terminal") == F.lit(False)).select("loan_id", *SEGMENT)
    live = C.null_safe_join(live, positive, SEGMENT, "left_semi")
    return C.null_safe_join(live, has_current, SEGMENT, "left_anti").select("loan_id", *SEGMENT)


def check_weighted_ecl(allowance: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Loans whose weighted ECL differs from the weight-times-ECL sum of its scenario rows."""
    weighted = F.col("scenario_name") == vocab.WEIGHTED_SCENARIO
    per = allowance.groupBy("loan_id").agg(
        F.max(F.when(weighted, F.col("ecl_amount"))).cast("decimal(18,6)").alias("weighted_ecl"),
        F.sum(F.when(~weighted, F.col("scenario_weight") * F.col("ecl_amount"))).cast("decimal(28,6)").alias("expected_ecl"),
    )
    return per.filter(
        F.col("weighted_ecl").isNull() | (F.abs(F.col("weighted_ecl") - F.col("expected_ecl")) > F.lit(tolerance))
    ).select("loan_id", "weighted_ecl", "expected_ecl")


# ------------------------------------------------------------------ report

BLOCKING = ("gate_stage_ecl_positive", "gate_referential_integrity")
WARNING = ("gate_row_count", "volume_anomalies", "schema_changes")


def severity_of(name: str) -> str:
    if name in BLOCKING:
        return "blocking"
    if name in WARNING:
        return "warn"
    return "error"


def violation_flag(df: DataFrame):
    """Rows counting as violations: failed report rows, anomalies, or every row of a plain check."""
    if "passed" in df.columns:
        return ~F.coalesce(F.col("passed"), F.lit(False))
    if "is_anomaly" in df.columns:
        return F.coalesce(F.col("is_anomaly"), F.lit(False))
    return F.lit(True)


def quality_report(checks: Mapping[str, DataFrame], run_at: _dt.datetime | None = None) -> DataFrame:
    """One row per check: violation count, pass flag, severity and run time, as one plan."""
    ts = run_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    parts = [
        df.agg(F.count_if(violation_flag(df)).cast("long").alias("violation_count")).select(
            F.lit(name).alias("check_name"),
            F.lit(severity_of(name)).alias("severity"),
            "violation_count",
            (F.col("violation_count") == 0).alias("passed"),
            F.lit(ts).cast("timestamp").alias("run_at"),
        )
        for name, df in checks.items()
    ]
    return _union(parts)


def append_history(report: DataFrame, path: str) -> None:
    """Append a report to the kept results history (earlier rows are never rewritten)."""
    report.write.mode("append").parquet(path)
