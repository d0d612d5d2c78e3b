"""IFRS 9 expected credit loss: PD term structure, staging, EAD, LGD, scenarios.

Shape of the computation:

* The panel is reduced to a handful of numbers per segment (transition
  counts), in parallel, before any PD work happens.  The Markov recursion
  is then an array fold over one 5 x 5 matrix per segment, so 120 steps
  cost 120 small vector products per segment instead of 120 rounds of
  join and aggregate.
* Per-loan inputs (state, EAD, LGD, lifecycle) are all keyed by ``loan_id``
  and join on it; the PD table and the parameter tables are tiny and are
  joined by segment or product.
* Scenario rows come from a cross join with the scenario table.  Parameter and
  PD tables are read from Parquet, so Spark knows their size and broadcasts
  them as long as they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanlens.functions import columns as C
from loanlens.functions import vocab

SEGMENT = ["product_type", "score_band"]

def require_products(loans: DataFrame, params: DataFrame, table_name: str) -> DataFrame:
    """Attach a product parameter table; a loan whose product has no row raises at run time.

    The check sits on the parameter columns themselves, so it runs whenever
    a parameter value is used and cannot be pruned away.
    """
    value_cols = [c for c in params.columns if c != "product_type"]
    p = params.select(F.col("product_type").alias("_p_product"), *value_cols)
    joined = loans.join(p, loans["product_type"] == p["_p_product"], "left")
    missing = F.concat(F.lit(f"product missing from {table_name}: "), F.coalesce(F.col("product_type"), F.lit("NULL")))
    for c in value_cols:
        joined = joined.withColumn(
            c, F.when(F.col("_p_product").isNull(), F.raise_error(missing)).otherwise(F.col(c))
        )
    return joined.drop("_p_product")


# ------------------------------------------------------------------ PD model


def transition_matrix(observations: DataFrame, by: Sequence[str] = SEGMENT) -> DataFrame:
    """One-month transition probabilities per segment, pooled over periods.

    ``observations`` are one-month roll-rate observations.  Cells with no
    transitions are dropped; each segment gets ``default -> default`` = 1.
    ``by`` names the columns that make a segment.
    """
    live = observations.filter(F.col("from_bucket") != "default")
    counts = live.groupBy(*by, "from_bucket", "to_bucket").agg(
        F.sum("transition_loan_count").cast("long").alias("transition_count")
    )
    totals = counts.groupBy(*by, "from_bucket").agg(F.sum("transition_count").alias("_row_total"))
    cells = C.null_safe_join(counts, totals, [*by, "from_bucket"], "inner")
    cells = cells.filter(F.col("transition_count") > 0).select(
        *by,
        "from_bucket",
        "to_bucket",
        "transition_count",
        (F.col("transition_count") / F.col("_row_total")).cast("double").alias("probability"),
    )
    absorbing = observations.select(*by).distinct().select(
        *by,
        F.lit("default").alias("from_bucket"),
        F.lit("default").alias("to_bucket"),
        F.lit(0).cast("long").alias("transition_count"),
        F.lit(1.0).alias("probability"),
    )
    return cells.unionByName(absorbing)


def _matrix_column() -> F.Column:
    """5 x 5 array of transition probabilities, built from per-cell sums."""
    rows = []
    for fb in vocab.BUCKETS:
        row = []
        for tb in vocab.BUCKETS:
            hit = (F.col("from_bucket") == fb) & (F.col("to_bucket") == tb)
            row.append(F.coalesce(F.sum(F.when(hit, F.col("probability"))), F.lit(0.0)))
        rows.append(F.array(*row))
    return F.array(*rows)


def _fold_default_mass(matrix: F.Column, steps: int) -> F.Column:
    """Vector v with v[i] = P(in default after ``steps`` steps | start in bucket i).

    Starts from the default indicator and applies v <- M v ``steps`` times.
    """
    start = F.array(*[F.lit(1.0 if b == "default" else 0.0) for b in vocab.BUCKETS])

    def step(v, _):
        return F.transform(
            matrix,
            lambda row: F.aggregate(F.zip_with(row, v, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(int(steps))), start, step)


def delinquency_forecast(payments: DataFrame, matrix: DataFrame, months: int = 12) -> DataFrame:
    """Expected accounts and balances per segment and bucket as the open book rolls forward month by month.

    Each month moves them by the segment's transition probabilities; a bucket
    that was never seen to move on loses what stands in it.
    """
    newest = F.max_by(F.struct(*SEGMENT, "delinquency_bucket", "loan_status", "ending_balance_amount"), "months_on_book")
    open_loans = payments.groupBy("loan_id").agg(newest.alias("_now")).select("_now.*").where("loan_status = 'active'")
    within = [F.col("delinquency_bucket") == b for b in vocab.BUCKETS]
    balances = [F.coalesce(F.sum(F.when(w, F.col("ending_balance_amount"))), F.lit(0)).cast("double") for w in within]
    start = open_loans.groupBy(*SEGMENT).agg(
        F.array(*[F.count_if(w).cast("double") for w in within]).alias("accounts"), F.array(*balances).alias("balances")
    )
    moves = matrix.groupBy(*SEGMENT).agg(_matrix_column().alias("_m"))
    stays = [[float(a == b == "default") for b in vocab.BUCKETS] for a in vocab.BUCKETS]
    unseen = F.array(*[F.array(*[F.lit(p) for p in row]) for row in stays])
    joined = C.null_safe_join(start, moves, SEGMENT, "left").withColumn("_m", F.coalesce("_m", unseen))

    def month_by_month(first: str) -> F.Column:
        def step(done, _):
            held = F.element_at(done, -1)
            return F.concat(
                done,
                F.array(
                    F.array(
                        *[
                            sum((held[i] * F.col("_m")[i][j] for i in range(1, len(within))), held[0] * F.col("_m")[0][j])
                            for j in range(len(within))
                        ]
                    )
                ),
            )

        return F.aggregate(F.sequence(F.lit(1), F.lit(int(months))), F.array(F.col(first)), step)

    rolled = joined.select(*SEGMENT, month_by_month("accounts").alias("_a"), month_by_month("balances").alias("_b"))
    rolled = rolled.select(*SEGMENT, "_b", F.posexplode("_a").alias("months_ahead", "_accounts"))
    buckets = [
        F.struct(
            F.lit(name).alias("delinquency_bucket"),
            F.col("_accounts")[i].alias("expected_accounts"),
            F.col("_b")[F.col("months_ahead")][i].alias("expected_balance"),
        )
        for i, name in enumerate(vocab.BUCKETS)
    ]
    return rolled.select(*SEGMENT, "months_ahead", F.inline(F.array(*buckets)))


def markov_pd(
    matrix: DataFrame,
    horizon_short: int = vocab.PD_HORIZON_12M,
    horizon_long: int = vocab.PD_HORIZON_LIFETIME,
    by: Sequence[str] = SEGMENT,
) -> DataFrame:
    """PD within 12 and 120 monthly steps from each live bucket, per segment.

    Missing cells are 0, so mass entering a bucket with no observed exits is
    lost.  Starts whose unrounded short-horizon PD is 0 have no row.
    """
    per_segment = matrix.groupBy(*by).agg(_matrix_column().alias("_m"))
    folded = per_segment.select(
        *by,
        _fold_default_mass(F.col("_m"), horizon_short).alias("_v12"),
        _fold_default_mass(F.col("_m"), horizon_long).alias("_v120"),
    )
    starts = F.array(
        *[
            F.struct(F.lit(b).alias("from_bucket"), F.lit(i).alias("i"))
            for i, b in enumerate(vocab.LIVE_BUCKETS)
        ]
    )
    exploded = folded.select(*by, "_v12", "_v120", F.explode(starts).alias("_s"))
    idx = F.col("_s.i") + 1
    pd12 = F.element_at("_v12", idx)
    pd120 = F.element_at("_v120", idx)
    return exploded.filter(pd12 > 0).select(
        *by,
        F.col("_s.from_bucket").alias("from_bucket"),
        C.clamp(pd12).alias("pd_12_step"),
        C.clamp(pd120).alias("pd_120_step"),
    )


def vintage_lifetime_pd(curve: DataFrame) -> DataFrame:
    """Unweighted mean over cohorts of the CDR at each cohort's last uncensored MOB."""
    cell = ["origination_cohort_quarter", *SEGMENT]
    terminal = (
        curve.filter(~F.col("is_censored"))
        .groupBy(*cell)
        .agg(F.max_by("cumulative_default_rate", "months_on_book").alias("_cdr"))
    )
    return terminal.groupBy(*SEGMENT).agg(
        F.avg(F.col("_cdr").cast("double")).alias("vintage_lifetime_pd"),
        F.count("*").cast("long").alias("cohort_count"),
    )


def pd_term_structure(markov: DataFrame, vintage_pd: DataFrame) -> DataFrame:
    """12-month PD and lifetime PD = max(12-step, 120-step, vintage PD) per segment and bucket."""
    joined = C.null_safe_join(markov, vintage_pd.select(*SEGMENT, "vintage_lifetime_pd"), SEGMENT, "left")
    return joined.select(
        *SEGMENT,
        "from_bucket",
        F.col("pd_12_step").alias("pd_12m"),
        F.greatest(
            F.col("pd_12_step"), F.col("pd_120_step"), F.coalesce("vintage_lifetime_pd", F.lit(0.0))
        ).alias("pd_lifetime"),
    )


# ------------------------------------------------------------------ staging


def ifrs9_staging(
    state: DataFrame,
    loans: DataFrame,
    pd_terms: DataFrame,
    watchlist: DataFrame,
    multiple: float = vocab.SICR_PD_MULTIPLE,
    delta: float = vocab.SICR_PD_DELTA,
    origination_pd: DataFrame | None = None,
) -> DataFrame:
    """Stage 1, 2 or 3 for every account with history.

    Stage 3: 90+ or default bucket, or status defaulted / recovery_complete.
    Stage 2: 30 or 60 DPD, a relative or absolute rise of lifetime PD over
    origination PD, or the watchlist.  Origination PD is the segment's
    lifetime PD from ``current`` unless ``origination_pd`` (loan_id,
    origination_pd) supplies one per loan.
    """
    seg = loans.select("loan_id", *SEGMENT)
    base = C.join_accounts(state, seg)
    pd_now = pd_terms.select(
        *SEGMENT,
        F.col("from_bucket").alias("current_bucket"),
        F.col("pd_12m").alias("_pd12"),
        F.col("pd_lifetime").alias("_pdlt"),
    )
    # One row per segment and bucket.  ``pd_terms`` should be a stored table, so that
    # Spark sees how small it is and does not shuffle accounts on these few keys.
    base = C.null_safe_join(base, pd_now, SEGMENT + ["current_bucket"], "left")
    if origination_pd is None:
        pd_orig = pd_terms.filter(F.col("from_bucket") == "current").select(
            *SEGMENT, F.col("pd_lifetime").alias("_pdorig")
        )
        base = C.null_safe_join(base, pd_orig, SEGMENT, "left")
    else:
        base = base.join(
            origination_pd.select("loan_id", F.col("origination_pd").alias("_pdorig")), "loan_id", "left"
        )
    wl = watchlist.select("loan_id").distinct().withColumn("_wl", F.lit(True))
    base = base.join(wl, "loan_id", "left")

    lifetime = F.coalesce("_pdlt", F.lit(0.0))
    orig = F.coalesce("_pdorig", F.lit(0.0))
    watch = F.coalesce("_wl", F.lit(False))
    stage3 = F.col("current_bucket").isin("dpd_90_plus", "default") | F.col("current_status").isin(
        "defaulted", "recovery_complete"
    )
    stage2 = (
        F.col("current_bucket").isin("dpd_30", "dpd_60")
        | ((orig > 0) & (F.try_divide(lifetime, orig) > F.lit(float(multiple))))
        | ((lifetime - orig) > F.lit(float(delta)))
        | watch
    )
    stage = F.when(stage3, 3).when(stage2, 2).otherwise(1)
    return base.select(
        "loan_id",
        F.col("last_event_month").alias("as_of_date"),
        *SEGMENT,
        "current_bucket",
        "current_status",
        "is_terminal",
        watch.alias("is_watchlisted"),
        orig.alias("origination_pd"),
        F.coalesce("_pd12", F.lit(0.0)).alias("pd_12m"),
        lifetime.alias("pd_lifetime"),
        stage.cast("int").alias("ifrs9_stage"),
    )


# ----------------------------------------------------------------- EAD, LGD


def ead_by_loan(payments: DataFrame, ead_parameters: DataFrame) -> DataFrame:
    """Exposure at default from each loan's latest row, card CCF and later recoveries.

    One aggregate per loan gives the latest balance, the default month and
    the (few) non-zero recovery rows, so no second pass or join over the
    panel is needed to net recoveries dated after default.  Cards need a conversion
    factor; for other products, which convert nothing, it may be absent.
    """
    per_loan = payments.groupBy("loan_id").agg(
        F.max_by(
            F.struct("ending_balance_amount", "product_type", "credit_limit_amount"), "months_on_book"
        ).alias("_last"),
        F.min(F.when(F.col("delinquency_bucket") == "default", F.col("report_month"))).alias("_default_month"),
        F.collect_list(
            F.when(F.col("recovery_amount") != 0, F.struct("report_month", "recovery_amount"))
        ).alias("_recoveries"),
    )
    after_default = F.filter(
        "_recoveries", lambda r: F.col("_default_month").isNotNull() & (r["report_month"] > F.col("_default_month"))
    )
    recoveries = F.aggregate(
        after_default,
        F.lit(0).cast(DecimalType(18, 2)),
        lambda acc, r: (acc + r["recovery_amount"]).cast(DecimalType(18, 2)),
    )
    flat = per_loan.select(
        "loan_id",
        F.col("_last.product_type").alias("product_type"),
        F.col("_last.ending_balance_amount").alias("latest_balance"),
        F.col("_last.credit_limit_amount").alias("_limit"),
        recoveries.alias("post_default_recoveries"),
    )
    rates = ead_parameters.select("product_type", "ccf_rate", F.lit(True).alias("_listed"))
    card = F.coalesce(C.is_revolving("product_type"), F.lit(False))
    unlisted = F.raise_error(F.concat(F.lit("product missing from ecl_ead_parameters: "), "product_type"))
    rate = F.when(card & F.col("_listed").isNull(), unlisted).otherwise(F.col("ccf_rate"))
    joined = flat.join(rates, "product_type", "left").withColumn("ccf_rate", rate)
    undrawn = F.when(card, F.coalesce("_limit", F.lit(0)) - F.col("latest_balance")).cast(DecimalType(12, 2))
    converted = F.when(card, F.col("ccf_rate") * undrawn.cast("double")).otherwise(0.0)
    exposure = (
        F.col("latest_balance").cast("double") + converted - F.col("post_default_recoveries").cast("double")
    )
    return joined.select(
        "loan_id",
        "product_type",
        "latest_balance",
        undrawn.alias("undrawn_amount"),
        "ccf_rate",
        "post_default_recoveries",
        C.round_half_up(F.greatest(F.lit(0.0), exposure), 6, 18).alias("ead_amount"),
    )


def lgd_by_loan(loans: DataFrame, lgd_parameters: DataFrame) -> DataFrame:
    """Product LGD per loan, half up to 8 places; loans of unknown products are dropped."""
    p = lgd_parameters.select("product_type", "lgd_rate")
    return loans.select("loan_id", "product_type").join(p, "product_type", "inner").select(
        "loan_id", "product_type", C.round_half_up("lgd_rate", 8, 10).alias("lgd_rate")
    )


# ------------------------------------------------------------ ECL per loan


def discount_factor(
    stage: F.Column,
    rate: F.Column,
    term: F.Column,
    months_on_book: F.Column,
    enabled: bool = False,
) -> F.Column:
    """1 when off; else 1 / (1 + rate/12)^n with the base rounded to 8 places.

    n is 6 in Stage 1, otherwise max(1, term - MOB) / 2; a loan without a
    term, as most cards are, counts with a behavioural one of 24 months.
    """
    if not enabled:
        return F.lit(1.0)
    base = C.round_half_up(F.lit(1.0) + rate / F.lit(12.0), 8, 10).cast("double")
    remaining = F.greatest(
        F.lit(1), F.coalesce(term, F.lit(vocab.CARD_BEHAVIOURAL_TERM_MONTHS)) - months_on_book
    ).cast("double") / F.lit(2.0)
    n = F.when(stage == 1, F.lit(float(vocab.STAGE1_DISCOUNT_MONTHS))).otherwise(remaining)
    return F.lit(1.0) / F.pow(base, n)


COMPONENT_COLUMNS = [
    "loan_id",
    "scenario_name",
    "as_of_date",
    "ifrs9_stage",
    "pd_horizon",
    "scenario_weight",
    "pd_rate",
    "lgd_rate",
    "ead_amount",
    "discount_factor",
    "ecl_amount",
    "is_terminal",
]


def ecl_component_rows(
    staged: DataFrame,
    lgd: DataFrame,
    ead: DataFrame,
    lifecycle: DataFrame,
    loans: DataFrame,
    scenarios: DataFrame,
    discounting: bool = False,
) -> DataFrame:
    """Per loan and scenario ECL, keeping the segment for the summary."""
    last = lifecycle.select("loan_id", "final_status", "final_ending_balance", "total_months_on_book")
    per_loan = C.join_accounts(staged, lgd.select("loan_id", F.col("lgd_rate").alias("_lgd")))
    per_loan = C.join_accounts(per_loan, ead.select("loan_id", "ead_amount"))
    per_loan = C.join_accounts(per_loan, last, how="left")
    per_loan = C.join_accounts(per_loan, loans.select("loan_id", "interest_rate", "term_months"), how="left")
    sc = scenarios.select("scenario_name", "scenario_weight", "pd_scalar", "lgd_scalar")
    grid = per_loan.crossJoin(sc)
    stage = F.col("ifrs9_stage")
    pd_raw = (
        F.when(stage == 3, F.lit(1.0))
        .when(stage == 2, C.clamp(F.col("pd_lifetime") * F.col("pd_scalar")))
        .otherwise(C.clamp(F.col("pd_12m") * F.col("pd_scalar")))
    )
    pd_rate = C.round_half_up(pd_raw, 8, 10)
    lgd_rate = C.round_half_up(C.clamp(F.col("_lgd").cast("double") * F.col("lgd_scalar")), 8, 10)
    df = C.round_half_up(
        discount_factor(stage, F.col("interest_rate"), F.col("term_months"), F.col("total_months_on_book"), discounting),
        8,
        10,
    )
    paid_off_zero = (F.col("final_status") == "paid_off") & (F.col("final_ending_balance") == 0)
    rows = grid.select(
        "loan_id",
        "scenario_name",
        "as_of_date",
        "ifrs9_stage",
        F.when(stage == 1, F.lit("12m")).otherwise(F.lit("lifetime")).alias("pd_horizon"),
        C.round_half_up("scenario_weight", 8, 10).alias("scenario_weight"),
        pd_rate.alias("pd_rate"),
        lgd_rate.alias("lgd_rate"),
        "ead_amount",
        df.alias("discount_factor"),
        F.coalesce(paid_off_zero, F.lit(False)).alias("_zero"),
        "is_terminal",
        *SEGMENT,
    )
    ecl = F.when(F.col("_zero"), F.lit(0).cast(DecimalType(18, 6))).otherwise(
        F.round(F.col("pd_rate") * F.col("lgd_rate") * F.col("ead_amount") * F.col("discount_factor"), 6)
    ).cast(DecimalType(18, 6))
    return rows.withColumn("ecl_amount", ecl).select(*COMPONENT_COLUMNS, *SEGMENT)


def allowance_rows(component_rows: DataFrame) -> DataFrame:
    """Scenario rows plus one probability-weighted row per loan (segment kept).

    The weighted ECL is the weighted sum of scenario ECLs, not the product
    of weighted factors.  A loan's few scenario rows are gathered, so that the
    chain behind them is planned once.
    """
    def wsum(c: str, scale: int, precision: int):
        return F.round(F.sum(F.col("scenario_weight") * F.col(c)), scale).cast(DecimalType(precision, scale))

    columns = [*COMPONENT_COLUMNS, *SEGMENT]
    loans = component_rows.groupBy("loan_id").agg(
        F.collect_list(F.struct(*columns)).alias("_scenarios"),
        F.first("as_of_date").alias("as_of_date"),
        F.first("ifrs9_stage").alias("ifrs9_stage"),
        F.first("pd_horizon").alias("pd_horizon"),
        wsum("pd_rate", 8, 10).alias("pd_rate"),
        wsum("lgd_rate", 8, 10).alias("lgd_rate"),
        F.first("ead_amount").alias("ead_amount"),
        wsum("discount_factor", 8, 10).alias("discount_factor"),
        wsum("ecl_amount", 6, 18).alias("ecl_amount"),
        F.first("is_terminal").alias("is_terminal"),
        F.first("product_type").alias("product_type"),
        F.first("score_band").alias("score_band"),
        F.lit(vocab.WEIGHTED_SCENARIO).alias("scenario_name"),
        F.lit(1).cast(DecimalType(10, 8)).alias("scenario_weight"),
    )
    return loans.select(F.inline(F.concat("_scenarios", F.array(F.struct(*columns)))))


def ecl_summary(allowance: DataFrame) -> DataFrame:
    """Loans, exposure, allowance and coverage by date, segment, stage and scenario."""
    keys = ["as_of_date", *SEGMENT, "ifrs9_stage", "scenario_name"]
    agg = allowance.groupBy(*keys).agg(
        F.count("*").cast("long").alias("loan_count"),
        F.sum("ead_amount").alias("_ead"),
        F.sum("ecl_amount").alias("_ecl"),
    )
    return agg.select(
        *keys,
        "loan_count",
        F.col("_ead").cast(DecimalType(18, 6)).alias("total_ead_amount"),
        F.col("_ecl").cast(DecimalType(18, 6)).alias("total_ecl_amount"),
        C.round_half_up(C.safe_ratio("_ecl", "_ead"), 6, 10).alias("coverage_rate"),
    )


def reserves_by_product(allowance: DataFrame, lgd_parameters: DataFrame, ead_parameters: DataFrame) -> DataFrame:
    """Probability-weighted exposure and allowance per product, beside its parameters and their source notes."""
    totals = allowance.where(F.col("scenario_name") == vocab.WEIGHTED_SCENARIO).groupBy("product_type").agg(
        F.count("*").alias("loan_count"),
        F.sum("ead_amount").cast(DecimalType(28, 6)).alias("total_ead_amount"),
        F.sum("ecl_amount").cast(DecimalType(28, 6)).alias("total_ecl_amount"),
    )
    coverage = C.round_half_up(C.safe_ratio("total_ecl_amount", "total_ead_amount"), 6, 10)
    return (
        totals.withColumn("coverage_rate", coverage)
        .join(lgd_parameters.select("product_type", "lgd_rate", "lgd_source_note"), "product_type", "left")
        .join(ead_parameters.select("product_type", "ccf_rate", "ccf_source_note"), "product_type", "left")
    )
