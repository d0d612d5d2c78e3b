"""ECL backtest: modelled ECL on past dates against realized 12-month loss.

The dates are data, not a loop: each payment row gets the range of dates
for which it is the loan's latest row, and is exploded into those dates in
the same pass.  One plan covers every date and nothing is collected.

The backtest mirrors the model only in part, on purpose: no scenarios, no
watchlist and no recovery netting; PDs come from the PD table passed in
(built on the full history, so it looks ahead); and a lifetime-horizon ECL
for Stage 2 is compared with 12-month loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanlens.functions import columns as C
from loanlens.functions import vocab
from loanlens.operators import risk
from loanlens.operators.ecl import markov_pd, require_products, transition_matrix

SEGMENT = ["product_type", "score_band"]


def portfolio_snapshots(payments: DataFrame, dates: Sequence[str] = vocab.BACKTEST_DATES) -> DataFrame:
    """Each loan's highest-MOB row with report_month on or before each date.

    A row is the latest one for date d when its report month is <= d and
    every higher-MOB row of the loan reports after d, i.e. d lies in
    [report_month, earliest report month of any later row).  That range
    comes from a running minimum over the loan's later rows, so the result
    is exact even when report months are out of order.
    """
    w = Window.partitionBy("loan_id").orderBy("months_on_book").rowsBetween(1, Window.unboundedFollowing)
    ranged = payments.select(
        "loan_id",
        "product_type",
        "score_band",
        "months_on_book",
        "report_month",
        "delinquency_bucket",
        "loan_status",
        "ending_balance_amount",
        "credit_limit_amount",
        F.min("report_month").over(w).alias("_next_month"),
    )
    in_range = F.filter(
        C.array_literal_dates(dates),
        lambda d: (d >= F.col("report_month")) & (F.col("_next_month").isNull() | (d < F.col("_next_month"))),
    )
    return ranged.select("*", F.explode(in_range).alias("snapshot_date")).select(
        "snapshot_date",
        "loan_id",
        "product_type",
        "score_band",
        "months_on_book",
        "report_month",
        "delinquency_bucket",
        "loan_status",
        "ending_balance_amount",
        "credit_limit_amount",
    )


def backtest_stage(bucket: F.Column, status: F.Column) -> F.Column:
    """Stage from bucket and status only."""
    return (
        F.when(bucket.isin("dpd_90_plus", "default") | status.isin("defaulted", "recovery_complete"), 3)
        .when(bucket.isin("dpd_30", "dpd_60"), 2)
        .otherwise(1)
        .cast("int")
    )


def modeled_ecl(
    snapshots: DataFrame,
    pd_terms: DataFrame,
    lgd_parameters: DataFrame,
    ead_parameters: DataFrame,
) -> DataFrame:
    """Modelled ECL = PD x LGD x EAD in doubles per snapshot.

    A product missing from the LGD or CCF table raises an error.
    """
    pds = pd_terms.select(
        *SEGMENT,
        F.col("from_bucket").alias("delinquency_bucket"),
        F.col("pd_12m").alias("_pd12"),
        F.col("pd_lifetime").alias("_pdlt"),
    )
    staged = snapshots.withColumn("stage", backtest_stage(F.col("delinquency_bucket"), F.col("loan_status")))
    staged = C.null_safe_join(staged, pds, SEGMENT + ["delinquency_bucket"], "left")
    staged = require_products(staged, lgd_parameters.select("product_type", "lgd_rate"), "ecl_lgd_parameters")
    staged = require_products(staged, ead_parameters.select("product_type", "ccf_rate"), "ecl_ead_parameters")
    bal = F.col("ending_balance_amount").cast("double")
    limit = F.coalesce(F.col("credit_limit_amount").cast("double"), F.lit(0.0))
    # The conversion factor applies to cards only; it is read for every row so
    # that a product missing from the CCF table always raises.
    ccf = F.col("ccf_rate") * F.coalesce(C.is_revolving("product_type"), F.lit(False)).cast("double")
    ead = F.greatest(F.lit(0.0), bal + ccf * (limit - bal))
    pd = (
        F.when(F.col("stage") == 3, F.lit(1.0))
        .when(F.col("stage") == 2, F.coalesce("_pdlt", F.lit(0.0)))
        .otherwise(F.coalesce("_pd12", F.lit(0.0)))
    )
    out = staged.select(
        "snapshot_date",
        "loan_id",
        *SEGMENT,
        "stage",
        pd.alias("pd"),
        F.col("lgd_rate").cast("double").alias("lgd"),
        ead.alias("ead"),
    )
    return out.withColumn("modeled_ecl", F.col("pd") * F.col("lgd") * F.col("ead"))


def realized_loss(
    panel: DataFrame,
    dates: Sequence[str] = vocab.BACKTEST_DATES,
    horizon_months: int = vocab.BACKTEST_HORIZON_MONTHS,
) -> DataFrame:
    """Gross write-offs per loan in (date, date + horizon] for each date.

    Each row is matched to the dates whose window contains its report
    month (an array filter over the short date list), then summed.
    """
    windows = F.filter(
        C.array_literal_dates(dates),
        lambda d: (F.col("report_month") > d) & (F.col("report_month") <= F.add_months(d, int(horizon_months))),
    )
    return (
        panel.select("loan_id", "principal_writeoff_amount", F.explode(windows).alias("snapshot_date"))
        .groupBy("snapshot_date", "loan_id")
        .agg(F.sum("principal_writeoff_amount").cast(DecimalType(18, 2)).alias("realized_loss"))
    )


def ecl_backtest(modeled: DataFrame, realized: DataFrame) -> DataFrame:
    """Modelled ECL beside realized loss per date and loan; missing loss is 0."""
    joined = modeled.join(realized, ["snapshot_date", "loan_id"], "left")
    return joined.select(
        "snapshot_date",
        "loan_id",
        *SEGMENT,
        "stage",
        "modeled_ecl",
        F.coalesce(F.col("realized_loss").cast("double"), F.lit(0.0)).alias("realized_loss"),
    )


def backtest_summary(results: DataFrame, by: Sequence[str] = (*SEGMENT, "stage")) -> DataFrame:
    """Totals, distinct loans, coverage and bias across dates, per segment and stage unless ``by`` says otherwise."""
    agg = results.groupBy(*by).agg(
        F.sum("modeled_ecl").alias("modeled_ecl_total"),
        F.sum("realized_loss").alias("realized_loss_total"),
        F.count_distinct("loan_id").cast("long").alias("loan_count"),
        F.count("*").cast("long").alias("snapshot_count"),
    )
    return agg.select(
        *by,
        "modeled_ecl_total",
        "realized_loss_total",
        "loan_count",
        "snapshot_count",
        F.when(F.col("modeled_ecl_total") != 0, F.col("realized_loss_total") / F.col("modeled_ecl_total")).alias(
            "coverage"
        ),
        (F.col("realized_loss_total") - F.col("modeled_ecl_total")).alias("bias"),
    )


def stage_movement(modeled: DataFrame, payments: DataFrame, dates: Sequence[str] = vocab.QUARTER_END_MONTHS) -> DataFrame:
    """Accounts and modelled ECL by stage at each date and at the date before, with the write-offs in between.

    ``modeled`` is the modelled ECL at ``dates``.  Every account at a date counts
    once; one that had no row at the date before has no ``from_stage``.
    """
    days = C.array_literal_dates(sorted(set(dates)))
    by_date = Window.partitionBy("loan_id").orderBy("snapshot_date")
    before = F.lag(F.struct("snapshot_date", "stage", "modeled_ecl")).over(by_date)
    from_date = F.array_max(F.filter(days, lambda d: d < F.col("snapshot_date")))
    moves = (
        modeled.select("loan_id", "product_type", "snapshot_date", "stage", "modeled_ecl", from_date.alias("from_date"), before.alias("_was"))
        .where("from_date IS NOT NULL")
        .withColumn("_was", F.when(F.col("_was.snapshot_date") == F.col("from_date"), F.col("_was")))
    )
    next_date = F.array_min(F.filter(days, lambda d: d >= F.col("report_month")))
    written_off = (
        payments.where("principal_writeoff_amount != 0")
        .groupBy("loan_id", next_date.alias("snapshot_date"))
        .agg(F.sum("principal_writeoff_amount").alias("_writeoff"))
    )
    sums = moves.join(written_off, ["loan_id", "snapshot_date"], "left").groupBy(
        "from_date",
        F.col("snapshot_date").alias("to_date"),
        "product_type",
        F.col("_was.stage").alias("from_stage"),
        F.col("stage").alias("to_stage"),
    )
    return sums.agg(
        F.count("*").alias("loan_count"),
        F.sum(F.coalesce("_was.modeled_ecl", F.lit(0.0))).alias("opening_ecl"),
        F.sum("modeled_ecl").alias("closing_ecl"),
        F.sum(F.col("modeled_ecl") - F.coalesce("_was.modeled_ecl", F.lit(0.0))).alias("ecl_change"),
        F.coalesce(F.sum("_writeoff"), F.lit(0)).cast(DecimalType(18, 2)).alias("writeoff_amount"),
    )


BOOK_COVERAGE_BOUNDS = (0.5, 2.0)
SEGMENT_COVERAGE_BOUNDS = (0.001, 100.0)
SEGMENT_MIN_LOANS = 5


def backtest_acceptance(summary: DataFrame) -> DataFrame:
    """Book coverage in [0.5, 2]; segments with 5+ loans and positive totals in [0.001, 100]."""
    lo, hi = BOOK_COVERAGE_BOUNDS
    book = summary.agg(
        F.sum("realized_loss_total").alias("_r"), F.sum("modeled_ecl_total").alias("_m")
    ).select(
        F.lit("book_coverage").alias("check_name"),
        F.lit(None).cast("string").alias("product_type"),
        F.lit(None).cast("string").alias("score_band"),
        F.lit(None).cast("int").alias("stage"),
        F.when(F.col("_m") != 0, F.col("_r") / F.col("_m")).alias("value"),
        F.lit(lo).alias("lower_bound"),
        F.lit(hi).alias("upper_bound"),
    )
    slo, shi = SEGMENT_COVERAGE_BOUNDS
    segments = summary.filter(
        (F.col("loan_count") >= SEGMENT_MIN_LOANS)
        & (F.col("modeled_ecl_total") > 0)
        & (F.col("realized_loss_total") > 0)
    ).select(
        F.lit("segment_coverage").alias("check_name"),
        *SEGMENT,
        "stage",
        F.col("coverage").alias("value"),
        F.lit(slo).alias("lower_bound"),
        F.lit(shi).alias("upper_bound"),
    )
    both = book.unionByName(segments)
    return both.withColumn(
        "passed",
        F.coalesce(F.col("value").between(F.col("lower_bound"), F.col("upper_bound")), F.lit(False)),
    )


def loss_parameter_backtest(payments: DataFrame, lgd_parameters: DataFrame, ead_parameters: DataFrame) -> DataFrame:
    """LGD and card conversion rates in use beside those that the book's own defaulted accounts show.

    Losses come from finished workouts: recoveries from the first default month on, discounted to it
    at the loan's rate, against what was written off.  Conversion is the share of the limit left
    twelve months before default that was drawn by then, over cards that had some left.
    """
    month, rate = F.col("months_on_book"), F.col("interest_rate")
    first = F.min_by(F.struct("months_on_book", "beginning_balance_amount"), month).alias("_default")
    defaults = payments.where("delinquency_bucket = 'default'").groupBy("loan_id").agg(first)
    since = month - F.col("_default.months_on_book")
    recovered = F.col("recovery_amount").cast("double") / F.pow(1 + rate / 12, since)
    accounts = (
        payments.join(defaults, "loan_id")
        .groupBy("loan_id", "product_type")
        .agg(
            F.max(F.col("loan_status") == "recovery_complete").alias("_finished"),
            F.sum(F.when(since >= 0, recovered)).alias("_recovered"),
            F.sum("principal_writeoff_amount").cast("double").alias("_lost"),
            F.max(F.when(since == -12, F.col("ending_balance_amount"))).cast("double").alias("_before"),
            F.max("_default.beginning_balance_amount").cast("double").alias("_drawn"),
            F.max("credit_limit_amount").cast("double").alias("_limit"),
        )
    )
    finished = F.col("_finished")
    converts = (F.col("product_type") == "credit_card") & (F.col("_before") < F.col("_limit"))
    observed = accounts.groupBy("product_type").agg(
        F.count_if(finished).alias("workout_count"),
        (1 - F.try_divide(F.sum(F.when(finished, F.col("_recovered"))), F.sum(F.when(finished, F.col("_lost"))))).alias("observed_lgd"),
        F.count_if(converts).alias("conversion_count"),
        F.try_divide(
            F.sum(F.when(converts, F.col("_drawn") - F.col("_before"))), F.sum(F.when(converts, F.col("_limit") - F.col("_before")))
        ).alias("observed_ccf"),
    )
    rates = lgd_parameters.select("product_type", "lgd_rate").join(ead_parameters.select("product_type", "ccf_rate"), "product_type", "left")
    return rates.join(observed, "product_type", "left").select(
        "product_type",
        F.coalesce("workout_count", F.lit(0)).alias("workout_count"),
        "observed_lgd",
        "lgd_rate",
        F.coalesce("conversion_count", F.lit(0)).alias("conversion_count"),
        "observed_ccf",
        "ccf_rate",
    )


def pd_backtest(
    payments: DataFrame,
    dates: Sequence[str] = vocab.BACKTEST_DATES,
    horizon_months: int = vocab.BACKTEST_HORIZON_MONTHS,
) -> DataFrame:
    """Default probabilities fitted on what was known at each date, beside the defaults of the months after it.

    Bucket moves are counted once, by the month in which they were known; each date then pools the
    counts up to it.  A segment and bucket without any such move to default has probability 0.
    """
    days = C.array_literal_dates(dates)
    moves = risk.roll_rate_at_risk_rows(payments).groupBy(*SEGMENT, "from_bucket", "to_bucket", "known_from")
    counts = moves.agg(F.count("*").alias("transition_loan_count"))
    known = counts.select("*", F.explode(F.filter(days, lambda d: d >= F.col("known_from"))).alias("snapshot_date"))
    by = ["snapshot_date", *SEGMENT]
    fitted = markov_pd(transition_matrix(known, by), horizon_months, by=by).select(
        *by, F.col("from_bucket").alias("delinquency_bucket"), F.col("pd_12_step").alias("_pd")
    )

    after = F.filter(days, lambda d: F.col("report_month").between(F.date_add(d, 1), F.add_months(d, int(horizon_months))))
    defaults = (
        payments.where("delinquency_bucket = 'default'")
        .select("loan_id", F.explode(after).alias("snapshot_date"))
        .distinct()
        .withColumn("_defaulted", F.lit(True))
    )
    tested = portfolio_snapshots(payments, dates).where("loan_status = 'active' AND delinquency_bucket != 'default'")
    observed = (
        tested.join(defaults, ["snapshot_date", "loan_id"], "left")
        .groupBy(*by, "delinquency_bucket")
        .agg(F.count("*").alias("loan_count"), F.count_if("_defaulted").alias("observed_defaults"))
    )
    pd_12m = F.coalesce("_pd", F.lit(0.0))
    return C.null_safe_join(observed, fitted, [*by, "delinquency_bucket"], "left").select(
        *by,
        "delinquency_bucket",
        "loan_count",
        pd_12m.alias("pd_12m"),
        (F.col("loan_count") * pd_12m).alias("expected_defaults"),
        "observed_defaults",
        (F.col("observed_defaults") / F.col("loan_count")).alias("observed_rate"),
    )
