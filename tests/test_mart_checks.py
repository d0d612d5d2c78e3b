"""Mart invariants: clean marts pass, and each planted violation is reported by its rule.

The marts are the real ones built from the ``odd`` book; a violation is
planted by rewriting one cell of one row.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions import vocab
from loanlens.operators import quality as q
from loanlens.plans.book import LoanBook


@pytest.fixture(scope="module")
def book(spark, data_dir):
    return LoanBook(spark, os.path.join(data_dir, "odd"))


def mutate(df, where: Column, **values):
    """Set columns on the rows matching ``where`` (which must use only unchanged columns)."""
    flag = "__hit"
    out = df.withColumn(flag, F.coalesce(where, F.lit(False)))
    for c, v in values.items():
        new = v if isinstance(v, Column) else F.lit(v)
        out = out.withColumn(c, F.when(F.col(flag), new.cast(df.schema[c].dataType)).otherwise(F.col(c)))
    return out.drop(flag)


def rows(df):
    return {tuple(r) for r in df.collect()}


def one_loan(allowance, stage: int) -> str:
    r = allowance.filter(F.col("ifrs9_stage") == stage).select("loan_id").orderBy("loan_id").first()
    if r is None:
        pytest.skip(f"no Stage {stage} account in the book")
    return r["loan_id"]


def at(loan_id: str, scenario: str) -> Column:
    return (F.col("loan_id") == loan_id) & (F.col("scenario_name") == scenario)


def test_clean_marts_pass(book):
    allowance = book.ecl_allowance()
    assert q.check_ecl_bounds(allowance).count() == 0
    assert q.check_stage_horizon(allowance).count() == 0
    assert q.check_weighted_ecl(allowance).count() == 0
    assert q.check_roll_rates(book.roll_rate_matrix(1)).count() == 0
    assert q.check_vintage_bounds(book.vintage_curve("quarter")).count() == 0
    assert q.check_vintage_monotonic(book.vintage_curve("quarter")).count() == 0
    assert q.check_prepayment_bounds(book.prepayment_speed("quarter")).count() == 0


def test_ecl_bounds_rules(book):
    allowance = book.ecl_allowance()
    s1 = one_loan(allowance, 1)
    s3 = one_loan(allowance, 3)
    bad = mutate(allowance, at(s1, "baseline"), ecl_amount=-1)
    bad = mutate(bad, at(s1, "adverse"), ifrs9_stage=4)
    bad = mutate(bad, at(s3, "baseline"), ecl_amount=F.col("ead_amount") + F.lit(1))
    bad = mutate(bad, at(s3, vocab.WEIGHTED_SCENARIO), ecl_amount=F.col("ead_amount") + F.lit(1))
    bad = mutate(bad, at(s3, "upside"), pd_rate=1.5)
    assert rows(q.check_ecl_bounds(bad)) == {
        (s1, "baseline", "negative_ecl"),
        (s1, "adverse", "stage"),
        (s3, "baseline", "ecl_above_ead"),
        (s3, "upside", "pd_range"),
    }


def test_stage_horizon_rules(book):
    allowance = book.ecl_allowance()
    s1 = one_loan(allowance, 1)
    s3 = one_loan(allowance, 3)
    bad = mutate(allowance, at(s1, "baseline"), pd_horizon="lifetime")
    bad = mutate(bad, at(s3, "adverse"), pd_rate=0.5)
    bad = mutate(bad, at(s3, "upside"), pd_rate=0.99995)
    assert rows(q.check_stage_horizon(bad)) == {(s1, "baseline", "horizon"), (s3, "adverse", "stage3_pd")}


def test_weighted_ecl_tolerance(book):
    allowance = book.ecl_allowance()
    s1 = one_loan(allowance, 1)
    s3 = one_loan(allowance, 3)
    weighted = vocab.WEIGHTED_SCENARIO
    bad = mutate(allowance, at(s1, weighted), ecl_amount=F.col("ecl_amount") + F.lit(0.02))
    bad = mutate(bad, at(s3, weighted), ecl_amount=F.col("ecl_amount") + F.lit(0.005))
    assert {r["loan_id"] for r in q.check_weighted_ecl(bad).collect()} == {s1}
    missing = allowance.filter(~at(s3, weighted))
    assert {r["loan_id"] for r in q.check_weighted_ecl(missing).collect()} == {s3}


def test_roll_rate_rules(book):
    matrix = book.roll_rate_matrix(1)
    cell = matrix.filter((F.col("from_bucket") == "current") & (F.col("to_bucket") == "current")).orderBy(
        "product_type", "score_band", "observation_period"
    ).first()
    key = (
        F.col("product_type").eqNullSafe(cell["product_type"])
        & F.col("score_band").eqNullSafe(cell["score_band"])
        & (F.col("observation_period") == cell["observation_period"])
        & (F.col("from_bucket") == "current")
        & (F.col("to_bucket") == "current")
    )
    bad = mutate(matrix, key, transition_loan_count=-1)
    found = rows(q.check_roll_rates(bad))
    segment = (cell["product_type"], cell["score_band"], cell["observation_period"], "current")
    assert found == {("sum", *segment, None), ("negative_diagonal", *segment, "current")}


def test_vintage_rules(book):
    curve = book.vintage_curve("quarter")
    r = curve.filter(F.col("months_on_book") > 1).orderBy(
        "origination_cohort_quarter", "product_type", "score_band", "months_on_book"
    ).first()
    key = (
        (F.col("origination_cohort_quarter") == r["origination_cohort_quarter"])
        & F.col("product_type").eqNullSafe(r["product_type"])
        & F.col("score_band").eqNullSafe(r["score_band"])
        & (F.col("months_on_book") == r["months_on_book"])
    )
    cell = (r["origination_cohort_quarter"], r["product_type"], r["score_band"], r["months_on_book"])
    assert rows(q.check_vintage_monotonic(mutate(curve, key, cumulative_default_count=-1))) == {(*cell, "defaults")}
    assert rows(q.check_vintage_monotonic(mutate(curve, key, cumulative_prepayment_count=-1))) == {
        (*cell, "prepayments")
    }
    bad = mutate(curve, key, surviving_non_defaulted_count=-1, loans_at_risk_count=-1, cumulative_prepayment_rate=1.5)
    assert rows(q.check_vintage_bounds(bad)) == {(*cell, "survivors"), (*cell, "at_risk"), (*cell, "prepayment_rate")}


def test_prepayment_rules(book):
    speed = book.prepayment_speed("quarter")
    r = speed.filter(F.col("smm_rate") > 0.001).orderBy(
        "origination_cohort_quarter", "product_type", "months_on_book"
    ).first()
    if r is None:
        pytest.skip("no prepayment above the formula threshold")
    key = (
        (F.col("origination_cohort_quarter") == r["origination_cohort_quarter"])
        & (F.col("product_type") == r["product_type"])
        & (F.col("months_on_book") == r["months_on_book"])
    )
    cell = (r["origination_cohort_quarter"], r["product_type"], r["months_on_book"])
    off = mutate(speed, key, cpr_rate=F.col("cpr_rate") + F.lit(0.01))
    assert rows(q.check_prepayment_bounds(off)) == {(*cell, "cpr_formula")}
    near = mutate(speed, key, cpr_rate=F.col("cpr_rate") + F.lit(1e-7))
    assert q.check_prepayment_bounds(near).count() == 0
    wide = mutate(speed, key, smm_rate=1.5, cpr_rate=None)
    assert {x[-1] for x in rows(q.check_prepayment_bounds(wide))} == {"smm_range", "cpr_range"}
