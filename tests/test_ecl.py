"""PD term structure, staging and ECL on known inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.functions import vocab
from loanlens.operators import ecl

# Transition matrix with known PDs: rows are from-buckets, columns to-buckets.
EXAMPLE = {
    "current": [0.9, 0.1, 0, 0, 0],
    "dpd_30": [0.4, 0.2, 0.4, 0, 0],
    "dpd_60": [0.2, 0, 0.3, 0.5, 0],
    "dpd_90_plus": [0.1, 0, 0, 0.2, 0.7],
    "default": [0, 0, 0, 0, 1],
}
EXPECTED_12 = {"current": 0.20745325, "dpd_30": 0.42777157, "dpd_60": 0.68785206, "dpd_90_plus": 0.89736507}
EXPECTED_120 = {"current": 0.96226808, "dpd_30": 0.97275695, "dpd_60": 0.98513910, "dpd_90_plus": 0.99511372}


def matrix_df(spark, rows, segment=("personal_loan", "prime")):
    data = [
        (*segment, fb, tb, 1, float(p))
        for fb, probs in rows.items()
        for tb, p in zip(vocab.BUCKETS, probs)
        if p > 0
    ]
    return spark.createDataFrame(
        data, "product_type string, score_band string, from_bucket string, to_bucket string, transition_count long, probability double"
    )


def test_markov_fold_matches_known_example(spark):
    out = {r["from_bucket"]: r for r in ecl.markov_pd(matrix_df(spark, EXAMPLE)).collect()}
    assert set(out) == set(vocab.LIVE_BUCKETS)
    for b in vocab.LIVE_BUCKETS:
        assert out[b]["pd_12_step"] == pytest.approx(EXPECTED_12[b], abs=5e-9)
        assert out[b]["pd_120_step"] == pytest.approx(EXPECTED_120[b], abs=5e-9)


def test_markov_fold_matches_matrix_power(spark):
    rng = np.random.default_rng(7)
    m = rng.random((5, 5)) * (rng.random((5, 5)) > 0.4)
    m[4] = [0, 0, 0, 0, 1]
    m[:4] = m[:4] / np.maximum(m[:4].sum(axis=1, keepdims=True), 1e-12)
    rows = {b: list(m[i]) for i, b in enumerate(vocab.BUCKETS)}
    out = {r["from_bucket"]: r for r in ecl.markov_pd(matrix_df(spark, rows)).collect()}
    p12 = np.linalg.matrix_power(m, 12)[:, 4]
    p120 = np.linalg.matrix_power(m, 120)[:, 4]
    for i, b in enumerate(vocab.LIVE_BUCKETS):
        if p12[i] > 0:
            assert out[b]["pd_12_step"] == pytest.approx(min(max(p12[i], 0), 1), abs=1e-9)
            assert out[b]["pd_120_step"] == pytest.approx(min(max(p120[i], 0), 1), abs=1e-9)
        else:
            assert b not in out


def test_segment_without_default_has_no_pd_rows(spark):
    never = {
        "current": [0.9, 0.1, 0, 0, 0],
        "dpd_30": [1.0, 0, 0, 0, 0],
        "dpd_60": [0, 0, 0, 0, 0],
        "dpd_90_plus": [0, 0, 0, 0, 0],
        "default": [0, 0, 0, 0, 1],
    }
    assert ecl.markov_pd(matrix_df(spark, never)).count() == 0


def test_transition_matrix_pools_and_adds_absorbing_default(spark):
    obs = spark.createDataFrame(
        [
            ("auto_loan", None, "2023-01-01", "current", "current", 8),
            ("auto_loan", None, "2023-02-01", "current", "current", 10),
            ("auto_loan", None, "2023-02-01", "current", "dpd_30", 2),
            ("auto_loan", None, "2023-02-01", "dpd_30", "dpd_30", 0),
        ],
        "product_type string, score_band string, observation_period string, from_bucket string, to_bucket string, transition_loan_count int",
    )
    rows = {(r["from_bucket"], r["to_bucket"]): r for r in ecl.transition_matrix(obs).collect()}
    assert rows[("current", "current")]["probability"] == pytest.approx(0.9)
    assert rows[("current", "dpd_30")]["probability"] == pytest.approx(0.1)
    assert ("dpd_30", "dpd_30") not in rows
    assert rows[("default", "default")]["probability"] == 1.0
    assert rows[("default", "default")]["score_band"] is None


def staging_inputs(spark, bucket, status="active", watch=False, pd_now=0.1, pd_orig=0.1):
    state = spark.createDataFrame(
        [("L1", bucket, status, 5, None, "origination", status in vocab.TERMINAL_STATUSES)],
        "loan_id string, current_bucket string, current_status string, last_event_months_on_book int, "
        "last_event_month date, last_event_type string, is_terminal boolean",
    )
    loans = spark.createDataFrame([("L1", "personal_loan", "prime")], "loan_id string, product_type string, score_band string")
    pds = [("personal_loan", "prime", "current", pd_orig / 2, pd_orig)]
    if bucket != "current":
        pds.append(("personal_loan", "prime", bucket, pd_now / 2, pd_now))
    pd_terms = spark.createDataFrame(pds, "product_type string, score_band string, from_bucket string, pd_12m double, pd_lifetime double")
    wl = spark.createDataFrame([("L1",), ("L1",)] if watch else [], "loan_id string")
    return state, loans, pd_terms, wl


@pytest.mark.parametrize(
    "bucket,status,watch,pd_now,expected",
    [
        ("current", "active", False, 0.1, 1),
        ("dpd_30", "active", False, 0.1, 2),
        ("dpd_60", "active", False, 0.1, 2),
        ("dpd_90_plus", "active", False, 0.1, 3),
        ("default", "defaulted", False, 0.1, 3),
        ("current", "recovery_complete", False, 0.1, 3),
        ("current", "active", True, 0.1, 2),
    ],
)
def test_staging_rules(spark, bucket, status, watch, pd_now, expected):
    out = ecl.ifrs9_staging(*staging_inputs(spark, bucket, status, watch, pd_now)).collect()
    assert len(out) == 1
    assert out[0]["ifrs9_stage"] == expected


@pytest.mark.parametrize(
    "lifetime,orig,delta,expected",
    [
        (0.01, 0.005, 0.02, 1),  # ratio exactly 2: the relative trigger needs more
        (0.01, 0.004, 0.02, 2),  # ratio 2.5, rise 0.006: relative trigger alone
        (0.28125, 0.25, 0.03125, 1),  # rise exactly at the delta
        (0.28125, 0.25, 0.03, 2),  # rise just above the delta, ratio 1.125
    ],
)
def test_sicr_pd_triggers_alone(spark, lifetime, orig, delta, expected):
    state, loans, pd_terms, wl = staging_inputs(spark, "current", pd_orig=lifetime)
    per_loan = spark.createDataFrame([("L1", orig)], "loan_id string, origination_pd double")
    out = ecl.ifrs9_staging(state, loans, pd_terms, wl, delta=delta, origination_pd=per_loan).collect()[0]
    assert out["ifrs9_stage"] == expected


def test_discount_factor_stage_rules(spark):
    df = spark.createDataFrame(
        [(1, 0.12, 36, 10), (2, 0.12, 36, 10), (3, 0.12, None, 30)],
        "stage int, rate double, term int, mob int",
    )
    rows = df.select(
        ecl.discount_factor(F.col("stage"), F.col("rate"), F.col("term"), F.col("mob"), enabled=True).alias("f"),
        ecl.discount_factor(F.col("stage"), F.col("rate"), F.col("term"), F.col("mob"), enabled=False).alias("off"),
    ).collect()
    assert [r["off"] for r in rows] == [1.0, 1.0, 1.0]
    assert rows[0]["f"] == pytest.approx(1 / 1.01 ** 6)
    assert rows[1]["f"] == pytest.approx(1 / 1.01 ** 13)
    assert rows[2]["f"] == pytest.approx(1 / 1.01 ** 0.5)
