"""ECL components, allowance and summary against a plain-Python recomputation.

The inputs (staging, EAD, LGD, lifecycle, loan terms, scenarios) come from
the book; the test recomputes every scenario row, the probability-weighted
row of each account and the summary cells row by row, and compares them
with the Spark results exactly.  The ``odd`` book carries NULL score bands,
repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from loanlens.functions import vocab
from loanlens.plans.book import LoanBook


def half_up(x: float, scale: int) -> Decimal:
    """floor(x * 10^scale + 0.5) in doubles, as an exact decimal."""
    return Decimal(math.floor(float(x) * 10.0**scale + 0.5)).scaleb(-scale)


def clamp(x: float) -> float:
    return max(0.0, min(1.0, x))


@pytest.fixture(scope="module")
def book(spark, data_dir):
    return LoanBook(spark, os.path.join(data_dir, "odd"))


@pytest.fixture(scope="module")
def inputs(book):
    staged = {r["loan_id"]: r for r in book.ifrs9_staging().collect()}
    lgd = {r["loan_id"]: r["lgd_rate"] for r in book.lgd_by_loan.collect()}
    ead = {r["loan_id"]: r["ead_amount"] for r in book.ead_by_loan.collect()}
    life = {r["loan_id"]: r for r in book.fct_loan_lifecycle.collect()}
    terms = {r["loan_id"]: r for r in book.loans.collect()}
    scenarios = book.scenarios.collect()
    return staged, lgd, ead, life, terms, scenarios


def expected_components(inputs, discounting: bool):
    staged, lgd, ead, life, terms, scenarios = inputs
    rows = []
    for loan_id, s in staged.items():
        if loan_id not in lgd or loan_id not in ead:
            continue
        lc = life.get(loan_id)
        t = terms.get(loan_id)
        stage = s["ifrs9_stage"]
        if discounting:
            base = float(half_up(1.0 + t["interest_rate"] / 12.0, 8))
            mob = lc["total_months_on_book"] if lc else None
            term = t["term_months"] if t["term_months"] is not None else vocab.CARD_BEHAVIOURAL_TERM_MONTHS
            remaining = max(1, term - mob) / 2.0 if mob is not None else 1 / 2.0
            n = float(vocab.STAGE1_DISCOUNT_MONTHS) if stage == 1 else remaining
            factor = half_up(1.0 / base**n, 8)
        else:
            factor = half_up(1.0, 8)
        zero = bool(lc) and lc["final_status"] == "paid_off" and lc["final_ending_balance"] == 0
        for sc in scenarios:
            if stage == 3:
                pd_raw = 1.0
            elif stage == 2:
                pd_raw = clamp(s["pd_lifetime"] * sc["pd_scalar"])
            else:
                pd_raw = clamp(s["pd_12m"] * sc["pd_scalar"])
            pd_rate = half_up(pd_raw, 8)
            lgd_rate = half_up(clamp(float(lgd[loan_id]) * sc["lgd_scalar"]), 8)
            ecl = Decimal(0) if zero else (pd_rate * lgd_rate * ead[loan_id] * factor).quantize(
                Decimal("0.000001"), ROUND_HALF_UP
            )
            rows.append(
                (
                    loan_id,
                    sc["scenario_name"],
                    s["as_of_date"],
                    stage,
                    "12m" if stage == 1 else "lifetime",
                    half_up(sc["scenario_weight"], 8),
                    pd_rate,
                    lgd_rate,
                    ead[loan_id],
                    factor,
                    ecl,
                    s["is_terminal"],
                )
            )
    return rows


def weighted_rows(components):
    by_loan = defaultdict(list)
    for r in components:
        by_loan[r[0]].append(r)
    out = []
    for loan_id, rs in by_loan.items():
        def wsum(i, places):
            return sum(r[5] * r[i] for r in rs).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)

        first = rs[0]
        out.append(
            (
                loan_id,
                vocab.WEIGHTED_SCENARIO,
                first[2],
                first[3],
                first[4],
                Decimal(1),
                wsum(6, 8),
                wsum(7, 8),
                first[8],
                wsum(9, 8),
                wsum(10, 6),
                first[11],
            )
        )
    return out


def normalized(rows):
    return Counter(tuple(v.normalize() if isinstance(v, Decimal) else v for v in r) for r in rows)


@pytest.mark.parametrize("discounting", [False, True])
def test_components_match_row_by_row_recomputation(book, inputs, discounting):
    expected = expected_components(inputs, discounting)
    actual = [tuple(r) for r in book.ecl_components(discounting).collect()]
    assert len(expected) > 0
    assert normalized(actual) == normalized(expected)


def test_allowance_adds_one_weighted_row_per_loan(book, inputs):
    components = expected_components(inputs, False)
    expected = components + weighted_rows(components)
    actual = [tuple(r) for r in book.ecl_allowance().collect()]
    assert normalized(actual) == normalized(expected)
    per_loan = Counter(r[0] for r in actual)
    assert set(per_loan.values()) == {len(inputs[5]) + 1}


def test_summary_sums_allowance_cells(book, inputs):
    staged = inputs[0]
    components = expected_components(inputs, False)
    cells = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for r in components + weighted_rows(components):
        s = staged[r[0]]
        c = cells[(r[2], s["product_type"], s["score_band"], r[3], r[1])]
        c[0] += 1
        c[1] += r[8]
        c[2] += r[10]
    expected = [
        (*k, n, e, l, half_up(float(l) / float(e), 6) if e != 0 else None) for k, (n, e, l) in cells.items()
    ]
    actual = [tuple(r) for r in book.ecl_summary().collect()]
    assert normalized(actual) == normalized(expected)
