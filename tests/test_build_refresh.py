"""Refreshing the ECL marts from a published build gives the marts built from landing."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from loanlens.plans import build
from loanlens.plans.book import LoanBook


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    root = os.path.join(data_dir, "sf0.001")
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    build.build_credit_warehouse(spark, root, warehouse)
    return root, warehouse


def test_refresh_matches_marts_from_landing(spark, built):
    root, warehouse = built
    from_landing = LoanBook(spark, root)
    assert rows(build.refresh_ecl_marts(spark, root, warehouse)) == rows(from_landing.ecl_summary())
    published = build.published_book(spark, root, warehouse)
    assert rows(published.ecl_allowance()) == rows(from_landing.ecl_allowance())
    assert rows(published.ecl_allowance(True)) == rows(from_landing.ecl_allowance(True))


def test_refresh_needs_a_published_build(spark, data_dir, tmp_path):
    with pytest.raises(LookupError):
        build.refresh_ecl_marts(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "empty"))
