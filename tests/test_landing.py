"""Landing write and partition-pruned read: exact round trip on the odd book, pruned scans."""

from __future__ import annotations

import os
from collections import Counter

from loanlens.plans.book import LoanBook
from loanlens.plans.landing import read_performance_months
from loanlens.session import new_run_folder
from loanlens.sources import landing


def multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_landing_round_trip_keeps_every_row(spark, data_dir):
    book = LoanBook(spark, os.path.join(data_dir, "odd"), materialize=False)
    out = new_run_folder(spark, "landing-test")
    landing.write_landing(book.raw_borrowers, book.raw_loans, book.raw_panel, out)
    for name, raw in (("borrowers", book.raw_borrowers), ("loans", book.raw_loans)):
        back = landing.read_table(spark, out, name)
        assert multiset(back, raw.columns) == multiset(raw, raw.columns)
    panel = landing.read_performance(spark, out)
    assert multiset(panel, book.raw_panel.columns) == multiset(book.raw_panel, book.raw_panel.columns)
    assert len(os.listdir(os.path.join(out.replace("file:", ""), "monthly_performance.parquet"))) > 2


def test_chosen_months_open_no_other_partition(spark, data_dir):
    book = LoanBook(spark, os.path.join(data_dir, "odd"), materialize=False)
    out = new_run_folder(spark, "landing-test")
    landing.write_landing(book.raw_borrowers, book.raw_loans, book.raw_panel, out)
    months = ("2023-05", "2024-06")
    df = read_performance_months(spark, out, months)
    plan = df._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters:")[1].split("]")[0]
    assert all(m in pruned for m in months), plan
    expected = book.raw_panel.filter(book.raw_panel["report_year_month"].isin(*months))
    assert multiset(df, df.columns) == multiset(expected, df.columns)
    assert read_performance_months(spark, out, None).count() == book.raw_panel.count()
