"""The backtest report: written summary, CSV round trip, and refusal of invalid parameters."""

from __future__ import annotations

import os

import pytest
from compare import same_rows
from pyspark.sql import functions as F

from loanlens.plans import backtest
from loanlens.sources import landing, schemas


def test_report_writes_the_summary_as_csv(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    out = str(tmp_path / "report")
    written = backtest.ecl_backtest_report(spark, root, out=out)
    expected = backtest.backtest_summary(spark, root)
    assert same_rows(expected.collect(), written.collect())
    csv = spark.read.option("header", True).csv(f"{out}/backtest_summary")
    assert csv.columns == expected.columns
    assert csv.count() == expected.count()
    acceptance = spark.read.option("header", True).csv(f"{out}/backtest_acceptance")
    assert acceptance.count() > 0


def test_report_refuses_weights_not_summing_to_one(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    copy = str(tmp_path / "book")
    for name in schemas.ALL_TABLES:
        if name != "ecl_scenario_weights":
            landing.write_table(landing.read_table(spark, root, name), landing.table_path(copy, name))
    # Made-up parameters for the test: every weight doubled, so they sum to 2.
    weights = landing.read_table(spark, root, "ecl_scenario_weights")
    doubled = weights.withColumn("scenario_weight", F.col("scenario_weight") * 2)
    landing.write_table(doubled, landing.table_path(copy, "ecl_scenario_weights"))
    with pytest.raises(backtest.ParameterError):
        backtest.ecl_backtest_report(spark, copy, out=str(tmp_path / "report"))
    assert not os.path.exists(tmp_path / "report")
