"""Each check and gate fires on deliberately corrupted input and passes on clean input."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanlens.operators import quality as q
from loanlens.sources import schemas

D = Decimal


def test_validate_parameters_flags_each_rule(spark):
    scen = spark.createDataFrame([("a", 0.5, 1.0, 1.0), ("b", 0.4, 1.0, 1.0), ("c", 0.4, 1.0, 1.0)], schemas.ECL_SCENARIO_WEIGHTS)
    lgd = spark.createDataFrame([("personal_loan", 1.5, "n"), ("auto_loan", 0.5, "n")], schemas.ECL_LGD_PARAMETERS)
    ccf = spark.createDataFrame([("credit_card", -0.1, "n"), ("mortgage", 0.0, "n")], schemas.ECL_EAD_PARAMETERS)
    rows = {(r["check_name"], r["item"]) for r in q.validate_parameters(scen, lgd, ccf).collect()}
    assert rows == {("weight_sum", "all"), ("lgd_range", "personal_loan"), ("ccf_range", "credit_card")}


def test_column_tests(spark):
    borrowers = spark.createDataFrame(
        [("B1", "25-34", "over_100k", "south", "prime", 700), ("B1", "25-34", "over_100k", " South", "prime", 700),
         ("B2", None, "over_100k", "west", "prime", 700)],
        schemas.BORROWERS,
    )
    tables = {"borrowers": borrowers}
    nn = {r["column_name"]: r for r in q.check_not_null(tables).collect()}
    assert nn["age_band"]["null_count"] == 1 and not nn["age_band"]["passed"] and nn["region"]["passed"]
    assert [(r["key_value"], r["row_count"]) for r in q.check_unique(tables).collect()] == [("B1", 2)]
    bad = q.check_accepted_values(tables).collect()
    assert [(r["column_name"], r["value"], r["row_count"]) for r in bad] == [("region", " South", 1)]


def test_relationship_orphans(spark):
    parent = spark.createDataFrame([("B1",)], "borrower_id string")
    child = spark.createDataFrame([("L1", "B1"), ("L2", "B9"), ("L3", "B9"), ("L4", None)], "loan_id string, borrower_id string")
    rows = q.relationship_orphans(child, "borrower_id", parent, "borrower_id", "r").collect()
    assert [(r["key_value"], r["child_row_count"]) for r in rows] == [("B9", 2)]


def test_contract_and_schema_changes(spark):
    stored = {"loans": StructType(schemas.LOANS.fields + [StructField("extra", StringType())])}
    rows = q.check_contract(spark, stored).collect()
    assert [(r["column_name"], r["expected_type"], r["actual_type"]) for r in rows] == [("extra", None, "string")]
    prev = q.schema_rows(spark, {"t": schemas.ECL_WATCHLIST})
    cur = q.schema_rows(spark, {"t": StructType(schemas.ECL_WATCHLIST.fields + [StructField("note", StringType())])})
    ch = q.schema_changes(prev, cur).collect()
    assert [(r["column_name"], r["change"]) for r in ch] == [("note", "added")]
    assert q.schema_changes(prev, prev).count() == 0


def summary_df(spark, rows):
    return spark.createDataFrame(
        rows, "as_of_date date, product_type string, score_band string, ifrs9_stage int, scenario_name string, "
        "loan_count bigint, total_ead_amount decimal(18,6), total_ecl_amount decimal(18,6), coverage_rate decimal(10,6)",
    )


def test_gate_stage_ecl_positive(spark):
    d = _dt.date(2024, 1, 1)
    ok = summary_df(spark, [(d, "a", "b", 1, "base", 1, D(1), D("0.5"), None), (d, "a", "b", 2, "base", 1, D(1), D("0.2"), None)])
    assert all(r["passed"] for r in q.gate_stage_ecl_positive(ok).collect())
    zeroed = summary_df(spark, [(d, "a", "b", 1, "base", 1, D(1), D(0), None), (d, "a", "b", 2, "base", 1, D(1), D("0.2"), None)])
    res = {r["ifrs9_stage"]: r["passed"] for r in q.gate_stage_ecl_positive(zeroed).collect()}
    assert res == {1: False, 2: True}
    missing = summary_df(spark, [(d, "a", "b", 1, "base", 1, D(1), D(1), None)])
    res = {r["ifrs9_stage"]: r for r in q.gate_stage_ecl_positive(missing).collect()}
    assert not res[2]["passed"] and res[2]["min_scenario_ecl"] is None


def test_gate_referential_integrity_and_row_count(spark):
    dim = spark.createDataFrame([("L1",)], "loan_id string")
    facts = {"f": spark.createDataFrame([("L1",), ("L2",)], "loan_id string")}
    r = q.gate_referential_integrity(facts, dim).collect()[0]
    assert r["orphan_count"] == 1 and not r["passed"] and r["severity"] == "blocking"
    loans = spark.createDataFrame([("L1",), ("L1",), ("L2",)], "loan_id string")
    g = q.gate_row_count(loans, 1, 2).collect()[0]
    assert g["row_count"] == 2 and g["passed"]
    assert not q.gate_row_count(loans, 3, 5).collect()[0]["passed"]


def test_volume_anomaly_flags_repeated_delivery(spark):
    months = [(_dt.date(2024, m, 1),) for m in range(1, 7) for _ in range(100 if m < 5 else 102)]
    months += [(_dt.date(2024, 7, 1),)] * 400
    df = spark.createDataFrame(months, "report_month date")
    rows = {r["report_month"].month: r for r in q.volume_anomalies(df).collect()}
    assert rows[1]["trailing_mean"] is None and not rows[1]["is_anomaly"]
    assert rows[5]["z_score"] is None and not rows[5]["is_anomaly"]  # flat history: sd is 0
    assert rows[7]["is_anomaly"] and rows[7]["z_score"] > 3
    assert not rows[6]["is_anomaly"]


def test_balance_identity_and_payment_rows(spark):
    panel = spark.createDataFrame(
        [("L1", 1, D("100.00"), D("0.00"), D("1.00"), D("1.00"), D("10.00"), D("0.00"), D("90.00")),
         ("L1", 2, D("90.00"), D("0.00"), D("1.00"), D("1.00"), D("10.00"), D("0.00"), D("81.00"))],
        "loan_id string, months_on_book int, beginning_balance_amount decimal(12,2), draw_amount decimal(12,2), "
        "interest_charged_amount decimal(12,2), interest_paid_amount decimal(12,2), principal_paid_amount decimal(12,2), "
        "principal_writeoff_amount decimal(12,2), ending_balance_amount decimal(12,2)",
    )
    rows = q.check_balance_identity(panel).collect()
    assert [(r["period"], r["difference"]) for r in rows] == [(2, D("1.00"))]
    pay = panel.withColumn("scheduled_payment_amount", F.lit(D("5.00")).cast("decimal(12,2)")).withColumn(
        "is_paid_in_full", F.lit(True)).withColumn("is_missed_payment", F.col("months_on_book") == 2)
    pay = pay.withColumn("ending_balance_amount", F.when(F.col("months_on_book") == 2, F.lit(-1)).otherwise(F.col("ending_balance_amount")))
    rules = sorted(r["rule"] for r in q.check_payment_rows(pay).collect())
    assert rules == ["negative_balance", "paid_and_missed"]


def test_quality_report_counts_and_severity(spark):
    checks = {
        "check_unique": spark.createDataFrame([("x",)], "k string"),
        "gate_row_count": spark.createDataFrame([(False,)], "passed boolean"),
        "gate_referential_integrity": spark.createDataFrame([(True,), (True,)], "passed boolean"),
    }
    rows = {r["check_name"]: r for r in q.quality_report(checks).collect()}
    assert rows["check_unique"]["violation_count"] == 1 and rows["check_unique"]["severity"] == "error"
    assert rows["gate_row_count"]["severity"] == "warn" and not rows["gate_row_count"]["passed"]
    assert rows["gate_referential_integrity"]["passed"] and rows["gate_referential_integrity"]["severity"] == "blocking"
