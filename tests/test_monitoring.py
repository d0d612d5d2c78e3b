"""The build monitor on made-up histories and on replayed builds."""

from __future__ import annotations

import os
import statistics

from pyspark.sql import functions as F

from loanlens.operators import monitoring
from loanlens.plans import build, warehouse


def judged(spark, path) -> dict:
    rows = monitoring.judge_builds(spark.read.parquet(path)).collect()
    return {r["build"]: (r["previous_row_count"], r["z_score"], r["is_anomaly"], r["changed_columns"]) for r in rows}


def test_shrunken_tables_and_dropped_columns_are_flagged(spark, tmp_path):
    path = str(tmp_path / "history")
    for name, rows in (("b1", 100), ("b2", 104), ("b3", 108), ("b4", 111), ("b5", 400), ("b6", 399)):
        monitoring.record_build(name, {"facts": spark.range(rows).withColumn("note", F.lit("x"))}, path)
    monitoring.record_build("b7", {"facts": spark.range(410).select(F.col("id").cast("int"), F.lit(1).alias("extra"))}, path)
    found = judged(spark, path)
    assert found["b1"] == (None, None, False, []) and found["b3"] == (104, None, False, [])
    assert found["b4"][1] == (111 - 104) / 4 and not found["b4"][2]
    counts = [100, 104, 108, 111]
    assert abs(found["b5"][1] - (400 - statistics.mean(counts)) / statistics.stdev(counts)) < 1e-9
    assert found["b5"][2] and found["b6"][2]  # grew unusually, then fell by one
    assert found["b7"][3] == ["extra", "id", "note"]
    monitoring.record_build("b5", {"facts": spark.range(112).withColumn("note", F.lit("x"))}, path)
    assert not judged(spark, path)["b5"][2]


def test_replayed_builds_count_what_was_delivered(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = {(r["build"], r["table_name"]): r for r in build.monitor_builds(spark, root, ("2024-02", "2025-02")).collect()}
    assert len(rows) == 4 and not any(r["changed_columns"] for r in rows.values())
    assert rows["2025-02", "fct_payment"]["row_count"] == warehouse.fct_payment(spark, root).count()
    assert rows["2025-02", "fct_payment"]["previous_row_count"] == rows["2024-02", "fct_payment"]["row_count"]
    assert not any(r["is_anomaly"] for r in rows.values() if r["table_name"] == "fct_payment")
