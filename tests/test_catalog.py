"""The catalog shows whole publications only: before, during and after a stopped or failed run."""

from __future__ import annotations

import os

import compare
import pytest

from loanlens.plans import build, catalog, warehouse


def seen(rows) -> dict:
    return {(r["schema_name"], r["relation_name"]): (r["relation_type"], r["row_count"]) for r in rows}


def test_relations_switch_together(spark, data_dir, tmp_path, monkeypatch):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "catalog")
    first = catalog.publish_catalog(spark, root, out).collect()
    assert len(first) == 3 + 8 + 9 + 3 + 2 and len({r["loaded_at"] for r in first}) == 1
    assert seen(first)["dwh", "dim_date"] == ("table", 3653) and seen(first)["dwh", "dim_product"] == ("table", 4)

    events = warehouse.fct_loan_state_event(spark, root)
    published = spark.table("dwh.fct_loan_state_event")
    assert published.columns == [*events.columns, "_loaded_at"]
    assert compare.same_rows(events.collect(), published.drop("_loaded_at").collect())
    staged = warehouse.stage_landing_book(spark, root)
    assert spark.table("stg.monthly_performance").schema == staged.schema
    keys = spark.table("mart_finance.ecl_allowance").select("ecl_allowance_key")
    assert keys.distinct().count() == keys.count() == seen(first)["mart_finance", "ecl_allowance"][1]

    def stop(*args):
        raise build.GateFailure("a blocking gate fails")  # after all tables are written

    with monkeypatch.context() as stopped:
        stopped.setattr(build, "require_gates", stop)
        with pytest.raises(build.GateFailure):
            catalog.publish_catalog(spark, root, out)
    before = {r["loaded_at"] for r in first}
    assert {r["_loaded_at"] for r in spark.table("dwh.dim_loan").select("_loaded_at").distinct().collect()} == before
    assert spark.table("dwh.dim_loan").count() == seen(first)["dwh", "dim_loan"][1]

    again = catalog.publish_catalog(spark, root, out).collect()
    assert seen(again) == seen(first)
    assert {r["loaded_at"] for r in again}.isdisjoint(before)
    assert spark.table("mart_risk.vintage_curve").select("_loaded_at").distinct().count() == 1
