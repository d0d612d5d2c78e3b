"""Replace and append loads, reads as of a load, and an added column."""

from __future__ import annotations

import pytest

from loanlens.sources import history


def batch(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "loan_id string")


def test_replace_append_and_as_of(spark, tmp_path):
    path = str(tmp_path / "t")
    history.land_batch(spark, batch(spark, ["a", "b"]), path, 1, "replace")
    history.land_batch(spark, batch(spark, ["c"]), path, 2, "replace")
    history.land_batch(spark, batch(spark, ["d"]), path, 3, "append")
    def ids(df):
        return sorted(r["loan_id"] for r in df.collect())

    assert ids(history.read_as_of_load(spark, path, 1)) == ["a", "b"]
    assert ids(history.read_as_of_load(spark, path, 2)) == ["c"]
    assert ids(history.read_as_of_load(spark, path, 3)) == ["c", "d"]
    assert ids(history.read_current(spark, path)) == ["c", "d"]


def test_replace_twice_once_append_twice_twice(spark, tmp_path):
    path = str(tmp_path / "t")
    history.land_batch(spark, batch(spark, ["a", "b"]), path, mode="replace")
    history.land_batch(spark, batch(spark, ["a", "b"]), path, mode="replace")
    assert history.read_current(spark, path).count() == 2
    history.land_batch(spark, batch(spark, ["a", "b"]), path, mode="append")
    assert history.read_current(spark, path).count() == 4
    rows = history.load_history(spark, path).collect()
    assert [(r["load_id"], r["load_mode"], r["row_count"]) for r in rows] == [(1, "replace", 2), (2, "replace", 2), (3, "append", 2)]


def test_added_column_reads_null_on_old_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    history.land_batch(spark, batch(spark, ["a"]), path, mode="replace")
    history.add_column(spark, path, "note")
    from pyspark.sql import functions as F

    history.land_batch(spark, batch(spark, ["b"]).withColumn("note", F.lit("x")), path, mode="append")
    rows = {r["loan_id"]: r["note"] for r in history.read_current(spark, path).collect()}
    assert rows == {"a": None, "b": "x"}
    cols = history.load_history(spark, path).collect()[0]["current_columns"]
    assert cols.split(",") == ["loan_id", "load_mode", "loaded_at", "note", "load_id"]


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_a_load_repeated_after_a_stop_gives_its_rows_once(spark, tmp_path, monkeypatch, mode):
    path = str(tmp_path / "t")
    history.land_batch(spark, batch(spark, ["a"]), path, mode="append")
    with monkeypatch.context() as stopped:

        def fail(*args):
            raise KeyboardInterrupt

        stopped.setattr(history, "_log", fail)
        with pytest.raises(KeyboardInterrupt):
            history.land_batch(spark, batch(spark, ["b", "c"]), path, 2, mode)
    assert [r["loan_id"] for r in history.read_current(spark, path).collect()] == ["a"]
    history.land_batch(spark, batch(spark, ["b", "c"]), path, 2, mode)
    expected = ["b", "c"] if mode == "replace" else ["a", "b", "c"]
    assert sorted(r["loan_id"] for r in history.read_current(spark, path).collect()) == expected
    assert [r["row_count"] for r in history.load_history(spark, path).collect()] == [1, 2]
    with pytest.raises(ValueError):
        history.land_batch(spark, batch(spark, ["b"]), path, 2, mode)
