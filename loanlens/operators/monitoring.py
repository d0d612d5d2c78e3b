"""Watch builds over time: row counts and columns of each build, and what is unusual about them."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HISTORY = (
    "build string, table_name string, row_count long, columns array<struct<name: string, type: string>>, recorded_at timestamp"
)
#: Earlier builds needed before a row count can be called unusual, and how many deviations are.
LEAST_BUILDS = 3
MOST_DEVIATIONS = 3.0


def record_build(build: str, tables: Mapping[str, DataFrame], history: str) -> None:
    """Add the row counts and columns of a build's tables to the history stored at ``history``.

    Nothing is rewritten: of several entries for one build and table the newest counts.
    """
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    spark: SparkSession | None = None
    rows = []
    for name, table in tables.items():
        spark = table.sparkSession
        columns = [(f.name, f.dataType.simpleString()) for f in table.schema.fields]
        rows.append((build, name, table.count(), columns, now))
    if spark is not None:
        spark.createDataFrame(rows, HISTORY).coalesce(1).write.mode("append").parquet(history)


def judge_builds(history: DataFrame) -> DataFrame:
    """One row per build and table, in order of build ids, with what changed since the build before.

    A row count is an anomaly if it fell, or if it lies more than three standard deviations from
    the mean of all earlier builds, of which there must be at least three with different counts.
    ``changed_columns`` names columns that came, went or changed their type.
    """
    entries = (
        history.groupBy("build", "table_name")
        .agg(F.max_by(F.struct("row_count", "columns"), "recorded_at").alias("entry"))
        .select("build", "table_name", "entry.*")
    )
    in_order = Window.partitionBy("table_name").orderBy("build")  # one row per build
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    deviation = F.stddev_samp("row_count").over(earlier)
    known = (F.count("*").over(earlier) >= LEAST_BUILDS) & (deviation > 0)
    before = F.lag("columns").over(in_order)
    changed = F.concat(F.array_except("columns", "_before"), F.array_except("_before", "columns"))
    judged = entries.select(
        "*",
        F.lag("row_count").over(in_order).alias("previous_row_count"),
        F.when(known, (F.col("row_count") - F.avg("row_count").over(earlier)) / deviation).alias("z_score"),
        F.coalesce(before, "columns").alias("_before"),
    )
    fell = F.coalesce(F.col("row_count") < F.col("previous_row_count"), F.lit(False))
    far = F.coalesce(F.abs("z_score") > MOST_DEVIATIONS, F.lit(False))
    return judged.select(
        "build",
        "table_name",
        "row_count",
        "previous_row_count",
        "z_score",
        (fell | far).alias("is_anomaly"),
        F.array_sort(F.array_distinct(F.transform(changed, lambda c: c["name"]))).alias("changed_columns"),
    )
