"""A history-keeping table of landed batches, on plain Parquet.

Each load is written once, under its own ``load_id`` partition, and never
rewritten: a *replace* load supersedes everything before it and an *append*
load adds to it, so the table as it stood after any load stays readable.
A small load log (one row per load, in the hidden ``_loads`` folder) keeps
each load's mode, time and schema; adding a nullable column records a
widened schema in the log and rewrites no file.

Every try at a load writes to a ``run_id`` partition of its own, and the log
entry that ends the load names it.  Rows of a load that stopped part way are
therefore never read, and the load can simply be repeated.

This gives the user-visible results of a snapshot table format (replace,
append, read as of a load, add a column) with a ``load_id`` partition
column.  It is not a table format and offers no isolation between
concurrent writers.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LOG_SCHEMA = StructType(
    [
        StructField("load_id", LongType()),
        StructField("load_mode", StringType()),
        StructField("loaded_at", TimestampType()),
        StructField("schema_json", StringType()),
        StructField("run_id", StringType()),
    ]
)


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/_loads"


def read_load_log(spark: SparkSession, path: str) -> list:
    """The load log, oldest first.  It holds one small row per load, not data."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(_log_path(path))
    except AnalysisException:
        return []
    return sorted(log.collect(), key=lambda r: (r["load_id"], r["loaded_at"]))


def _log(spark: SparkSession, path: str, entry: tuple) -> None:
    spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(path))


def _current_schema(log: list) -> StructType | None:
    fields: dict[str, StructField] = {}
    for row in log:
        for f in StructType.fromJson(json.loads(row["schema_json"])).fields:
            fields.setdefault(f.name, f)
    return StructType(list(fields.values())) if fields else None


def land_batch(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    load_id: int | None = None,
    mode: str = "append",
) -> int:
    """Land ``df`` as a new load by ``replace`` or ``append``; returns its load id.

    Rows are stamped with ``load_id``, ``load_mode`` and ``loaded_at``.
    Earlier loads are never touched, so every one stays readable.  A load that
    stopped before it returned can be repeated under the same id.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    log = read_load_log(spark, path)
    used = {r["load_id"] for r in log if r["load_mode"] != "schema"}
    if load_id is None:
        load_id = max([r["load_id"] for r in log], default=0) + 1
    if load_id in used:
        raise ValueError(f"load {load_id} already exists in {path}")
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    stamped = df.select(
        *df.columns,
        F.lit(int(load_id)).cast("long").alias("load_id"),
        F.lit(mode).alias("load_mode"),
        F.lit(now).cast("timestamp").alias("loaded_at"),
    )
    run_id = uuid.uuid4().hex
    rows = stamped.withColumn("run_id", F.lit(run_id))
    rows.write.mode("append").option("compression", "zstd").partitionBy("load_id", "run_id").parquet(path)
    data_schema = StructType([f for f in stamped.schema.fields if f.name != "load_id"])
    _log(spark, path, (int(load_id), mode, now, json.dumps(data_schema.jsonValue()), run_id))
    return int(load_id)


def add_column(spark: SparkSession, path: str, name: str, data_type=StringType()) -> None:
    """Add a nullable column to the table's schema; no data file is rewritten."""
    log = read_load_log(spark, path)
    current = _current_schema(log) or StructType([])
    if name in current.fieldNames():
        return
    widened = StructType(current.fields + [StructField(name, data_type, True)])
    load_id = max([r["load_id"] for r in log], default=0)
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    _log(spark, path, (int(load_id), "schema", now, json.dumps(widened.jsonValue()), None))


def current_schema(spark: SparkSession, path: str) -> StructType:
    schema = _current_schema(read_load_log(spark, path))
    if schema is None:
        raise ValueError(f"no loads in {path}")
    return StructType(schema.fields + [StructField("load_id", LongType())])


def visible_loads(log: list, target: int | None = None) -> list[int]:
    """Load ids that make up the table after ``target``: the latest replace at or before it, then appends."""
    loads = [(r["load_id"], r["load_mode"]) for r in log if r["load_mode"] in ("replace", "append")]
    if target is not None:
        loads = [lm for lm in loads if lm[0] <= target]
    start = max([lid for lid, m in loads if m == "replace"], default=None)
    return [lid for lid, _ in loads if start is None or lid >= start]


def _read_loads(spark: SparkSession, path: str, log: list, ids: list[int]) -> DataFrame:
    """Rows of the given loads, each from the run that finished it."""
    runs = [r["run_id"] for r in log if r["run_id"] and r["load_id"] in ids]
    rows = spark.read.schema(current_schema(spark, path).add("run_id", StringType())).parquet(path)
    return rows.filter(F.col("load_id").isin(ids) & F.col("run_id").isin(runs)).drop("run_id")


def read_as_of_load(spark: SparkSession, path: str, load_id: int | None = None) -> DataFrame:
    """The table as it stood after ``load_id`` (latest when None); prunes to those partitions."""
    log = read_load_log(spark, path)
    return _read_loads(spark, path, log, visible_loads(log, load_id))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current table with the widened schema; older rows read added columns as NULL."""
    return read_as_of_load(spark, path, None)


def load_history(spark: SparkSession, path: str) -> DataFrame:
    """Loads oldest first with mode, rows written and the current column list.

    Row counts come from one grouped scan of the ``load_id`` partitions.
    """
    log = read_load_log(spark, path)
    schema = current_schema(spark, path)
    columns = ",".join(f.name for f in schema.fields)
    loads = spark.createDataFrame(
        [(r["load_id"], r["load_mode"]) for r in log if r["load_mode"] in ("replace", "append")],
        "load_id long, load_mode string",
    )
    rows = _read_loads(spark, path, log, [r["load_id"] for r in log])
    counts = rows.groupBy("load_id").agg(F.count("*").cast("long").alias("row_count"))
    return (
        loads.join(counts, "load_id", "left")
        .select(
            "load_id",
            "load_mode",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.lit(columns).alias("current_columns"),
        )
        .orderBy("load_id")
    )
