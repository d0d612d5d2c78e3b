"""Readers and writers of the landing book, parameters and reports.

Every read supplies an explicit schema, so a file whose columns drift shows
up as NULLs that the column tests report instead of silently changing types.
The panel may be one Parquet folder or a Hive-partitioned one keyed by
``report_year_month``; filtering on that key prunes partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources import schemas


#: A header row, and quotes doubled inside quoted text.
CSV_TEXT = {"header": True, "escape": '"'}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a table lies under ``root``: ``name.parquet`` if that exists, else ``name``."""
    path = table_path(root, name)
    try:
        spark.read.schema(schemas.ALL_TABLES[name]).parquet(path)
    except AnalysisException:
        return f"{root.rstrip('/')}/{name}"
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing or parameter table under ``root`` with its fixed schema."""
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(stored_path(spark, root, name))


def read_landing(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan the borrowers, loans or monthly_performance landing table in place."""
    if table not in schemas.LANDING:
        raise ValueError(f"unknown landing table {table!r}")
    return read_table(spark, root, table)


def read_performance(
    spark: SparkSession, root: str, months: Iterable[str] | None = None
) -> DataFrame:
    """Read the panel, keeping only the given ``yyyy-MM`` delivery partitions.

    ``months=None`` reads everything.  Rows belong to the partition they were
    delivered in, which for late rows is after their ``report_month``.
    """
    panel = read_table(spark, root, "monthly_performance")
    if months is None:
        return panel
    wanted = sorted({str(m) for m in months})
    return panel.filter(F.col(schemas.PANEL_PARTITION).isin(*wanted))


def read_parameters(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four ECL parameter tables by name."""
    return {name: read_table(spark, root, name) for name in schemas.PARAMETERS}


def read_parameter_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A parameter table kept as CSV with a header; a header-only file is empty.

    Notes may hold commas, quotes and line breaks, and an empty one stays empty.
    A malformed line, or a header with other names, stops the run.
    """
    schema = schemas.PARAMETERS[name]
    table = spark.read.schema(schema).options(**CSV_TEXT, mode="FAILFAST", multiLine=True, enforceSchema=False).csv(path)
    return table.fillna("", subset=[c for c in schema.names if c.endswith("_source_note")])


def write_parameter_csv(table: DataFrame, path: str) -> str:
    """Write a parameter table as one CSV file that :func:`read_parameter_csv` reads back unchanged."""
    options = {**CSV_TEXT, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    table.coalesce(1).write.options(**options).csv(path)
    return path


def write_landing(
    borrowers: DataFrame,
    loans: DataFrame,
    panel: DataFrame,
    root: str,
    mode: str = "errorifexists",
) -> dict[str, str]:
    """Write the landing book as zstd Parquet, the panel partitioned by delivery month.

    Returns the written paths.
    """
    paths = {
        "borrowers": table_path(root, "borrowers"),
        "loans": table_path(root, "loans"),
        "monthly_performance": table_path(root, "monthly_performance"),
    }
    writer_opts = {"compression": "zstd"}
    borrowers.write.mode(mode).options(**writer_opts).parquet(paths["borrowers"])
    loans.write.mode(mode).options(**writer_opts).parquet(paths["loans"])
    write_partitions(panel, paths["monthly_performance"], mode)
    return paths


def write_partitions(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as zstd Parquet, one folder per delivery month.

    Rows are rebalanced by delivery month: adaptive execution splits a month that
    holds a large share of the rows (a repeated delivery) by its size and joins small ones.
    """
    spread = df.hint("rebalance", schemas.PANEL_PARTITION)
    spread.write.mode(mode).option("compression", "zstd").partitionBy(schemas.PANEL_PARTITION).parquet(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).option("compression", "zstd").parquet(path)
    return path


def export_report(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write a small aggregated report (a summary or a metric result) as CSV with a header."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path
