"""The warehouse in Spark's catalog, where one write switches all relations together.

Spark's catalog replaces one relation at a time, so a new build would show up piece by piece.
Here every relation is a catalog view that reads the rows of the newest publication only.
Rows of all builds lie beside one another, a ``build_id`` partition each, and a publication is
one row in a small table of build ids.  Adding that row is the last step of a run: until then
readers see the earlier publication, and rows that a stopped run left behind are never read.

Staged relations are views of the landing files.  A build whose tables have other columns than
before needs a new folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import columns as C
from loanlens.operators import quality as q
from loanlens.operators import staging
from loanlens.plans import build
from loanlens.plans.backtest import require_valid
from loanlens.plans.book import LoanBook
from loanlens.session import new_run_folder
from loanlens.sources import landing

SEGMENT = ("product_type", "score_band")
#: Columns that identify a row of each mart.
MART_KEYS = {
    "roll_rate_matrix": (*SEGMENT, "observation_period", "from_bucket", "to_bucket"),
    "vintage_curve": ("origination_cohort_quarter", *SEGMENT, "months_on_book"),
    "prepayment_speed": ("origination_cohort_quarter", "product_type", "months_on_book"),
    "ecl_allowance": ("loan_id", "scenario_name"),
    "ecl_summary": ("as_of_date", *SEGMENT, "ifrs9_stage", "scenario_name"),
}
#: Steps between the facts and the marts that readers may look into.
STEPS = (
    "borrower_monthly_delinquency",
    "roll_rate_observations",
    "cohort_payment_spine",
    "pd_term_structure",
    "ifrs9_staging",
    "ead_by_loan",
    "lgd_by_loan",
    "ecl_components",
)
UNDATED = ("dim_date", "dim_product")


def _staging_query(spark: SparkSession, root: str, table: str) -> str:
    """A staged landing table as SQL over its files."""
    stage = {
        "borrowers": staging.stage_borrowers,
        "loans": staging.stage_loans,
        "monthly_performance": staging.stage_performance,
    }[table]
    fields = stage(landing.read_landing(spark, root, table)).schema.fields
    columns = [f"CAST(`{staging.LANDED_NAMES.get(f.name, f.name)}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields]
    return f"SELECT {', '.join(columns)} FROM parquet.`{landing.stored_path(spark, root, table)}`"


def publish_catalog(spark: SparkSession, landing_root: str, catalog_root: str | None = None) -> DataFrame:
    """Build the warehouse and publish it in the catalog; return one row per relation as a reader sees it.

    Schemas are ``stg``, ``int``, ``dwh``, ``mart_risk`` and ``mart_finance``; rows lie under
    ``catalog_root`` (a new folder by default).  Warehouse and risk tables carry ``_loaded_at``, and
    marts a surrogate key.  ``relation_type`` is ``table`` for relations that end users query and
    ``view`` for staged rows and steps in between.  A failed blocking gate raises, and the earlier
    publication stays.
    """
    root = (catalog_root or new_run_folder(spark, "catalog")).rstrip("/")
    book = LoanBook(spark, landing_root)
    require_valid(q.validate_parameters(book.scenarios, book.lgd_parameters, book.ead_parameters))
    build_id = build.new_build_id()
    loaded_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    stored: dict[tuple[str, str], list[str]] = {}

    def write(layer: str, name: str, rows: DataFrame) -> DataFrame:
        extra = {}
        if name in MART_KEYS:
            extra[f"{name}_key"] = C.surrogate_key(*MART_KEYS[name])
        if layer == "mart_risk" or (layer == "dwh" and name not in UNDATED):
            extra["_loaded_at"] = F.lit(loaded_at).cast("timestamp")
        full = rows.withColumns(extra) if extra else rows
        path = f"{root}/{layer}/{name}/build_id={build_id}"
        landing.write_table(full, path)
        stored[layer, name] = full.columns
        return spark.read.schema(full.schema).parquet(path).select(*rows.columns)

    tables = build.write_tables(book, write)
    for name in STEPS:
        step = getattr(book, name)
        write("int", name, step() if callable(step) else step)
    build.require_gates(book, tables, f"{root}/quality_results", build_id)

    for schema in ("stg", "int", "dwh", "mart_risk", "mart_finance"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{root}/schemas/{schema}'")
    publication = spark.createDataFrame([(build_id, loaded_at)], "build_id string, loaded_at timestamp").coalesce(1)
    log = f"{root}/publications"
    relations = [("stg", t, "view") for t in ("borrowers", "loans", "monthly_performance")]
    publication.limit(0).write.mode("append").parquet(log)  # so that new views have a table of builds to read
    for _, table, _ in relations:
        spark.sql(f"CREATE OR REPLACE VIEW stg.{table} AS {_staging_query(spark, landing_root, table)}")
    for (layer, name), columns in stored.items():
        if name == "allowance_rows":
            continue
        newest = f"(SELECT max(build_id) FROM parquet.`{log}`)"
        listed = ", ".join(f"`{c}`" for c in columns)
        rows = f"SELECT {listed} FROM parquet.`{root}/{layer}/{name}` WHERE build_id = {newest}"
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {rows}")
        relations.append((layer, name, "view" if layer == "int" else "table"))
    publication.write.mode("append").parquet(log)

    counts = [
        spark.table(f"{schema}.{name}").agg(F.count("*").alias("row_count")).select(
            F.lit(schema).alias("schema_name"),
            F.lit(name).alias("relation_name"),
            F.lit(kind).alias("relation_type"),
            "row_count",
            F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        )
        for schema, name, kind in relations
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
