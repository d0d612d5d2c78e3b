"""Session settings and the shared working folder.

The defaults suit large books: adaptive execution re-plans joins and
coalesces partitions at run time, skew handling splits hot loan or borrower
partitions, and the UI stays off for batch runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "loanlens", **conf) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    folder of its own; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="loanlens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_folder(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder under the shared checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/loanlens-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str = "table") -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared checkpoint folder, and read back.

    It cuts the lineage as a checkpoint does, takes less room, and tells Spark the table's size.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for local filesystem checks."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
