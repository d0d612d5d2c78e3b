"""Exact deduplication by combining winners in stages, safe for texts with very many copies.

Copies first meet inside each input partition (the map-side half of the first
aggregation), then within salted digest groups, and last the winners of all
salts meet.  Every stage groups by the whole normalised text beside its digest,
so two texts with one digest never merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.texts import SPACE, documents


def normalised(text: Column) -> Column:
    """The text without white space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", "")


def text_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per distinct normalised text: ``text_sha256``, ``keep_id`` and ``group_size``.

    Of equal texts the one with the most code points stays, then the smallest ``doc_id``.
    """
    rank = F.struct(F.length(F.coalesce("text", F.lit(""))).alias("n"), (-F.col("doc_id")).alias("id"))
    rows = docs.select(
        normalised(F.col("text")).alias("content"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
        rank.alias("best"),
    ).select(F.sha2("content", 256).alias("text_sha256"), "salt", "content", "best")
    salted = rows.groupBy("text_sha256", "salt", "content").agg(
        F.max("best").alias("best"), F.count("*").alias("group_size")
    )
    return (
        salted.groupBy("text_sha256", "content")
        .agg(F.max("best").alias("best"), F.sum("group_size").alias("group_size"))
        .select("text_sha256", (-F.col("best.id")).alias("keep_id"), "group_size")
    )


def dedup_report(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Every document with the one that stays for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).  A null text counts as empty, and
    all empty texts are copies of one another.  Rows that repeat a ``doc_id``
    with the same text are copies too.  An empty table gives an empty result.
    """
    members = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return members.join(text_groups(docs, salts), "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct normalised text, all columns kept.

    Rows without a ``doc_id`` count as one more id: they stay if no copy has an id.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    keep = text_groups(docs).select(F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("_id"), F.col("text_sha256").alias("_digest"))
    rows = docs.select(key.alias("_id"), F.sha2(normalised(F.col("text")), 256).alias("_digest"), F.struct("*").alias("doc"))
    return rows.join(keep, ["_id", "_digest"], "left_semi").dropDuplicates(["_id", "_digest"]).select("doc.*")


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplication report of all documents."""
    return dedup_report(documents(spark, folder, "doc_id", "text"))
