"""Shards of near-equal size by sampled splitters.

Records are ordered by a key that puts equal texts side by side.  Keys are
sampled with a chance proportional to record size, quantiles of the sample
become range boundaries, and every record goes to its range.  Ranges that turn
out overfull are subdivided.  A group of equal texts of any size spreads over
as many ranges as it needs, because the low bits of the key come from the
record's id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.texts import documents, saved

ID_BITS = 24


def split_points(keys: np.ndarray, weights: np.ndarray, ranges: int) -> np.ndarray:
    """Keys that cut the weighted sample into ``ranges`` parts of equal weight."""
    if not len(keys):
        return np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    reached = np.cumsum(weights[order])
    marks = reached[-1] * np.arange(1, ranges) / ranges
    return np.unique(keys[order][np.searchsorted(reached, marks)])


def between_groups(splitters: np.ndarray, large: np.ndarray) -> np.ndarray:
    """Splitters moved to the start of their group, unless it is one of the ``large`` ones, which may be cut."""
    groups = splitters >> ID_BITS
    return np.unique(np.where(np.isin(groups, large), splitters, groups << ID_BITS))


def range_of(key, splitters: np.ndarray):
    """The number of splitters at or below the key, as a column."""

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype(np.int32))

    return find(key)


def subdivide(splitters: np.ndarray, sizes: dict[int, int], most: float) -> np.ndarray:
    """Splitters with extra, evenly spaced ones inside each range that holds more than ``most``."""
    edges = [-(1 << 63), *splitters.tolist(), (1 << 63) - 1]
    extra = []
    for at, size in sizes.items():
        parts = int(size // most) + 1
        low, high = edges[at], edges[at + 1]
        extra += [low + (high - low) * i // parts for i in range(1, parts)]
    return np.unique(np.array([*splitters.tolist(), *extra], np.int64))


def shard(
    records: DataFrame, shards: int = 8, ranges_per_shard: int = 32, samples_per_range: int = 64
) -> DataFrame:
    """Assign each record to one of ``shards`` shards of near-equal total size.

    ``records`` has ``doc_id``, ``size`` (long, at least 1) and ``group_key``
    (long, equal for records that belong together); other columns are kept.
    Adds ``shard`` and ``slot``, the record's gapless position in its shard.
    A group stays in one shard unless it is larger than a range, so shard sizes
    differ by about one range or one record.  The sample that comes to the
    driver has about ``shards * ranges_per_shard * samples_per_range`` keys,
    whatever the input.  Repeated rows are placed one by one; an empty input
    gives an empty result.
    """
    low = F.xxhash64(F.col("doc_id"), F.lit("shard")).bitwiseAND(F.lit((1 << ID_BITS) - 1))
    high = F.shiftleft(F.shiftright(F.col("group_key"), ID_BITS), ID_BITS)
    keyed = saved(records.withColumn("_key", high.bitwiseOR(low)))

    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    step = max(1.0, total / (ranges * samples_per_range))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = keyed.where(chance < F.col("size") / F.lit(step)).select(
        "_key", F.greatest(F.col("size").cast("double"), F.lit(step)).alias("weight")
    ).toPandas()
    groups = keyed.groupBy(F.shiftright("_key", ID_BITS).alias("group")).agg(F.sum("size").alias("size"))
    large = np.array([r["group"] for r in groups.where(F.col("size") > total / ranges).collect()], np.int64)  # fewer than ranges
    splitters = split_points(sample["_key"].to_numpy(np.int64), sample["weight"].to_numpy(float), ranges)
    splitters = between_groups(splitters, large)

    most = 2.0 * total / ranges
    filled = keyed.groupBy(range_of(F.col("_key"), splitters).alias("range")).agg(F.sum("size").alias("size"))
    overfull = {r["range"]: r["size"] for r in filled.where(F.col("size") > most).collect()}
    splitters = between_groups(subdivide(splitters, overfull, most), large)
    ranged = saved(keyed.withColumn("_range", range_of(F.col("_key"), splitters)))

    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("_range")
        .agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
        .select(
            "_range",
            F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        )
    )
    order = Window.partitionBy("_range").orderBy("group_key", "doc_id", "size")
    group = Window.partitionBy("_range", "group_key")
    end = F.col("_bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = (
        ranged.join(starts, "_range")
        .withColumn("_end", end)
        .withColumn("_index", F.col("_rows_before") + F.row_number().over(order) - 1)
        .withColumn("_group_size", F.sum("size").over(group))
        .withColumn("_group_end", F.min("_end").over(group))
    )
    whole = F.col("_group_size") <= F.lit(total / ranges)
    middle = F.when(whole, F.col("_group_end")).otherwise(F.col("_end")) - F.lit(0.5)
    placed = saved(
        placed.withColumn("shard", F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int"))
        .drop("_key", "_range", "_bytes_before", "_rows_before", "_end", "_group_size", "_group_end")
    )
    first = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
    return placed.join(first, "shard").withColumn("slot", F.col("_index") - F.col("_first")).drop("_index", "_first")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes; copies of a text share a shard.

    A document's size is its text's UTF-8 bytes plus 1; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    records = documents(spark, folder, "doc_id", "text").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group_key"),
    )
    return shard(records).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
