"""Mix sources to target weights, cut at each source's exact word budget.

Each source's documents are put in random order by a hash key: ranges of the
key first, then the order within each range.  Prefix sums of word counts over
ranges and within them tell every document how many words of its source come
before it, so the budget is cut exactly without gathering a source in one
task.  A budget larger than its source takes whole passes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.texts import WORD, documents, saved, word_count

#: Fewest bits of the key that name its range, and the rows of a whole table that may share a range.
RANGE_BITS = 10
RANGE_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), passes: int = 3) -> DataFrame:
    """Word targets per source from a table of ``source`` and ``source_size``.

    Sources ordered by code point, null last, get ``weights`` in turn and share
    the total size of all of them.  No target exceeds ``passes`` times its
    source; what such sources cannot take goes to the others by weight.

    Targets are ``min(cap, level * weight)``.  With sources sorted by cap per
    weight, assuming that all sources before one are at their caps gives a
    level, and the largest of these levels is the one at which all shares add up.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(w) for w in weights])
    weighted = sizes.withColumn("weight", F.get(listed, (F.row_number().over(order) - 1) % len(weights)))
    capped = weighted.withColumn("cap", F.col("source_size") * passes)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full) / rest
    return (
        capped.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def range_bits(rows: int) -> int:
    """Key bits that keep each range of a table of ``rows`` rows small enough to sort in one task."""
    return max(RANGE_BITS, (rows // RANGE_ROWS).bit_length())


def mix(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), passes: int = 3, seed: int = 17, bits: int = RANGE_BITS
) -> DataFrame:
    """Words that the mix takes of each document.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words, long) and any other
    columns, which are kept.  Adds ``source_size``, ``target`` and ``taken``.
    ``taken`` is up to ``passes`` times ``size``; one document per source may be
    taken in part, to meet the rounded target exactly.  The order depends only
    on ``doc_id`` and ``seed``, so reruns agree.  Documents of size 0 take 0.
    Each source is sorted in ``2 ** bits`` ranges; the result is the same for any number.
    """
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    part = F.to_json(F.struct("source"))  # never null, so the join below finds rows where the window left them
    keyed = docs.withColumns({"_key": key, "_span": F.shiftrightunsigned(key, 64 - bits).cast("int"), "_part": part})

    spans = keyed.groupBy("source", "_span").agg(F.sum("size").alias("_span_size"))
    targets = source_targets(spans.groupBy("source").agg(F.sum("_span_size").alias("source_size")), weights, passes)
    earlier = Window.partitionBy("source").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select(
        F.col("source").alias("_source"),
        part.alias("_part"),
        "_span",
        F.coalesce(F.sum("_span_size").over(earlier), F.lit(0)).alias("_before_span"),
    )
    starts = starts.join(targets, starts["_source"].eqNullSafe(targets["source"])).drop("source", "_source")

    within = Window.partitionBy("_part", "_span").orderBy("_key", "doc_id", "size")
    ordered = keyed.withColumn("_through", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    joined = ordered.join(starts, ["_part", "_span"])
    budget = F.round("target").cast("long")
    full_passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    before = F.col("_before_span") + F.col("_through") - F.col("size")
    rest = F.least(F.col("size"), F.greatest(F.lit(0), budget - full_passes * F.col("source_size") - before))
    return joined.withColumn("taken", full_passes * F.col("size") + rest).drop(
        "_key", "_span", "_part", "_through", "_before_span"
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), passes: int = 3) -> DataFrame:
    """The documents of the mix, repeated as often as it takes them, in the columns of ``docs``.

    A document taken in part ends after its last budgeted word; its words are
    then joined by single blanks.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("doc"))
    taken = mix(rows, weights, passes, bits=range_bits(docs.count())).where("taken > 0")
    copies = taken.withColumn("left", F.explode(F.expr("sequence(taken, 1, -size)")))
    words = F.regexp_extract_all("doc.text", F.lit(f"({WORD})"))
    cut = F.array_join(F.slice(words, 1, F.col("left").cast("int")), " ")
    text = F.when(F.col("left") < F.col("size"), cut).otherwise(F.col("doc.text"))
    return copies.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when sources share the corpus by weights 1, 2, 3 in turn."""
    sized = saved(documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix(sized, bits=range_bits(sized.count())).select("doc_id", "size", "source_size", "target", "taken")
