"""Quality rules by robust multivariate outliers.

Word statistics of each document become a vector.  For every language and
source, the minimum-covariance-determinant method finds the half of the
documents that lie closest together, so that bad ones may be nearly as many; their mean and covariance measure how
far each document is from the bulk.  Documents beyond the cut are rejected.

Everything is a DataFrame expression.  The covariance is kept as its Cholesky
factor, so a Mahalanobis distance is a short chain of subtractions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.texts import SPACE, documents, let, saved, spread_join

WINDOW = 8
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: The vector's parts and the least spread that each may have, in its own unit.
PARTS = {"length": 0.5, "word_size": 0.25, "symbols": 0.25, "line_copies": 0.1, "word_copies": 0.1}
CORE = 0.5
MEDIAN_CHI2 = 4.3515  # median of the chi-square distribution with five degrees of freedom


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of eight whose word sequence occurs twice or more, from an array of word hashes."""

    def paired(a: Column, distance: int) -> Column:
        return F.transform(a, lambda x, i: x.bitwiseXOR(F.shiftleft(F.get(a, i + distance), distance)))

    def covered(keys: Column) -> Column:
        def copies(ranked: Column) -> Column:
            def like(row: Column, index: Column) -> Column:
                return F.coalesce(row["key"] == F.get(ranked, index)["key"], F.lit(False))

            numbered = F.transform(ranked, lambda row, i: F.when(like(row, i - 1) | like(row, i + 1), row["at"]))
            return F.array_sort(F.filter(numbered, lambda at: at.isNotNull()))

        ranked = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
        spans = let(let(ranked, copies), lambda at: F.transform(
            at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))
        ))
        total = F.aggregate(spans, F.lit(0), lambda a, x: a + x)
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), total).otherwise(0)

    windows = let(paired(hashes, 1), lambda two: let(paired(two, 2), lambda four: paired(four, 4)))
    keys = F.slice(windows, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
    return F.when(F.size(hashes) > WINDOW, let(keys, covered)).otherwise(0)


def statistics(docs: DataFrame) -> DataFrame:
    """Add the struct ``stats`` of word statistics of ``text``; a null text has none of anything."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed != "", F.split(trimmed, f"{SPACE}+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda a, x: a + F.length(x)).alias("word_chars"),
        let(F.transform(w, lambda x: F.xxhash64(x)), repeated_words).cast("long").alias("n_repeat_words"),
    ))
    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")
    copies = let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long")
    return docs.withColumn("stats", of_words).withColumns({"n_symbols": symbols, "n_dup_lines": copies})


def vector(rows: DataFrame) -> dict[str, Column]:
    """The transformed statistics, rounded so that exact percentiles stay small."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    parts = {
        "length": F.log1p("n_words"),
        "word_size": F.col("word_chars") / words,
        "symbols": F.log1p(100 * F.col("n_symbols") / chars),
        "line_copies": F.log1p("n_dup_lines"),
        "word_copies": F.sqrt(F.col("n_repeat_words") / words),
    }
    return {name: F.round(value, 2) for name, value in parts.items()}


def peer_groups(rows: DataFrame, least: int) -> DataFrame:
    """Add ``_group``: language and source, or the language's or the table's small groups taken together.

    A missing language or source counts as one more value.
    """
    both = F.to_json(F.struct("lang", "source"))
    sizes = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    rest = sizes.where(F.col("n") < least).groupBy("lang").agg(F.sum("n").alias("rest"))
    named = sizes.join(rest.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        both.alias("_pair"),
        F.when(F.col("n") >= least, both)
        .when(F.col("rest") >= least, F.concat(F.lit("small sources of "), F.to_json(F.struct("lang"))))
        .otherwise("small sources")
        .alias("_group"),
    )
    return spread_join(rows.withColumn("_pair", both), named, ["_pair"]).drop("_pair")


def distance(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``_d2``, the squared Mahalanobis distance, from each group's mean and Cholesky factor."""
    joined = spread_join(rows, model, ["_group"])
    names, solved = list(PARTS), {}
    for i, a in enumerate(names):
        gone = reduce(lambda x, y: x + y, [F.col(f"_l_{i}_{j}") * F.col(f"_y_{j}") for j in range(i)], F.lit(0.0))
        joined = joined.withColumn(f"_y_{i}", (F.col(a) - F.col(f"_m_{i}") - gone) / F.col(f"_l_{i}_{i}"))
        solved[a] = F.col(f"_y_{i}") * F.col(f"_y_{i}")
    total = reduce(lambda x, y: x + y, solved.values())
    return joined.withColumn("_d2", total).drop(*[c for c in joined.columns if c[:3] in ("_m_", "_l_", "_y_")])


def spread_of(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group; no part spreads less than its floor."""
    names = list(PARTS)
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    model = rows.groupBy("_group").agg(
        *[F.avg(a).alias(f"_m_{i}") for i, a in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"_c_{j}_{i}") for i, j in pairs],
    )
    for j, b in enumerate(names):
        for i in range(j, len(names)):
            known = [F.col(f"_l_{i}_{k}") * F.col(f"_l_{j}_{k}") for k in range(j)]
            left = reduce(lambda x, y: x - y, known, F.col(f"_c_{i}_{j}"))
            value = F.sqrt(F.greatest(left, F.lit(0.0)) + PARTS[b] ** 2) if i == j else left / F.col(f"_l_{j}_{j}")
            model = model.withColumn(f"_l_{i}_{j}", value)
    return saved(model.drop(*[f"_c_{j}_{i}" for i, j in pairs]))


def closeness(d2: Column) -> Column:
    """A distance on a rounded log scale: few distinct values, so exact percentiles need little memory."""
    return F.round(F.log1p(d2), 2)


def robust_distances(rows: DataFrame, steps: int = 4) -> DataFrame:
    """Add ``_d2`` under the minimum-covariance-determinant estimate of each ``_group``.

    The start is each part's median and median deviation.  Every step keeps the
    closest half of a group and measures anew from their mean and
    covariance, which never raises the determinant.  The last distances are
    scaled so that each group's median is that of a normal distribution.
    """
    names = list(PARTS)
    middle = rows.groupBy("_group").agg(*[F.percentile(a, 0.5).alias(f"_m_{i}") for i, a in enumerate(names)])
    far = spread_join(rows, middle, ["_group"]).groupBy("_group").agg(
        *[F.first(f"_m_{i}").alias(f"_m_{i}") for i in range(len(names))],
        *[F.percentile(F.round(F.abs(F.col(a) - F.col(f"_m_{i}")), 2), 0.5).alias(f"_s_{i}") for i, a in enumerate(names)],
    )
    start = {f"_l_{i}_{j}": F.lit(0.0) for i in range(len(names)) for j in range(i)}
    start |= {f"_l_{i}_{i}": F.greatest(1.4826 * F.col(f"_s_{i}"), F.lit(PARTS[a])) for i, a in enumerate(names)}
    model = saved(far.withColumns(start).drop(*[f"_s_{i}" for i in range(len(names))]))
    for _ in range(steps):
        measured = distance(rows, model)
        limits = measured.groupBy("_group").agg(F.percentile(closeness(F.col("_d2")), CORE).alias("_limit"))
        model = spread_of(spread_join(measured, limits, ["_group"]).where(closeness(F.col("_d2")) <= F.col("_limit")))
    measured = distance(rows, model)
    scale = measured.groupBy("_group").agg(F.percentile(closeness(F.col("_d2")), 0.5).alias("_mid"))
    factor = F.greatest(F.expm1("_mid") / MEDIAN_CHI2, F.lit(1.0))
    return spread_join(measured, scale, ["_group"]).withColumn("_d2", F.col("_d2") / factor).drop("_mid")


def judge(docs: DataFrame, cut: float = 90.0, least: int = 50) -> DataFrame:
    """Word statistics and verdict for each document.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``.  A document fails the base
    rule with fewer than 20 words, or with over 30 % of its words in repeated
    windows of eight.  Of the others, those whose squared distance exceeds
    ``cut`` are rejected.  Groups of fewer than ``least`` documents are measured
    with their language's other small groups.  An empty table gives an empty result.
    """
    stats = saved(statistics(docs).select("doc_id", "lang", "source", "stats.*", "n_symbols", "n_dup_lines"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    base = stats.withColumn("base_failed", failed)
    passed = base.where("not base_failed")
    measured = robust_distances(saved(peer_groups(passed, least).withColumns(vector(passed))))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (
        measured.select(*names, (F.col("_d2") <= cut).alias("kept"), F.col("_d2").alias("distance"))
        .unionByName(base.where("base_failed").select(*names, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")))
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document, measured against its language and source."""
    return judge(documents(spark, folder, "doc_id", "text", "lang", "source"))
