"""Column expressions and table access that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import checkpoint_dir, new_run_folder

#: White space in every operator: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(f"{folder}/documents.parquet")
    return df.select(*columns) if columns else df


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, so that a lost executor costs no rerun."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def spread_join(rows: DataFrame, small: DataFrame, keys: list[str], how: str = "inner", salts: int = 16) -> DataFrame:
    """Join on ``keys`` where one key may hold a large share of ``rows``.

    Rows of a key are dealt to ``salts`` tasks by their content, and ``small``, which has one row
    per key, goes to each of them.
    """
    salt = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in keys]), F.lit(salts)).cast("int")
    everywhere = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", salt).join(everywhere, [*keys, "_salt"], how).drop("_salt")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def piece_of(text: str, key: str, chars: int) -> Column:
    """At most ``chars`` characters of column ``text``, from a place that the hash of column ``key`` chooses."""
    places = F.greatest(F.length(text) - chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(key, F.lit("piece")), places).cast("int") + 1
    return F.substring(text, start, F.lit(chars))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, label: str, **options) -> DataFrame:
    """``df`` written as Parquet to a new folder in the cluster's shared checkpoint folder; for wide or bulky rows.

    ``options`` are those of the Parquet writer.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
