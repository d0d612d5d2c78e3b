"""Document tables for the corpus operators, with the odd rows that real ones hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, cluster int"


def prose(seed: int, words: int, stock: str = "abcdefgh") -> str:
    """Random words, made up for the tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(stock, k=draw.randint(2, 6))) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Null and blank texts, copies, near copies, shared passages, one long text and null columns."""
    shared = prose(1, 45)
    texts = [None, "", " \t\n", "Word", "one two", "Ünder   ground", None, "a a a a a a a a a a a a a a a a a a a a a a a a a"]
    texts += [prose(i, 60) for i in range(10, 22)]
    texts += [prose(10, 60), prose(10, 60).replace(" ", "\n "), prose(11, 60).upper()]
    texts += [prose(30, 15) + " " + shared, shared + " " + prose(31, 9), shared + "\n" + shared]
    base = prose(40, 200).split()
    texts += [" ".join(base), " ".join([*base[:100], "changed", *base[101:]]), " ".join(base[:190])]
    texts += [prose(50, 9000)]
    rows = [(i * 3, t, ("en", "fr", None)[i % 3], (None, "web", "books", "news")[i % 4]) for i, t in enumerate(texts)]
    return [(*r, 0, "clash", "clash", 7) for r in rows]


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("odd"))
    rows = odd_documents()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], (1, 0, None)[i % 3], 0) for i, r in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return odd_documents()
