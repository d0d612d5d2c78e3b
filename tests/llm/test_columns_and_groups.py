"""Groups that must stay together, columns that must stay, and ids of special tokens."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm import components, exact_dedup, language_id, line_quality, outliers, packing, sharding
from loanlens.llm.texts import piece_of


def test_small_groups_of_equal_texts_share_a_shard(spark):
    records = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit(10).cast("long").alias("size"), F.xxhash64(F.col("id") % 500).alias("group_key")
    )
    shards, sizes = defaultdict(set), defaultdict(int)
    for r in sharding.shard(records).collect():
        shards[r["group_key"]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(len(found) == 1 for found in shards.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 200_000 / 256 + 400


def test_deduplication_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5), (2, "ab", "y", 6), (3, None, "z", 7)], "doc_id long, text string, _id string, _digest int")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "a b", "x", 5), (3, None, "z", 7)]


def test_the_quality_filter_keeps_columns_of_any_name(spark):
    good, bad = "A plain line of text about the day.\nAnd another one.", "$$$ 1 1 1 1\n#### 0 0"  # made up for the test
    rows = [(i, (bad, good)[i % 2], 0.25) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    kept = line_quality.drop_bad(docs, labels)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {r for r in rows if r[0] % 2}


def test_language_pieces_come_from_the_whole_text(spark):
    shared = "0123456789 " * 60  # an opening that tells nothing, longer than a piece
    stock = {"aa": "bana mala kala ", "oo": "bono molo kolo "}
    rows = [(i, shared + stock[lang] * 400, lang) for i, lang in enumerate(["aa", "oo"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_on(docs)
    unseen = spark.createDataFrame([(1, "kala bana"), (2, "kolo bono")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify(unseen, model).collect()} == {1: "aa", 2: "oo"}


def test_pieces_are_bounded_and_lie_in_their_texts(spark):
    texts = [None, "", "short", *("".join(chr(97 + (i * k) % 26) for i in range(300)) for k in (1, 3, 5, 7, 9))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = {r["doc_id"]: r["piece"] for r in docs.select("doc_id", piece_of("text", "doc_id", 40).alias("piece")).collect()}
    assert [pieces[i] for i in range(3)] == [None, "", "short"]
    assert all(len(pieces[i]) == 40 and pieces[i] in texts[i] for i in range(3, 8))
    assert len({texts[i].index(pieces[i]) for i in range(3, 8)}) > 1


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "<|endoftext|>", "a  <|endoftext|>  b\n", "<|endoftext|", "a  b"])
def test_packing_gives_special_tokens_their_ids(text):
    file = packing.default_tokenizer()
    exact = Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids
    assert list(packing.token_ids(file).encode(text)) == exact


def test_documents_without_a_source_are_a_group_of_their_own(spark):
    kinds = [("en", None)] * 6 + [("en", "web")] * 3 + [("en", "books")] * 3 + [(None, None)] * 6 + [("fr", "web")] * 2
    rows = spark.createDataFrame([(i, *k) for i, k in enumerate(kinds)], "doc_id long, lang string, source string")
    found = {}
    for r in outliers.peer_groups(rows, 5).collect():
        found.setdefault(r["_group"], set()).add((r["lang"], r["source"]))
    assert sorted(map(sorted, found.values()), key=str) == sorted(
        [[("en", None)], [("en", "books"), ("en", "web")], [(None, None)], [("fr", "web")]], key=str
    )


def test_components_of_a_hub_a_chain_and_a_ring(spark):
    links = [(0, i) for i in range(1, 400)] + [(i, i + 1) for i in range(1000, 1060)] + [(5000, 5001), (5001, 5002), (5002, 5000)]
    table = spark.createDataFrame(links + links[:5] + [(7, 7)], "u long, v long")
    found = {r["node"]: r["component"] for r in components.connected_components(table).collect()}
    expected = {i: 0 for i in range(1, 400)} | {i: 1000 for i in range(1001, 1061)} | {5001: 5000, 5002: 5000}
    assert found == expected
