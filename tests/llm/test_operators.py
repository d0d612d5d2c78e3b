"""Corpus operators against brute force over small tables with odd rows, and over an empty table."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loanlens.llm import (
    exact_dedup,
    language_id,
    line_quality,
    mixture,
    near_dedup,
    outliers,
    packing,
    sharding,
    substring_dedup,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
OPERATORS = [
    language_id.identify_documents,
    line_quality.score_documents,
    sharding.shard_documents,
    exact_dedup.dedup_documents,
    near_dedup.near_duplicate_documents,
    outliers.judge_documents,
    substring_dedup.remove_repeated_passages,
    mixture.mix_documents,
    packing.pack_documents,
]


def words(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_every_document_is_in_the_result(spark, odd_folder, empty_folder, odd_rows, operator):
    found = {r["doc_id"] for r in operator(spark, odd_folder).select("doc_id").collect()}
    assert found == {r[0] for r in odd_rows}
    assert operator(spark, empty_folder).count() == 0


def test_shards_are_even_and_gapless(spark, odd_folder, odd_rows):
    rows = sharding.shard_documents(spark, odd_folder).collect()
    text = {r[0]: (r[1] or "").encode() for r in odd_rows}
    slots = defaultdict(list)
    for r in rows:
        assert (r["size"], r["text_crc32"]) == (len(text[r["doc_id"]]) + 1, zlib.crc32(text[r["doc_id"]]))
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_split_a_hot_text(spark):
    """Half of all records are one text; shards stay near equal."""
    rows = [(i, 100, 5 if i % 2 else i * 7_919_000_000_000) for i in range(4000)]
    placed = sharding.shard(spark.createDataFrame(rows, "doc_id long, size long, group_key long"))
    sizes = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 32


def test_exact_dedup_keeps_the_longest_then_first(spark, odd_folder, odd_rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        groups["".join(words(text))].append((-len(text or ""), doc_id))
    expected = {
        doc_id: (min(g)[1], len(g), min(g)[1] == doc_id, hashlib.sha256(t.encode()).hexdigest())
        for t, g in groups.items()
        for _, doc_id in g
    }
    rows = exact_dedup.dedup_documents(spark, odd_folder).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected


def test_drop_copies_keeps_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (1, "ab"), (1, "ab"), (2, "x")], "doc_id long, text string")
    assert sorted(r["text"] for r in exact_dedup.drop_copies(docs).collect()) == ["a b", "c", "x"]


def test_near_groups_match_all_pairs(spark, odd_folder, odd_rows):
    sets = {}
    for doc_id, text, *_ in odd_rows:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))} if own else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_dedup.near_duplicate_documents(spark, odd_folder).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        d: (len(s), group[d], group[d] == d) for d, s in sets.items()
    }
    assert len(set(group.values())) < len(group)


def test_large_clusters_are_compared_in_tiles(spark, monkeypatch):
    """A chain of near copies longer than a tile still forms one group."""
    monkeypatch.setattr(near_dedup, "TILE_DOCUMENTS", 8)
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([f"n{j}" for j in range(i)] + base[i:])) for i in range(40)]
    groups = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in groups} == {0}


def test_passages_match_a_scan_in_order(spark, odd_folder, odd_rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(odd_rows):
        own = words(text)
        gone = set()
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        expected[doc_id] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    rows = substring_dedup.remove_repeated_passages(spark, odd_folder).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected
    assert any(removed for _, removed, _ in expected.values())


def test_a_repeated_row_keeps_its_words(spark):
    """Both rows lie in one slice; only the passage that comes twice in the text itself goes."""
    text = " ".join(f"w{i % 70}" for i in range(100))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "x " + text)], "doc_id long, text string").coalesce(1)
    rows = substring_dedup.remove_repeats(docs).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in rows) == [(1, 30), (1, 30), (2, 100)]


def test_word_statistics_match_plain_counts(spark, odd_folder, odd_rows):
    rows = {r["doc_id"]: r for r in outliers.judge_documents(spark, odd_folder).collect()}
    for doc_id, text, *_ in odd_rows:
        own, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
        uses = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if uses[w] > 1 for j in range(8)}
        expected = (len(own), sum(map(len, own)), 0, len(lines) - len(set(lines)), len(repeated))
        r = rows[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))


def test_outliers_are_rejected(spark):
    rows = [(i, " ".join(f"word{(i * 7 + j * j) % 997}" for j in range(80 + i % 40)), "en", "web") for i in range(300)]
    rows += [(1000 + i, " ".join(f"w{i}{j}$$##" for j in range(90)), "en", "web") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in outliers.judge(docs).where("kept").collect()}
    assert kept == set(range(300))


def test_copies_of_a_bad_text_do_not_hide_each_other(spark):
    """A third of the group is one text of symbols, made up for the test."""
    rows = [(i, " ".join(f"word{(i * 7 + j * j) % 997}" for j in range(80 + i % 40)), "en", "web") for i in range(300)]
    rows += [(1000 + i, " ".join(f"w{j}$$##" for j in range(90)), "en", "web") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in outliers.judge(docs).where("kept").collect()}
    assert kept == set(range(300))


def test_mix_meets_targets(spark, odd_folder):
    rows = mixture.mix_documents(spark, odd_folder).collect()
    assert rows[0].asDict().keys() == {"doc_id", "size", "source_size", "target", "taken"}
    by_source = defaultdict(lambda: [0, 0])
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        by_source[r["source_size"], r["target"]][0] += r["taken"]
    assert all(abs(taken - target) <= 1 for (_, target), (taken, _) in by_source.items())
    assert sum(t for _, t in by_source) == pytest.approx(sum(s for s, _ in by_source))
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixture.mix_documents(spark, odd_folder).collect()), key=str)


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 1000), (None, 90)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixture.source_targets(sizes).collect()}
    # b stops at 30; the other 1,170 are shared by weights 1, 3 and 1
    assert targets == {"a": 234.0, "b": 30.0, "c": 702.0, None: 234.0}


def test_mix_is_the_same_for_any_number_of_ranges(spark):
    """A third of the rows have no source, and some ids repeat."""
    rows = [(i // 2 if i % 10 == 0 else i, ["a", "b", None][i % 3], i % 17) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    few, many = (sorted(map(tuple, mixture.mix(docs, bits=bits).collect()), key=str) for bits in (1, 14))
    assert few == many and len(few) == 600
    assert mixture.range_bits(0) == mixture.RANGE_BITS < mixture.range_bits(10**10)


def test_packing_spreads_documents_without_id(spark):
    docs = spark.createDataFrame([(None, f"text {i}") for i in range(200)], "doc_id long, text string")
    packed = packing.pack(packing.tokenised_pieces(docs, packing.default_tokenizer()), groups=8)
    assert packed.select((packed["sequence_id"] % 8).alias("group")).distinct().count() == 8


def test_mixed_documents_hold_the_taken_words(spark, odd_folder):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = sum(r["taken"] for r in mixture.mix_documents(spark, odd_folder).collect())
    assert sum(len(words(r["text"])) for r in mixed.collect()) == taken


def test_packed_pieces_restore_token_ids(spark, odd_folder, odd_rows):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces, room = defaultdict(list), defaultdict(list)
    for r in packing.packed_sequences(spark.read.parquet(f"{odd_folder}/documents.parquet"), packing.default_tokenizer()).collect():
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
        room[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    for doc_id, text, *_ in odd_rows:
        ids = [i for _, own in sorted(pieces[doc_id]) for i in own]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for own in room.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= packing.SEQUENCE


def test_first_fit_decreasing_uses_the_first_bin_with_room():
    bins, offsets = packing.first_fit_decreasing(np.array([3, 7, 5, 5, 2]), 10)
    assert bins.tolist() == [0, 0, 1, 1, 2] and offsets.tolist() == [7, 0, 0, 5, 0]


def test_pipeline_runs_on_odd_and_empty_tables(spark, odd_folder, empty_folder):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd_folder).columns == docs.columns
    assert corpus_pipeline.run(spark, odd_folder).count() > 0
    assert corpus_pipeline.run(spark, empty_folder).count() == 0
