"""Best-fit packing: the encoder against the tokenizer library, and packed pieces against whole documents."""

from __future__ import annotations

import random
import zlib
from array import array
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from loanlens.llm import best_fit
from loanlens.llm.word_ends import WordEndIds


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(best_fit.default_tokenizer())


def test_ids_are_those_of_the_tokenizer_library(tokenizer):
    encoder = WordEndIds(best_fit.default_tokenizer())
    draw = random.Random(3)
    stock = "abcXYZ ñÉßΣς''stve12²½Ⅷ\t\n\x85\xa0 İŉǅ́ 日本語🙂_-\x00\x1c﻿"  # deliberately odd characters
    texts = ["".join(draw.choices(stock, k=draw.randint(0, 14))) for _ in range(5000)]
    texts += ["a <|endoftext|> b", "A<|startoftext|>", "don't we'll 'tis", "", " ", "x" * 5000]
    for text in texts:
        assert list(encoder.encode(text)) == tokenizer.encode(text, add_special_tokens=False).ids, text


def best_sequence(free: list[int], size: int) -> int | None:
    fitting = [(room, -i) for i, room in enumerate(free) if room >= size]
    return -min(fitting)[1] if fitting else None


def test_a_piece_goes_where_it_leaves_least_room():
    draw = random.Random(5)
    sequences, free = best_fit.OpenSequences(50, 1000), []
    for size in [draw.randint(1, 50) for _ in range(800)]:
        number, offset = sequences.place(size)
        best = best_sequence(free, size)
        if best is None:
            assert (number, offset) == (len(free), 0)
            free.append(50)
        else:
            assert free[number] == free[best] == 50 - offset
        free[number] -= size


def test_the_fullest_sequence_closes_first():
    sequences = best_fit.OpenSequences(10, 2)
    assert [sequences.place(n) for n in (7, 6, 8)] == [(0, 0), (1, 0), (2, 0)]  # the third closes the first
    assert sequences.place(3) == (1, 6)
    assert sequences.place(2) == (2, 8)
    assert sequences.open == 1


def test_packed_pieces_are_whole_documents(spark, odd_folder, odd_rows, tokenizer):
    rows = best_fit.pack_documents(spark, odd_folder).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text, *_ in odd_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = [ids[i : i + 2048] for i in range(0, len(ids), 2048)]
        assert len(pieces[doc_id]) == len(parts)
        for i, part in enumerate(parts):
            found = pieces[doc_id][i]
            assert (found["start"], found["length"]) == (2048 * i, len(part))
            assert found["ids_crc32"] == zlib.crc32(array("I", part).tobytes())
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 2048) + 1
    again = best_fit.pack_documents(spark, odd_folder).collect()
    assert set(again) == set(rows)


def test_repeated_rows_and_an_empty_table(spark, empty_folder):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = best_fit.packed_sequences(docs, best_fit.default_tokenizer()).collect()
    assert sorted(len(r["ids"]) for r in rows) == [1, 3, 3]
    assert sorted(r["offset"] for r in rows) == [0, 3, 6]
    assert best_fit.pack_documents(spark, empty_folder).count() == 0
