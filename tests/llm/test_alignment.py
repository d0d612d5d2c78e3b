"""Token alignment against a plain walk over both token sequences."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loanlens.llm import alignment
from loanlens.llm.packing import printed_bytes, token_ids


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walked(text: str | None, byte_model, piece_model) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Token numbers, groups and links of one text, token by token."""
    if not text:
        return 0, 0, [], []
    a, b = byte_model.encode(f" {text}", add_special_tokens=False).ids, piece_model.encode(text)
    byte_of = printed_bytes()
    bytes_a = [bytes(byte_of[c] for c in byte_model.id_to_token(i)) for i in a]
    names = [piece_model.id_to_piece(i) for i in b]
    bytes_b = [bytes([int(n[3:5], 16)]) if n.startswith("<0x") else n.replace("▁", " ").encode() for n in names]
    if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return 0, 0, [], []
    groups, own_a, own_b, i, j = [], [], [], 0, 0
    end_a = end_b = 0
    while i < len(a) or j < len(b):
        if end_a <= end_b:
            end_a += len(bytes_a[i])
            own_a.append(a[i])
            i += 1
        else:
            end_b += len(bytes_b[j])
            own_b.append(b[j])
            j += 1
        if end_a == end_b:
            groups.append(f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))}")
            own_a, own_b = [], []
    spans_a, spans_b = ([(sum(map(len, s[:k])), sum(map(len, s[: k + 1]))) for k in range(len(s))] for s in (bytes_a, bytes_b))
    links = [(x, y) for x, (s, e) in zip(a, spans_a, strict=True) for y, (t, f) in zip(b, spans_b, strict=True) if s < f and t < e]
    return len(a), len(b), groups, links


def test_documents_are_aligned_like_a_walk(spark, files):
    texts = [None, "", " ", "a", "  two  blanks ", "x▁y", "Größe <|endoftext|> </s> naïve 日本語🙂", "tokenisation of words\n\n\tand lines",
             "the same words", "the same words", "\x00\r\n", "internationalisation " * 12]  # deliberately odd texts
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, "no id here", "x"), (3, "a", "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    byte_model, piece_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_model.encode_special_tokens = True
    walks = [(r[0], *walked(r[1], byte_model, piece_model)) for r in rows]
    counts = Counter(link for w in walks for link in w[4])
    most = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    expected = Counter()
    for doc_id, n_a, n_b, groups, links in walks:
        best = sum(counts[x] == most[x[1]] for x in links)
        text = ";".join(groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        expected[(doc_id, n_a, n_b, len(groups), len(links), best, sum(counts[x] for x in links), digest, text)] += 1
    found = alignment.align_tokens(docs, *files, with_groups=True)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]
    assert Counter(tuple(r) for r in found.select(columns).collect()) == expected


def test_long_texts_are_cut_where_both_tokenizers_start_anew(files, monkeypatch, odd_rows):
    texts = [r[1] or "" for r in odd_rows]
    sides = token_ids(files[0]), alignment.piece_ids(files[1])
    whole = alignment.aligned_block(list(range(len(texts))), texts, *sides, True)
    monkeypatch.setattr(alignment, "PART_LENGTH", 40)
    monkeypatch.setattr(alignment, "SLICE_TOKENS", 100)
    parts = alignment.aligned_block(list(range(len(texts))), texts, *sides, True)
    for name in ("n_a", "n_b", "n_groups", "n_links", "groups", "pair", "pair_times"):
        assert np.array_equal(whole[name], parts[name]), name


def test_all_documents_return(spark, odd_folder, odd_rows, empty_folder):
    found = alignment.align_documents(spark, odd_folder).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in odd_rows)
    assert alignment.align_documents(spark, empty_folder).count() == 0


def test_blocks_are_not_held_together(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 1)
    monkeypatch.setitem(alignment.FEW_ROWS_AT_ONCE, "parquet.block.size", 1)
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(5)], "doc_id long, text string").coalesce(1)
    found = alignment.align_tokens(docs, *files)
    stored = [pq.ParquetFile(path.removeprefix("file:").replace("///", "/")).metadata for path in found.inputFiles()]
    assert sum(f.num_rows for f in stored) == 5 and all(f.num_row_groups == f.num_rows for f in stored)
    assert "collect_list" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 5
