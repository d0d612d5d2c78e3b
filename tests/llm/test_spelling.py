"""Spelling variants against a plain search of all one-letter edits."""

from __future__ import annotations

import re
import zlib
from collections import Counter

from loanlens.llm import spelling


def counted(rows) -> Counter:
    """Words of (doc_id, text) rows, counted one by one."""
    words = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 199 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            words[word] += 1
    return Counter({w: n for w, n in words.items() if len(w) >= 6 and n >= 5})


def edited(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, lost or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words: Counter) -> set[tuple]:
    near = {w: [v for v in words if edited(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    return out


def test_variants_equal_a_search_of_all_edits(spark):
    counts = {"mississippi": 5000, "missisippi": 900, "misisippi": 100, "misisipi": 10, "missisippy": 20, "aaaaaa": 50,
              "aaaaaaa": 50, "aaaaaab": 9, "baaaaaa": 300, "straße": 7, "strasse": 40, "strase": 8, "ÿtraße": 7,
              "lonely": 6, "lovely": 30, "lonelyy": 6, "lonnely": 6}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.variants(words).collect()
    assert {tuple(r) for r in found} == expected(Counter(counts))
    assert len(found) == len(counts)


def test_document_words_are_counted_whole(spark, odd_folder, odd_rows, empty_folder):
    rows = [(r[0], r[1]) for r in odd_rows]
    found = spelling.group_document_words(spark, odd_folder).collect()
    assert {tuple(r) for r in found} == expected(counted(rows))
    assert spelling.group_document_words(spark, empty_folder).count() == 0


def test_lost_letters_repeated_rows_and_nulls(spark):
    text = "Étrange ÉTRANGE ×÷unusual-words; " * 3  # made up for the test
    rows = [(i, f"{text}{'abcdefg'[i % 7]}ariant") for i in range(400)] + [(7, text), (7, text), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert found == dict(counted(rows))
