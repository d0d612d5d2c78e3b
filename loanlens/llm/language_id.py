"""Language identification by cross-parsing entropy.

A suffix automaton is built of labelled text for every language.  A document is
then parsed against each automaton: every phrase is the longest match with the
language's text, and the next phrase starts after it.  A phrase costs as many
bits as naming a place in the labelled text, so the language that needs the
fewest phrases, normalised by the size of its text, describes the document best.

The automaton is stored as a dense table that also says what happens when a
phrase ends, so a step of the parse is one table lookup, done for thousands of
text blocks and all languages at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import textscan
from loanlens.llm.texts import documents, piece_of

UNKNOWN = "und"
#: Symbols that are parsed as one unit; a longer text continues with a new phrase in its next block.
BLOCK = 1024


def letters_only(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, other runs as one blank, and each text's start."""
    data, offsets = textscan.byte_buffer(pc.utf8_lower(pc.fill_null(texts, "")))
    letter = ((data - np.uint8(97)) < 26) | (data >= 128)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    kept = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return np.where(letter, data, np.uint8(32))[keep], kept[offsets]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``symbols``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[to] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = copy
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return moves


@dataclass
class LanguageModel:
    """Automata of all languages in one table of ``4 * next row + phrases ended`` by row and symbol."""

    languages: list[str]
    symbol_of: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text."""
        data, offsets = letters_only(texts)
        sizes = np.diff(offsets)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(sizes)), blocks)
        start = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
        count = np.minimum(BLOCK, offsets[owner + 1] - start)
        order = np.argsort(-count, kind="stable")
        start, count = start[order], count[order]
        symbols = self.symbol_of[data]
        width = len(self.symbol_of) and int(self.symbol_of.max()) + 1
        state = np.repeat(self.roots[:, None] * width, len(order), axis=1)
        phrases = np.zeros((len(self.languages), len(order)), np.int64)
        active = np.searchsorted(-count, -np.arange(BLOCK), side="left")
        for step, lanes in enumerate(active):
            if not lanes:
                break
            found = self.table[state[:, :lanes] + symbols[start[:lanes] + step]]
            phrases[:, :lanes] += found & 3
            state[:, :lanes] = found >> 2
        phrases += state != self.roots[:, None] * width
        total = np.zeros((len(sizes), len(self.languages)))
        np.add.at(total, owner[order], phrases.T)
        return total * self.bits


def train(sample: dict[str, pa.Array]) -> LanguageModel:
    """Build the automata from labelled texts per language; the table grows with their total length."""
    read = {lang: letters_only(texts)[0] for lang, texts in sorted(sample.items())}
    seen = np.unique(np.concatenate([np.array([32], np.uint8), *read.values()]))
    symbol_of = np.zeros(256, np.int32)  # 0: not in any labelled text
    symbol_of[seen] = np.arange(1, len(seen) + 1)
    width, tables, roots = len(seen) + 1, [], []
    rows = 0
    for data in read.values():
        moves = suffix_automaton(symbol_of[data].tolist())
        table = np.zeros((len(moves), width), np.int64)
        table[:] = 4 * rows * width + 2  # the phrase ends and the symbol is one of its own
        for c, to in moves[0].items():
            table[:, c] = 4 * (rows + to) * width + 1
        table[0] -= 1
        source = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        symbol = np.array([c for m in moves for c in m], np.int64)
        to = np.array([t for m in moves for t in m.values()], np.int64)
        if len(to):
            table[source, symbol] = 4 * (rows + to) * width
        tables.append(table)
        roots.append(rows)
        rows += len(moves)
    table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int64)
    small = np.int32 if table.size * 4 < 1 << 31 else np.int64
    bits = np.log2(np.array([max(2, len(data)) for data in read.values()]))
    return LanguageModel(list(read), symbol_of, table.astype(small), np.array(roots, np.int64), bits)


def train_on(labelled: DataFrame, texts_per_language: int = 96, piece_chars: int = 600) -> LanguageModel:
    """Train on a sample of ``text`` and ``lang``: about ``texts_per_language`` pieces of ``piece_chars`` each.

    These two parameters bound what comes to the driver and the size of the model.  A piece
    starts anywhere in its text, so openings that many texts share do not fill the sample.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    wanted = F.lit(False)
    for lang, n in counts.items():
        wanted = wanted | ((F.col("lang") == lang) & (share < texts_per_language / n))
    rows = labelled.where(wanted).select("doc_id", "lang", piece_of("text", "doc_id", piece_chars).alias("text"))
    sample = rows.toPandas().sort_values(["lang", "doc_id", "text"])
    return train({lang: pa.array(part["text"]) for lang, part in sample.groupby("lang")})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, which keep all columns but ``text``.

    The score is the probability of the language if all languages are equally
    likely and code lengths are log probabilities.  Texts without a letter, null
    texts and all texts under an empty model are ``und`` with score 0.  Equal
    code lengths go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = pa.array([*own.languages, UNKNOWN])
        for batch in batches:
            for part in textscan.split_batch(batch, "text"):
                texts = part["text"]
                known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best = np.full(len(texts), len(own.languages))
                score = np.zeros(len(texts))
                if own.languages:
                    bits = own.code_lengths(texts)
                    least = bits.min(axis=1, keepdims=True)
                    best = np.where(known, bits.argmin(axis=1), best)
                    score = np.where(known, 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=1), 0.0)
                columns = [part[f.name] for f in kept]
                yield pa.RecordBatch.from_arrays(
                    [*columns, names.take(pa.array(best)), pa.array(score)],
                    names=[*(f.name for f in kept), "lang_pred", "score"],
                )

    return docs.mapInArrow(run, f"{schema}, lang_pred string, score double")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; the quarter with remainder 2 is held out from training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = documents(spark, folder)
    model = train_on(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model)
