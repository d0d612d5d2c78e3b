"""Remove passages that occur earlier in the corpus, found through fixed-block anchors.

1. Every document's text is an index of non-overlapping blocks of ten words, and
   every rolling window of ten words probes it.  Any repeat of twenty words
   holds a whole block of its earlier occurrence, so no repeat escapes.
2. Around the hits, windows of twenty words are compared by a 64-bit hash, each
   within one of many ranges that a second hash chooses: in 100 TB of text less
   than one false match is to be expected.  Windows that also start earlier
   overlap and abut, and together they are the maximal repeats.
3. Words under such windows are removed.

Hashes travel in packed arrays, one row for each slice of text and range of hash
values, not one row per word.  A slice sends each distinct hash once, so a
passage in very many documents stays small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import textscan
from loanlens.llm.texts import documents

BLOCK = 10
WINDOW = 2 * BLOCK
#: Text bytes whose hashes one range of values holds, on average.
RANGE_BYTES = 8_000_000
#: Text bytes per slice.  For corpora above some TB, raise it with the executors' memory.
SLICE_BYTES = 3_000_000
CELLS = 1 << 15
#: Documents without an id come last and lose nothing.
NO_ID = (1 << 63) - 1


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` cut at ``cuts`` into binary cells."""
    data = np.ascontiguousarray(values)
    at = (cuts * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])


def unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All cells of a binary column joined, and the row of each value."""
    cells = [np.frombuffer(c, kind) for c in column.to_pylist()]
    rows = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    return (np.concatenate(cells) if cells else np.zeros(0, kind)), rows


def probe_slices(bits: int):
    """Arrow function: texts to the distinct hashes of their ten-word windows.

    A row holds one slice's hashes in one range of values: 32 further bits of
    each hash, and the cell of words where it starts with a mark if it is an
    indexed block.  One more row per slice says which documents it holds and
    where hashes repeat within it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in textscan.split_batch(batch, "text", SLICE_BYTES):
                words = textscan.find_words(part["text"])
                hashes, at = textscan.rolling_hashes(words.hashes(), words.first, BLOCK)
                width = max(32, -(-len(words.starts) // CELLS))
                offset = at - words.first[np.searchsorted(words.first, at, side="right") - 1]
                order = np.argsort(hashes, kind="stable")
                ranked = hashes[order]
                new = np.ones(len(ranked), bool)
                new[1:] = ranked[1:] != ranked[:-1]
                group = np.cumsum(new) - 1
                block = np.zeros(int(new.sum()), bool)
                np.logical_or.at(block, group, offset[order] % BLOCK == 0)
                repeated = np.bincount(group, minlength=len(block)) > 1
                own = np.unique(at[order][repeated[group]] // width).astype(np.uint16)
                keys = ranked[new]
                cells = (at[order][new] // width * 2 + block).astype(np.uint16)
                value_range = (keys >> np.uint64(64 - bits)).astype(np.int32)
                ranges, cuts = np.unique(value_range, return_index=True)
                cuts = np.append(cuts, len(keys))
                low = (keys >> np.uint64(32 - bits)).astype(np.uint32)
                count = len(ranges) + 1
                docs = np.array(part["doc_id"].fill_null(NO_ID), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([*ranges.tolist(), -1 - number % (1 << bits)], pa.int32()),
                        pa.array(np.full(count, number)),
                        pa.array(np.full(count, width)),
                        pa.concat_arrays([packed(low, cuts), pa.nulls(1, pa.binary())]),
                        pa.concat_arrays([packed(cells, cuts), pa.array([own.tobytes()])]),
                        pa.array([None] * len(ranges) + [docs.tobytes()], pa.binary()),
                        pa.array([None] * len(ranges) + [words.first.astype(np.int64).tobytes()], pa.binary()),
                    ],
                    names=["range", "slice", "width", "keys", "cells", "docs", "first"],
                )
                number += 1

    return run


def match_blocks(table: pa.Table) -> pa.Table:
    """Cells of each slice whose hashes also occur in another slice, if either is an indexed block."""
    table = table.drop_columns(["range"])
    if table["keys"].null_count:
        return table.drop_columns(["keys"])
    keys, row = unpacked(table["keys"], np.uint32)
    cells, _ = unpacked(table["cells"], np.uint16)
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    group = np.cumsum(new) - 1
    sizes = np.bincount(group)
    blocks = np.bincount(group, weights=cells[order] & 1)
    hit = order[((sizes > 1) & (blocks > 0))[group]]
    found = np.unique(row[hit].astype(np.int64) * CELLS + (cells[hit] >> 1))
    rows, cuts = np.unique(found // CELLS, return_index=True)
    out = table.select(["slice", "width"]).take(pa.array(rows))
    out = out.append_column("cells", packed((found % CELLS).astype(np.uint16), np.append(cuts, len(found))))
    return out.append_column("docs", pa.nulls(len(rows), pa.binary())).append_column("first", pa.nulls(len(rows), pa.binary()))


def spans_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def locate_hits(table: pa.Table) -> pa.Table:
    """Documents of one slice with hits, and the ranges of word positions where repeats may start."""
    known = table.filter(pc.is_valid(table["docs"]))
    docs, _ = unpacked(known["docs"], np.int64)
    first, _ = unpacked(known["first"], np.int64)
    width = table["width"][0].as_py()
    hit = np.zeros(CELLS + 1, bool)
    hit[unpacked(table["cells"], np.uint16)[0]] = True
    starts, ends = spans_of(hit)
    starts, ends = np.maximum(starts * width - BLOCK, 0), ends * width
    low = np.searchsorted(ends, first[:-1], side="right")
    high = np.searchsorted(starts, first[1:], side="left")
    ids, spans = [], []
    for i in np.flatnonzero((high > low) & (np.diff(first) >= WINDOW)):
        own = np.stack([starts[low[i] : high[i]], ends[low[i] : high[i]]], axis=1) - first[i]
        ids.append(docs[i])
        spans.append(np.clip(own, 0, None).astype(np.int64).tobytes())
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "spans": pa.array(spans, pa.binary())})


def least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each value and the ``width - 1`` after it."""
    out, reach = values.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        out[:-step] = np.minimum(out[:-step], out[step:])
        reach += step
    return out


def window_slices(ranges: int):
    """Arrow function: windows of twenty words near hits, by hash, each distinct one once per slice.

    A window goes to the range of the least block hash in it, which neighbours
    mostly share.  Rows without keys hold windows that repeat within the slice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textscan.split_batch(batch, "text", SLICE_BYTES):
                words = textscan.find_words(part["text"])
                near = np.zeros(len(words.starts) + 1, np.int32)
                for i, cells in enumerate(part["spans"].to_pylist()):
                    for spans in cells or ():
                        own = np.frombuffer(spans, np.int64).reshape(-1, 2) + words.first[i]
                        own = np.minimum(own, words.first[i + 1])
                        np.add.at(near, own[:, 0], 1)
                        np.add.at(near, own[:, 1], -1)
                word_hashes = words.hashes()
                hashes, at = textscan.rolling_hashes(word_hashes, words.first, WINDOW)
                near = np.cumsum(near)[at] > 0
                blocks, block_at = textscan.rolling_hashes(word_hashes, words.first, BLOCK)
                by_word = np.zeros(len(words.starts) + 1, np.uint64)
                by_word[block_at] = blocks
                target = least_of_next(by_word, WINDOW - BLOCK + 1)[at][near]
                hashes, at = hashes[near], at[near]
                owner = np.searchsorted(words.first, at, side="right") - 1
                docs = np.array(part["doc_id"].fill_null(NO_ID), np.int64)[owner]
                places = (at - words.first[owner]).astype(np.int32)
                order = np.lexsort((places, docs, hashes))
                new = np.ones(len(order), bool)
                new[1:] = hashes[order][1:] != hashes[order][:-1]
                least = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
                # A row that comes twice is one document, so the same place in it is no repeat.
                later = order[~new & ((docs[order] != docs[least]) | (places[order] != places[least]))]
                later = later[np.lexsort((places[later], docs[later]))]
                kept = order[new]
                target = (textscan.mix(target[kept]) % np.uint64(ranges)).astype(np.int32)
                by_range = np.lexsort((places[kept], docs[kept], target))
                kept, target = kept[by_range], target[by_range]
                numbers, cuts = np.unique(target, return_index=True)
                cuts = np.append(cuts, len(kept))
                whole = np.array([0, len(later)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([*numbers.tolist(), -1 - (int(docs[0]) % ranges if len(docs) else 0)], pa.int32()),
                        pa.concat_arrays([packed(hashes[kept], cuts), pa.nulls(1, pa.binary())]),
                        pa.concat_arrays([packed(docs[kept], cuts), packed(docs[later], whole)]),
                        pa.concat_arrays([packed(places[kept], cuts), packed(places[later], whole)]),
                    ],
                    names=["range", "keys", "docs", "places"],
                )

    return run


def later_windows(table: pa.Table) -> pa.Table:
    """Runs of windows whose words also start earlier, as document, first and last position."""
    docs, _ = unpacked(table["docs"], np.int64)
    places, _ = unpacked(table["places"], np.int32)
    if not table["keys"].null_count:
        keys, _ = unpacked(table["keys"], np.uint64)
        order = np.lexsort((places, docs, keys))
        same = np.zeros(len(order), bool)
        same[1:] = keys[order][1:] == keys[order][:-1]
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
        own, least = order, order[first]
        later = own[same & ((docs[own] != docs[least]) | (places[own] != places[least]))]
        docs, places = docs[later], places[later]
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order].astype(np.int64)
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + 1)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(docs))[: len(starts)] - 1
    return pa.table({"doc_id": docs[starts], "start": places[starts], "end": places[ends] + WINDOW})


def kept_words(text: str | None, repeats: list[dict[str, int]] | None) -> tuple[int, list[bytes]]:
    """Number of words of a text, and those outside all repeated ranges."""
    words = (text or "").encode().split()
    if not repeats:
        return len(words), words
    gone = np.zeros(len(words) + 1, np.int32)
    for r in repeats:
        gone[r["start"]] += 1
        gone[r["end"]] -= 1
    stays = (np.cumsum(gone)[:-1] == 0).tolist()
    return len(words), [w for w, stay in zip(words, stays, strict=True) if stay]


def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: texts and repeated ranges to the words that stay."""
    for batch in batches:
        for part in textscan.split_batch(batch, "text"):
            counts, removed, digests, texts = [], [], [], []
            for text, repeats in zip(part["text"].to_pylist(), part["repeats"].to_pylist(), strict=True):
                count, words = kept_words(text, repeats)
                kept = b" ".join(words)
                counts.append(count)
                removed.append(count - len(words))
                digests.append(hashlib.sha256(kept).hexdigest())
                texts.append(kept.decode())
            numbers = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *numbers, pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word under a window of twenty words that also starts earlier in ``docs``.

    Earlier means in a document of smaller ``doc_id``, or before in the same one.
    ``docs`` has ``doc_id`` (long) and ``text``.  Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_text`` (words joined by single blanks) and its
    ``kept_sha256``.  Null texts have no words.  Rows that repeat a ``doc_id``
    with its text count as one document, and each is returned.  Rows without a
    ``doc_id`` come last and keep all words.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, int(size // RANGE_BYTES).bit_length())

    probes = docs.mapInArrow(
        probe_slices(bits), "range int, slice long, width long, keys binary, cells binary, docs binary, first binary"
    )
    hits = probes.groupBy("range").applyInArrow(
        match_blocks, "slice long, width long, cells binary, docs binary, first binary"
    )
    near = hits.groupBy("slice").applyInArrow(locate_hits, "doc_id long, spans binary")
    near = near.groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))

    windows = docs.join(near, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        window_slices(1 << bits), "range int, keys binary, docs binary, places binary"
    )
    repeats = windows.groupBy("range").applyInArrow(later_windows, "doc_id long, start long, end long")
    repeats = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    return docs.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats").mapInArrow(
        cut_passages, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed of every document because they repeat an earlier passage of twenty words or more."""
    return remove_repeats(documents(spark, folder)).drop("kept_text")
