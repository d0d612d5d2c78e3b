"""Align the tokens of two tokenizers over the same texts, and weigh how usual each pairing is.

Both tokenizers cut a text into byte ranges.  Every token points to the token of the other
side that covers its last byte, or to itself where both sides end together.  Doubling these
pointers leads each token to the last one of its group, the smallest stretch that both sides
cut out.  All texts of a slice are aligned at once.

Documents are kept in blocks.  Pairs of ids are counted per block before they are shuffled, so
a pair that every document holds comes once per block.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.llm.packing import TokenIds, token_ids
from loanlens.llm.texts import documents, stored

#: Bytes of text in a block, and tokens aligned at once.
BLOCK_BYTES = 8_000_000
SLICE_TOKENS = 500_000
#: Longer texts are tokenised in parts, cut at a blank between letters, where both tokenizers start anew.
PART_LENGTH = 1_000_000
CUT = regex.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
ID_BITS = 20
#: Blocks are rows of many megabytes, and Parquet keeps a row group in memory: it looks at its size after each row.
FEW_ROWS_AT_ONCE = {"parquet.block.size": 32_000_000, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def byte_sizes(tokens: dict[int, bytes]) -> np.ndarray:
    """Bytes of each token by id."""
    sizes = np.zeros(max(tokens) + 1, np.int64)
    sizes[list(tokens)] = [len(token) for token in tokens.values()]
    return sizes


class PieceIds:
    """Encodes texts with a sentencepiece model and knows the bytes of each piece."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.bytes = {
            i: bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        }

    def ordinary(self, text: str) -> array:
        """Ids of ``text`` behind a blank, which the model adds."""
        return array("I", self.model.encode(text))


@lru_cache(maxsize=2)
def piece_ids(model_file: str) -> PieceIds:
    """One encoder per Python worker, which keeps it from task to task."""
    return PieceIds(model_file)


@dataclass
class Aligned:
    """Groups and links of two token sequences over the same bytes.

    ``a_group`` and ``b_group`` number each token's group; ``last_b`` is the last token of each
    group.  Links are all pairs of tokens whose bytes overlap, as places in both sequences.
    """

    a_group: np.ndarray
    b_group: np.ndarray
    last_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Aligned:
    """Align tokens by their sizes in bytes, each at least 1; both sides add up to the same bytes."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    n = len(a_ends)
    reach_b = np.searchsorted(b_ends, a_ends)  # the token of the other side that covers the last byte
    reach_a = np.searchsorted(a_ends, b_ends)
    ends_together = a_ends[reach_a] == b_ends if n else np.zeros(0, bool)
    points = np.concatenate([n + reach_b, np.where(ends_together, n + np.arange(len(b_ends)), reach_a)])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            break
        points = further
    last_b = np.flatnonzero(ends_together)
    group = np.searchsorted(last_b, points - n)
    first = np.searchsorted(b_ends, a_ends - a_sizes, side="right")
    links = reach_b - first + 1
    link_a = np.repeat(np.arange(n), links)
    link_b = np.arange(links.sum()) + np.repeat(first - (np.cumsum(links) - links), links)
    return Aligned(group[:n], group[n:], last_b, link_a, link_b)


@lru_cache(maxsize=1)
def _digits(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of 0 to ``count`` - 1, right-aligned beside a free column, and their number."""
    numbers = np.arange(count)
    width = len(str(count))
    places = numbers[:, None] // 10 ** np.arange(width - 1, -1, -1) % 10 + ord("0")
    used = np.maximum(1, (numbers[:, None] >= 10 ** np.arange(width)).sum(axis=1))
    return np.hstack([places, np.zeros((count, 1), int)]).astype(np.uint8), used


def group_text(a: np.ndarray, b: np.ndarray, found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """Groups written as ``a1,a2|b1;a3|b2,b3;`` in one byte array, and where the text of each group ends."""
    sizes_a, sizes_b = np.bincount(found.a_group), np.bincount(found.b_group)
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + (ends_b - sizes_b)[found.a_group]] = a
    ids[np.arange(len(b)) + ends_a[found.b_group]] = b
    marks[ends_a + ends_b - sizes_b - 1] = ord("|")
    marks[ends_a + ends_b - 1] = ord(";")
    digits, used = _digits(1 << 16)
    text, used = digits[ids], used[ids]
    text[:, -1] = marks
    width = text.shape[1]
    shown = np.arange(width) >= (width - 1 - used)[:, None]
    return text[shown], np.cumsum(used + 1)[ends_a + ends_b - 1]


#: A part of a document: its number, and its token ids on both sides.
Part = tuple[int, array, array]


def tokenised(texts: list[str], by_bytes: TokenIds, by_pieces: PieceIds) -> Iterator[list[Part]]:
    """Parts of all texts, in slices of about ``SLICE_TOKENS`` tokens.

    A text whose tokens do not give back its bytes on both sides has no parts.
    """
    held, tokens = [], 0
    for doc, text in enumerate(texts):
        parts, at = [], 0
        while at < len(text):
            cut = CUT.search(text, at + PART_LENGTH) if len(text) - at > PART_LENGTH else None
            part = text[at : cut.start()] if cut else text[at:]
            at = cut.end() if cut else len(text)
            a, b = by_bytes.ordinary(f" {part}"), by_pieces.ordinary(part)
            bytes_a, bytes_b = (b"".join(map(side.bytes.__getitem__, ids)) for side, ids in ((by_bytes, a), (by_pieces, b)))
            if not bytes_a == bytes_b == f" {part}".encode():
                parts = []
                break
            parts.append((doc, a, b))
        for part in parts:
            held.append(part)
            tokens += len(part[1]) + len(part[2])
            if tokens >= SLICE_TOKENS:
                yield held
                held, tokens = [], 0
    if held:
        yield held


def aligned_block(doc_ids: list, texts: list[str], by_bytes: TokenIds, by_pieces: PieceIds, with_groups: bool) -> dict:
    """One row of ``BLOCK`` for some documents."""
    size_a, size_b = byte_sizes(by_bytes.bytes), byte_sizes(by_pieces.bytes)
    totals = np.zeros((5, len(texts)), np.int64)
    written: list[list[bytes]] = [[] for _ in texts]
    keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for parts in tokenised(texts, by_bytes, by_pieces):
        owner = np.array([part[0] for part in parts])
        a, b = (np.concatenate([np.frombuffer(part[side], np.uint32) for part in parts]).astype(np.int64) for side in (1, 2))
        through_a, through_b = (np.cumsum([len(part[side]) for part in parts]) for side in (1, 2))
        found = align(size_a[a], size_b[b])
        groups = found.b_group[through_b - 1] + 1
        links = np.searchsorted(found.link_a, through_a)
        pair = np.repeat(owner, np.diff(links, prepend=0)) << 2 * ID_BITS | a[found.link_a] << ID_BITS | b[found.link_b]
        pair, count = np.unique(pair, return_counts=True)
        keys.append(pair)
        times.append(count)
        pairs_of = np.diff(np.searchsorted(pair >> 2 * ID_BITS, np.arange(len(texts) + 1)))
        for total, through in zip(totals, (through_a, through_b, groups, links), strict=False):
            np.add.at(total, owner, np.diff(through, prepend=0))
        totals[4] += pairs_of
        text, ends = group_text(a, b, found)
        start = 0
        for doc, end in zip(owner.tolist(), ends[groups - 1].tolist(), strict=True):
            written[doc].append(text[start : end - 1].tobytes())
            start = end
    pairs, codes = np.unique(np.concatenate(keys) & (1 << 2 * ID_BITS) - 1, return_inverse=True)
    times = np.concatenate(times)
    texts_of = [b";".join(parts) for parts in written]
    return {
        "doc_id": doc_ids,
        **dict(zip(("n_a", "n_b", "n_groups", "n_links", "n_pairs"), totals, strict=True)),
        "groups_sha256": [hashlib.sha256(t).hexdigest() if t else "" for t in texts_of],
        "groups": [t.decode() for t in texts_of] if with_groups else [],
        "code": codes.astype(np.int32),
        "times": times.astype(np.int32),
        "pair": pairs,
        "pair_times": np.bincount(codes, times, len(pairs)).astype(np.int64),
    }


#: Lists by document (with the number of its pairs), by document and pair, and by pair.
BLOCK = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "n_pairs array<long>, groups_sha256 array<string>, groups array<string>, code array<int>, times array<int>, "
    "pair array<long>, pair_times array<long>"
)


def aligned_blocks(docs: DataFrame, byte_file: str, piece_file: str, with_groups: bool = False) -> DataFrame:
    """The alignment of all documents in rows of about ``BLOCK_BYTES`` of text."""
    schema = to_arrow_schema(StructType.fromDDL(BLOCK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = token_ids(byte_file), piece_ids(piece_file)
        number = TaskContext.get().partitionId() << 32
        doc_ids, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            columns = {"block": number, **aligned_block(doc_ids, texts, *sides, with_groups)}
            return pa.RecordBatch.from_arrays([pa.array([columns[f.name]], f.type) for f in schema], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                doc_ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield row()
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if doc_ids:
            yield row()

    return docs.select("doc_id", "text").mapInArrow(run, BLOCK)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair``, the number of its links in all documents as ``count``, and whether no token id pairs more often with its second id.

    Windows go by the second id, and hold at most one row per id of the first tokenizer.
    """
    counts = blocks.select(F.inline(F.arrays_zip("pair", "pair_times"))).groupBy("pair").agg(F.sum("pair_times").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1))))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, with_groups: bool = False) -> DataFrame:
    """Alignment of each document's tokens under a byte-level BPE file and a sentencepiece model.

    ``docs`` has ``doc_id`` and ``text``.  Returns the number of tokens on both sides (``n_a``,
    ``n_b``), of groups and of links; how many links are the most usual ones of their second id in
    all documents (``n_best``); the sum over links of how often their pair is linked
    (``count_sum``); and the digest of the groups or, if wanted, also the ``groups`` themselves, as
    ids like ``1,2|3;4|5,6``.  Texts that are null, empty or not given back by both tokenizers have
    zeros and an empty digest.  Repeated rows count as often as they come.
    """
    blocks = stored(aligned_blocks(docs, byte_file, piece_file, with_groups), "alignment", **FEW_ROWS_AT_ONCE)
    codes = blocks.select("block", F.posexplode("pair").alias("code", "pair")).join(pair_counts(blocks), "pair")
    usual = codes.select(F.col("block").alias("of_block"), "code", "count", "best")
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", *["groups"] * with_groups]
    columns = [*kept, "n_best", "count_sum"]

    def run(block: pa.Table, usual: pa.Table) -> pa.Table:
        row = {name: block[name].combine_chunks().flatten() for name in block.column_names if name != "block"}
        code, times = row["code"].to_numpy(), row["times"].to_numpy()
        through = np.concatenate([[0], np.cumsum(row["n_pairs"].to_numpy())])
        for name, value in (("n_best", "best"), ("count_sum", "count")):
            of_code = np.zeros(len(row["pair"]), np.int64)
            of_code[usual["code"].to_numpy()] = usual[value].to_numpy()
            sums = np.concatenate([[0], np.cumsum(of_code[code] * times)])
            row[name] = pa.array(np.diff(sums[through]))
        return pa.table([row[c] for c in columns], columns)

    schema = ", ".join(f"{c} {'string' if c.startswith('groups') else 'long'}" for c in columns)
    return blocks.groupBy("block").cogroup(usual.groupBy("of_block")).applyInArrow(run, schema)


def align_documents(spark: SparkSession, folder: str, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Alignment of all documents; by default with the files in the folder that TOKENIZER_DIR names."""
    byte_file = byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokens(documents(spark, folder, "doc_id", "text"), byte_file, piece_file).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
