"""Pack tokenised documents into training sequences of fixed length.

Documents become token ids with a closing id, and are cut into pieces of at
most one sequence.  Random groups of documents are packed side by side, each by
first-fit decreasing: pieces from longest to shortest, each into the first
sequence with room.  A tournament tree over the free room finds that sequence
in logarithmic time.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm import textscan
from loanlens.llm.texts import documents

SEQUENCE = 2048
END_ID = 1
#: Text bytes per packing group: some thousand documents.
GROUP_BYTES = 4_000_000

#: The public split pattern of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LOOKAHEAD = r"\s+(?!\S)|"
SPACES = re.compile(r"\s\s")


def printed_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary file.

    Such files write a byte that prints as itself and the others as characters from 256 on.
    """
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenIds:
    """Encodes texts with a byte-level BPE file whose ids are in merge order.

    The pattern's only lookahead keeps a blank for the word after a run of white
    space.  Where no two white-space characters meet it changes nothing, and
    without it the pattern runs as a plain automaton, a third faster.
    """

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary, byte_of = tokenizer.get_vocab(with_added_tokens=False), printed_bytes()
        self.bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if set(token) <= byte_of.keys()}
        ranks = {token: i for i, token in self.bytes.items()}
        special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.full = tiktoken.Encoding("full", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        plain = SPLIT.replace(LOOKAHEAD, "")
        self.plain = tiktoken.Encoding("plain", pat_str=plain, mergeable_ranks=ranks, special_tokens=special)

    def ordinary(self, text: str) -> array:
        """Ids of ``text``, in which the strings of special tokens are text like any other."""
        chosen = self.full if SPACES.search(text) else self.plain
        return array("I", chosen.encode_ordinary(text))

    def encode(self, text: str) -> array:
        """Ids of ``text``; the string of a special token, such as an end-of-text mark, becomes its id."""
        if self.special.search(text):
            return array("I", self.full.encode(text, allowed_special="all"))
        return self.ordinary(text)


@lru_cache(maxsize=2)
def token_ids(tokenizer_file: str) -> TokenIds:
    """One encoder per Python worker, which keeps it from task to task."""
    return TokenIds(tokenizer_file)


def tokenised_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE,
    with_ids: bool = True,
    end_id: int = END_ID,
    encoder_of: Callable[[str], TokenIds] = token_ids,
) -> DataFrame:
    """Token ids of each document and a closing id, cut into pieces of ``length``.

    ``docs`` has ``doc_id`` and ``text`` (null: empty).  Returns ``doc_id``, ``start``,
    ``length``, ``ids_crc32``, ``doc_tokens`` and, if wanted, ``ids``.  The
    tokenizer file is one that every executor can read; ``encoder_of`` makes its encoder
    there, by default for a byte-level BPE vocabulary.
    """
    step = length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_file)
        end = array("I", [end_id])
        for batch in batches:
            for part in textscan.split_batch(batch, "text"):
                owner, start, size, crc, total, ids = [], [], [], [], [], []
                for row, text in enumerate(part["text"].to_pylist()):
                    data = (encoder.encode(text or "") + end).tobytes()
                    for at in range(0, len(data), 4 * step):
                        piece = data[at : at + 4 * step]
                        owner.append(row)
                        start.append(at // 4)
                        size.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                        total.append(len(data) // 4)
                        if with_ids:
                            ids.append(np.frombuffer(piece, "<i4"))
                columns = {
                    "doc_id": part["doc_id"].take(pa.array(owner, pa.int64())),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(size, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()),
                    "doc_tokens": pa.array(total, pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * with_ids)


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each piece and its offset there; pieces go in by falling size, equal ones in input order."""
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    free = [room] * (2 * leaves)  # free[i]: most room in any bin below node i
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for piece, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[piece] = node - leaves
        offsets[piece] = room - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            best = max(free[2 * node], free[2 * node + 1])
            if free[node] == best:
                break
            free[node] = best
    return bins, offsets


def pack(pieces: DataFrame, groups: int, length: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens; all columns stay.

    Pieces are dealt to ``groups`` at random by document, start and content, and
    each group is packed alone.  Reruns agree.  Free room at a sequence's end is padding.
    """

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        own = group["_group"].to_numpy()
        return (
            group.drop_columns(["_group"])
            .append_column("sequence_id", pa.array(bins * groups + own))
            .append_column("offset", pa.array(offsets))
        )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit("pack")), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(run, f"{schema}, sequence_id long, offset long")


def packed_sequences(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, with_ids: bool = True
) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece, with its place in a sequence.

    An empty table gives an empty result; an empty text is a piece with the closing id alone.
    """
    size = docs.agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1)).first()[0] or 0
    return pack(tokenised_pieces(docs, tokenizer_file, length, with_ids), int(size // GROUP_BYTES) + 1, length)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 2,048 tokens."""
    docs = documents(spark, folder, "doc_id", "text")
    return packed_sequences(docs, tokenizer_file or default_tokenizer(), with_ids=False)
