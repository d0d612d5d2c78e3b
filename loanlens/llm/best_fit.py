"""Pack tokenised documents into few sequences with a bounded number of them open.

Pieces arrive one by one.  Each goes into the open sequence that it fills best;
where none has room a new one opens, and if too many are open the fullest closes
first.  A bitset holds the free room of all open sequences, so both choices take
one shift and one lowest set bit.  Memory does not grow with the number of pieces.
Longer pieces arrive first, so that short ones fill the gaps that they leave.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.packing import SEQUENCE, tokenised_pieces
from loanlens.llm.texts import documents
from loanlens.llm.word_ends import word_end_ids

END_ID = 0
#: Sequences open at once, and text bytes per group of documents that is packed alone.  A group
#: seldom has more sequences than may be open, and wastes less than one on average.
OPEN = 4096
GROUP_BYTES = 16_000_000


class OpenSequences:
    """At most ``limit`` open sequences of ``room`` tokens, numbered in the order they open."""

    def __init__(self, room: int = SEQUENCE, limit: int = OPEN):
        self.room, self.limit = room, limit
        self.by_free: list[list[int]] = [[] for _ in range(room + 1)]
        self.bits = 0  # bit n is set where an open sequence has n tokens free
        self.open = self.opened = 0

    def _take(self, at_least: int) -> tuple[int, int]:
        """The open sequence with the least free room that is ``at_least`` so much, which leaves the open ones."""
        bits = self.bits >> at_least
        free = at_least + (bits & -bits).bit_length() - 1
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return number, free

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of 1 to ``room`` tokens."""
        if self.bits >> size:
            number, free = self._take(size)
        else:
            if self.open == self.limit:
                self._take(1)
            number, free = self.opened, self.room
            self.opened += 1
        if free > size:
            self.by_free[free - size].append(number)
            self.bits |= 1 << (free - size)
            self.open += 1
        return number, self.room - free


def pack(pieces: DataFrame, groups: int, length: int = SEQUENCE, limit: int = OPEN) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``length`` tokens; all columns stay.

    Pieces are dealt to ``groups`` at random by document, start and content.  Each group streams
    through its task, longest pieces first.  Reruns agree.
    """
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = sequences = None
        for batch in batches:
            numbers, offsets = [], []
            for own, size in zip(batch["_group"].to_pylist(), batch["length"].to_pylist(), strict=True):
                if own != group:
                    group, sequences = own, OpenSequences(length, limit)
                number, offset = sequences.place(size)
                numbers.append(number * groups + own)
                offsets.append(offset)
            placed = [*(batch[c] for c in columns), pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.RecordBatch.from_arrays(placed, [*columns, "sequence_id", "offset"])

    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit("best fit")), F.lit(groups))
    dealt = pieces.withColumn("_group", group).repartition("_group")
    arriving = dealt.sortWithinPartitions("_group", F.desc("length"), "doc_id", "start", "ids_crc32")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return arriving.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece, with its number in its document and its place in a sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Only documents longer than a
    sequence are cut.  A null or empty text is a piece with the closing id alone, repeated rows are
    packed as often as they come, and an empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1)).first()[0] or 0
    pieces = tokenised_pieces(docs, tokenizer_file, length, with_ids, END_ID, word_end_ids)
    pieces = pieces.withColumn("piece", F.floor(F.col("start") / length).cast("int")).drop("doc_tokens")
    return pack(pieces, int(size // GROUP_BYTES) + 1, length)


def default_tokenizer() -> str:
    """The word-end vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place of every piece of every document in as few sequences of 2,048 tokens as possible."""
    docs = documents(spark, folder, "doc_id", "text")
    packed = packed_sequences(docs, tokenizer_file or default_tokenizer(), with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
