"""Group the spelling variants of words that differ by one letter, over a sorted index of rotations.

Every word gets a closing mark and is written in all its rotations, as in a permuterm
index.  A rotation that ends with some letter, without that letter, is the word with a gap
there.  Words that differ by one replaced letter share a gap; a word that lacks the letter
has the gap itself as a whole rotation.  So in the sorted rotations all words one edit apart
stand together, in groups no larger than the alphabet.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.texts import documents, saved

RUN = regex.compile(r"[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(65, 91)}
#: One occurrence in so many loses a letter, so that every corpus holds misspellings to find.
LOSS = 199
MIN_LETTERS, MIN_COUNT = 6, 5
#: A word is a variant of a near word that is so many times as frequent.
RATIO = 5
#: Closes a word; no letter.
MARK = "$"
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000


def letter_runs(doc_id: int | None, text: str) -> Iterator[tuple[str, int]]:
    """Lower-cased letter runs of a text with their number; runs that the hash picks lack one letter."""
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for run, n in Counter(m[0] for m in RUN.finditer(text)).items():
        word = run.translate(LOWER)
        h = zlib.crc32(word.encode(), start)
        if h % LOSS == 0:
            at = h % len(word)
            word = word[:at] + word[at + 1 :]
        yield word, n


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number ``n`` in the whole texts of ``docs``, for words long and frequent enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})
            held.clear()
            return rows

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                for word, n in letter_runs(doc_id, text.as_py() or ""):
                    if len(word) >= min_letters:
                        held[word] += n
                if len(held) >= HELD_WORDS:
                    yield flush()
        yield flush()

    counts = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """Rotations of the marked words: ``key``, and ``gap`` where the key lacks the rotation's last letter.

    ``first`` is false for gaps at a letter that repeats the one before it.  Losing either gives
    the same word, so only the first of them counts for lost letters.
    """
    at = F.explode(F.sequence(F.lit(0), F.length("word")))
    turned = words.select("word", "n", at.alias("_at"), F.concat("word", F.lit(MARK), "word", F.lit(MARK)).alias("_twice"))
    size = F.length("word")
    here, before = F.substring("_twice", F.col("_at") + 1, F.lit(1)), F.substring("_twice", F.col("_at"), F.lit(1))
    whole = F.struct(
        F.substring("_twice", F.col("_at") + 1, size + 1).alias("key"), F.lit(False).alias("gap"), F.lit(False).alias("first")
    )
    gap = F.struct(
        F.substring("_twice", F.col("_at") + 2, size).alias("key"),
        F.lit(True).alias("gap"),
        ((F.col("_at") == 0) | (here != before)).alias("first"),
    )
    both = F.when(F.col("_at") < size, F.array(whole, gap)).otherwise(F.array(whole))
    return turned.select("word", "n", F.inline(both))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones: their number ``n_near``, and the most frequent as ``best`` (``rank``, ``word``).

    Near words differ by one inserted, lost or replaced letter.  ``words`` has distinct ``word``
    and ``n``.  ``rank`` is minus the near word's ``n``; the first in code-point order wins ties.
    Each pair meets in exactly one group, and a group takes linear time.
    """
    member = F.struct((-F.col("n")).alias("rank"), "word", "first")
    groups = (
        rotations(words)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("gap"), member))).alias("gaps"),
            F.max(F.when(~F.col("gap"), F.struct((-F.col("n")).alias("rank"), "word"))).alias("whole"),
        )
        .where("size(gaps) > 1 or (size(gaps) = 1 and whole is not null)")
        .withColumn("longer", F.filter("gaps", lambda g: g["first"]))
    )

    def name(g):
        return F.struct(g["rank"].alias("rank"), g["word"].alias("word"))

    def replaced_or_lost(g, i):
        other = F.get("gaps", F.when(i == 0, 1).otherwise(0))
        lost = F.when(g["first"], F.col("whole"))
        best = F.array_min(F.array(F.when(other.isNotNull(), name(other)), lost))
        near = F.size("gaps") - 1 + lost.isNotNull().cast("int")
        return F.struct(g["word"].alias("word"), near.alias("near"), best.alias("best"))

    longest = F.get("longer", F.lit(0))
    gained = F.struct(F.col("whole.word").alias("word"), F.size("longer").alias("near"), name(longest).alias("best"))
    found = F.concat(
        F.transform("gaps", replaced_or_lost),
        F.when(F.col("whole").isNotNull() & longest.isNotNull(), F.array(gained)).otherwise(F.array()),
    )
    return groups.select(F.inline(found)).where("near > 0").groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """The end of the chain of forms from each ``word`` with a ``form``, as ``root``.

    Every step doubles the links followed.  A form is more frequent than its word, so chains
    are short and have no rings.
    """
    links, before = saved(forms.select("word", F.col("form").alias("root"))), None
    while True:
        now = links.agg(F.bit_xor(F.xxhash64("word", "root"))).first()[0]
        if now == before:
            return links
        before = now
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = saved(links.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Every word with its near words, its usual ``form`` and the ``root`` of its group.

    ``words`` has distinct ``word`` and ``n``.  The form is the most frequent near word if it is
    at least ``ratio`` times as frequent, else null; the root is the last form of the chain, or
    the word itself.  An empty table gives an empty result.
    """
    words = saved(words)
    form_n = -F.col("best.rank")
    has_form = form_n >= ratio * F.col("n")
    judged = saved(
        words.join(near_words(words), "word", "left").select(
            "word",
            F.when(has_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, form_n).alias("form_n"),
        )
    )
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def group_document_words(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return variants(word_counts(documents(spark, folder, "doc_id", "text")))
