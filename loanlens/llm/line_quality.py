"""Document quality from a linear-chain conditional random field over lines.

Every line gets features of its own characters and words and those of the lines
before and after it.  The field labels each line good or bad; forward-backward
marginals, weighted by line length, add up to the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import textscan
from loanlens.llm.texts import documents, piece_of

UPPER, LETTER, DIGIT, MARK, SPACE, STOP = range(6)
LINE_BREAK = 10


def _byte_classes() -> np.ndarray:
    table = np.zeros((6, 256), bool)
    table[UPPER, 65:91] = True
    table[LETTER, 65:91] = table[LETTER, 97:123] = table[LETTER, 128:] = True
    table[DIGIT, 48:58] = True
    table[MARK, list(b"#*$%&|<>!{}[]=_~^\\@+/")] = True
    table[SPACE, [32, *range(9, 14)]] = True
    table[STOP, list(b".,;:?'\"()-")] = True
    return table


BYTE_CLASSES = _byte_classes()


@dataclass
class Lines:
    """Features of all lines of a batch, each line's length, and each text's first line."""

    features: np.ndarray
    weights: np.ndarray
    first: np.ndarray


def read_lines(texts: pa.Array) -> Lines:
    """Lines are separated by line feeds; an empty or null text is one empty line."""
    words = textscan.find_words(texts)
    data, (_, offsets) = words.data, textscan.byte_buffer(texts)
    breaks = np.flatnonzero(data == LINE_BREAK)
    per_text = 1 + np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1])
    first = np.concatenate([[0], np.cumsum(per_text)])
    owner = textscan.owner_of(first)
    starts = np.empty(first[-1], np.int64)
    starts[first[:-1]] = offsets[:-1]
    inner = np.ones(first[-1], bool)
    inner[first[:-1]] = False
    starts[inner] = breaks + 1
    ends = np.append(starts[1:], len(data))
    ends = np.minimum(ends, offsets[owner + 1])

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int32)
        np.cumsum(flags, out=sums[1:])
        return (sums[ends] - sums[starts]).astype(float)

    size = np.maximum(ends - starts, 1).astype(float)
    upper, letter, digit, mark, space, stop = (count(table[data]) for table in BYTE_CLASSES)
    hashes = words.hashes(fold_ascii=True)
    word_at = np.searchsorted(words.starts, starts)
    word_to = np.searchsorted(words.starts, ends)
    n_words = np.maximum(word_to - word_at, 1).astype(float)

    def repeated(distance: int) -> np.ndarray:
        same = np.zeros(len(hashes) + 1, np.int64)
        equal = np.zeros(len(hashes), bool)
        equal[distance:] = hashes[distance:] == hashes[:-distance] if len(hashes) > distance else False
        np.cumsum(equal, out=same[1:])
        return (same[word_to] - same[word_at]) / n_words

    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=sums[1:])
    content = textscan.mix(sums[word_to] - sums[word_at] + owner.astype(np.uint64))
    _, back, copies = np.unique(content, return_inverse=True, return_counts=True)
    copied = (copies[back] > 1) & (word_to > word_at)

    own = np.stack(
        [
            np.log1p(size) / 5,
            np.minimum(1, 8 * mark / size),
            np.minimum(1, 2 * upper / np.maximum(letter, 1)),
            np.minimum(1, 5 * digit / size),
            np.minimum(1, 5 * stop / size),
            letter / size,
            np.minimum(3, (size - space) / n_words / 5),
            np.minimum(1, 2 * repeated(1)),
            copied.astype(float),
        ],
        axis=1,
    )
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1]
    before[first[:-1]] = 0
    after[:-1] = own[1:]
    after[first[1:] - 1] = 0
    alone = np.ones((len(own), 1))
    return Lines(np.concatenate([alone, own, before, after], axis=1), size, first)


def read_in_slices(texts: pa.Array) -> Lines:
    """Lines of all texts, scanned a slice at a time to hold little memory beside the features."""
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = [read_lines(part["text"]) for part in textscan.split_batch(batch, "text", 500_000)]
    ends = np.cumsum([0, *(p.first[-1] for p in parts)])
    first = [p.first[:-1] + end for p, end in zip(parts, ends[:-1], strict=True)]
    return Lines(
        np.concatenate([p.features for p in parts]),
        np.concatenate([p.weights for p in parts]),
        np.concatenate([*first, ends[-1:]]),
    )


@dataclass
class LineField:
    """Weights of line features for label good against bad, of label changes, and the document scale."""

    emission: np.ndarray
    transition: np.ndarray
    scale: np.ndarray

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and of each pair of labels at each line and the one before."""
        first, n = lines.first, np.diff(lines.first)
        potential = np.exp(np.clip(lines.features @ self.emission, -30, 30))
        emit = np.stack([1 / (1 + potential), potential / (1 + potential)], axis=1)
        move = np.exp(self.transition - self.transition.max())
        order = np.argsort(-n, kind="stable")
        start, n = first[:-1][order], n[order]
        active = np.searchsorted(-n, -np.arange(n[0] if len(n) else 0), side="left")
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        for t, lanes in enumerate(active):
            at = start[:lanes] + t
            reach = emit[at] * (ahead[at - 1] @ move if t else 1.0)
            ahead[at] = reach / reach.sum(axis=1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = start[: active[t]] + t
            reach = (emit[at] * behind[at]) @ move.T
            behind[at - 1] = reach / reach.sum(axis=1, keepdims=True)
        both = ahead * behind
        pairs = np.zeros((len(emit), 2, 2))
        inner = np.ones(len(emit), bool)
        inner[first[:-1]] = False
        to = np.flatnonzero(inner)
        pairs[to] = ahead[to - 1][:, :, None] * move * (emit[to] * behind[to])[:, None, :]
        pairs[to] /= pairs[to].sum(axis=(1, 2), keepdims=True)
        return both[:, 1] / both.sum(axis=1), pairs

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-(self.scale[0] * self.evidence(read_lines(texts)) + self.scale[1])))

    def evidence(self, lines: Lines) -> np.ndarray:
        good, _ = self.marginals(lines)
        total = np.add.reduceat(good * lines.weights, lines.first[:-1])
        share = np.clip(total / np.add.reduceat(lines.weights, lines.first[:-1]), 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))


def train(texts: pa.Array, good: np.ndarray, rounds: int = 150, rate: float = 0.3, decay: float = 1e-3) -> LineField:
    """Fit by gradient ascent on the likelihood of all lines having their document's label.

    Every document weighs the same, and so do both labels.
    """
    width = 1 + 3 * 9
    field = LineField(np.zeros(width), np.zeros((2, 2)), np.array([1.0, 0.0]))
    if not len(good) or good.min() == good.max():
        field.emission[0] = 0.0 if not len(good) else (4.0 if good[0] else -4.0)
        return field
    lines = read_in_slices(texts)
    owner = textscan.owner_of(lines.first)
    share = np.where(good == 1, 0.5 / (good == 1).sum(), 0.5 / (good == 0).sum())
    weight = (share / np.diff(lines.first))[owner]
    label = good[owner].astype(int)
    inner = np.ones(len(owner), bool)
    inner[lines.first[:-1]] = False
    truth = np.zeros((2, 2))
    np.add.at(truth, (label[inner], label[inner]), weight[inner])
    parts = [(field.emission, 0), (field.transition, 1)]
    speed = [np.zeros_like(p) for p, _ in parts]
    spread = [np.zeros_like(p) for p, _ in parts]
    for step in range(1, rounds + 1):
        prob, pairs = field.marginals(lines)
        slopes = [
            lines.features.T @ (weight * (label - prob)) - decay * field.emission,
            truth - (pairs * weight[:, None, None]).sum(axis=0) - decay * field.transition,
        ]
        for (value, k), slope in zip(parts, slopes, strict=True):
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope**2
            value += rate * (speed[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
        rate *= 0.985
    x = np.stack([field.evidence(lines), np.ones(len(good))], axis=1)
    for _ in range(25):  # logistic scale of the evidence, by Newton steps
        p = 1 / (1 + np.exp(-x @ field.scale))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        field.scale = field.scale + np.linalg.solve(curve, x.T @ (good - p) - 1e-2 * (field.scale - [1, 0]))
    field.scale[0] = max(field.scale[0], 0.05)
    return field


def train_on(docs: DataFrame, labels: DataFrame, texts: int = 3000, piece_chars: int = 20_000) -> LineField:
    """Train on about ``texts`` labelled documents, half of them of either quality where there are enough.

    Of a text longer than ``piece_chars`` a piece from anywhere in it is read, so the two
    parameters bound what comes to the driver.  Scores are always given to whole texts.
    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown).
    """
    labels = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    share = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    wanted = F.lit(False)
    for quality, n in counts.items():
        wanted = wanted | ((F.col("quality") == quality) & (share < texts / 2 / n))
    chosen = labels.where(wanted)
    sample = docs.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", piece_of("text", "doc_id", piece_chars).alias("text"), "quality"
    ).toPandas()
    sample = sample.sort_values("doc_id", kind="stable")
    return train(pa.array(sample["text"], pa.string(), from_pandas=True), sample["quality"].to_numpy(np.int64))


def score(docs: DataFrame, field: LineField, into: str = "_score") -> DataFrame:
    """Add the column ``into`` (0 to 1, higher is better) to ``docs``; all columns stay.

    Empty and null texts are scored as one empty line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textscan.split_batch(batch, "text"):
                quality = pa.array(shared.value.quality(part["text"]))
                yield pa.RecordBatch.from_arrays([*part.columns, quality], names=[*names, into])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{schema}, `{into}` double")


def drop_bad(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` whose quality is at least ``least``, as judged by a field trained on ``labels``."""
    into = max([*docs.columns, ""], key=len) + "_score"  # longer than any other name, so it is free
    rated = score(docs, train_on(docs.select("doc_id", "text"), labels), into)
    return rated.where(F.col(into) >= least).drop(into)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the third with remainder 1 is held out from training."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    docs = documents(spark, folder, "doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    field = train_on(docs, labels.where(~held_out))
    scored = score(docs, field).select("doc_id", held_out.alias("held_out"), F.col("_score").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
