"""Near-duplicate documents: MinHash bands find candidates, whole shingle sets confirm them.

1. Documents with the same shingle set stand behind the smallest ``doc_id``.
2. Universal hash minima of each set are cut into bands.  Sets that share a band
   are chained to the smallest of them, and connected components of these
   chains are clusters: every pair of similar sets lies inside one.
3. Inside a cluster, signatures rule out pairs that cannot be similar, and the
   intersections of the rest are counted on the whole sets.  A large cluster is
   cut into tiles, and every pair of tiles is compared in a task of its own.
   Only a spanning forest of the links leaves a task.
4. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import textscan
from loanlens.llm.components import connected_components
from loanlens.llm.texts import documents, saved, spread_join

HASHES = 126
#: Largest part of a cluster, in documents and in shingles, that one side of a comparison holds.
TILE_DOCUMENTS = 512
TILE_SHINGLES = 500_000
#: Shingles of small clusters that one task compares together.
BIN_SHINGLES = 500_000


def band_rows(percent: int, missed: float = 1e-4) -> int:
    """Most minima per band at which a pair of just ``percent`` similarity is missed less often than ``missed``."""
    fits = [r for r in range(1, HASHES) if (1 - (percent / 100) ** r) ** (HASHES // r) <= missed]
    return max(fits, default=1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and each text's first.

    Words are compared with A-Z as a-z.  A text with fewer words than ``width`` has them all as one shingle.
    """
    words = textscan.find_words(texts)
    hashes = words.hashes(fold_ascii=True)
    rolled, at = textscan.rolling_hashes(hashes, words.first, width)
    begins = np.searchsorted(at, words.first)
    sets = []
    for i, count in enumerate(words.counts):
        if 0 < count < width:
            short = np.array([0, count])
            rolled_short, _ = textscan.rolling_hashes(hashes[words.first[i] : words.first[i + 1]], short, int(count))
            sets.append(rolled_short)
        else:
            sets.append(np.unique(rolled[begins[i] : begins[i + 1]]))
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), first


def minima(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Signature of each non-empty set: the minimum of every universal hash ``a * x + b``."""
    draw = np.random.default_rng(4_099)
    a = draw.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = draw.integers(0, 1 << 63, HASHES, dtype=np.uint64)
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((len(starts), HASHES), np.uint64)
    for k in range(HASHES if len(starts) else 0):
        out[:, k] = np.minimum.reduceat(shingles * a[k] + b[k], starts)
    return out


def _describe(width: int, rows: int):
    """Arrow function: documents to set size, set digest and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = HASHES // rows
        for batch in batches:
            for part in textscan.split_batch(batch, "text"):
                shingles, first = shingle_sets(part["text"], width)
                n = np.diff(first)
                full = np.flatnonzero(n)
                signature = minima(shingles, first)[:, : bands * rows].reshape(len(full), bands, rows)
                factors = textscan.mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
                keys = textscan.mix((signature * factors).sum(axis=2) + np.arange(bands, dtype=np.uint64))
                digest = np.zeros((2, len(n)), np.uint64)
                if len(full):
                    digest[0, full] = np.add.reduceat(shingles, first[full])
                    digest[1, full] = np.add.reduceat(textscan.mix(shingles), first[full])
                at = np.concatenate([[0], np.cumsum((n > 0) * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(n),
                        *(pa.array(d.view(np.int64)) for d in digest),
                        pa.ListArray.from_arrays(pa.array(at), pa.array(keys.ravel().view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands"],
                )

    return run


def _expand(width: int):
    """Arrow function: clustered documents to their shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textscan.split_batch(batch, "text"):
                shingles, first = shingle_sets(part["text"], width)
                sets = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                columns = [part[c] for c in ("doc_id", "cluster", "tile", "tiles", "bins")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(sets, pa.binary())],
                    names=["doc_id", "cluster", "tile", "tiles", "bins", "shingles"],
                )

    return run


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs with ``100 * intersection >= percent * union``."""
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    everything = np.concatenate(sets)
    size = np.diff(first)
    signature = minima(everything, first)
    agree = np.zeros((len(sets), len(sets)), np.int32)
    for k in range(HASHES):
        agree += signature[:, k, None] == signature[None, :, k]
    share = percent / 100
    near = agree >= HASHES * share - 6 * np.sqrt(HASHES * share * (1 - share))
    near &= 100 * np.minimum(size, size[:, None]) >= percent * np.maximum(size, size[:, None])
    np.fill_diagonal(near, False)
    if not near.any():
        return near
    _, column, uses = np.unique(everything, return_inverse=True, return_counts=True)
    shared = uses > 1
    number = np.cumsum(shared) - 1
    owner = textscan.owner_of(first)[shared[column]]
    column = number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros(near.shape, np.float32)
    step = max(256, 4_000_000 // len(sets))
    for low in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [low, low + step])
        block = np.zeros((len(sets), step), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        both += block @ block.T
    both = both.astype(np.int64)
    return near & (100 * both >= percent * (size + size[:, None] - both))


def forest(linked: np.ndarray, nodes: np.ndarray) -> list[tuple[int, int]]:
    """Links of every node to the smallest of its component."""
    out, seen = [], np.zeros(len(nodes), bool)
    for root in np.argsort(nodes):
        if seen[root]:
            continue
        seen[root] = True
        front = np.array([root])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & ~seen)
            seen[front] = True
            out += [(int(nodes[i]), int(nodes[root])) for i in front]
    return out


def _compare(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        for _, part in group.groupby("cluster", sort=False):
            sets = [np.frombuffer(s, np.uint64) for s in part["shingles"]]
            links += forest(similar_pairs(sets, percent), part["doc_id"].to_numpy())
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")

    return run


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word-shingle sets are similar, directly or through others.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group) and ``kept``.  Two sets
    are similar when ``100 * intersection >= percent * union``.  Texts without
    words, and null texts, have no shingles and are alone in their groups.
    Rows that repeat a ``doc_id`` are returned as often as they occur.  Rows
    without a ``doc_id`` are linked with equal texts only, and kept.
    """
    rows = band_rows(percent)
    described = saved(
        docs.select("doc_id", "text").mapInArrow(
            _describe(width, rows),
            "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>",
        )
    )
    same = ["n_shingles", "digest_a", "digest_b"]
    copies = described.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    repeated = copies.where("n > 1").drop("n")
    stands_for = saved(spread_join(described.select("doc_id", *same), repeated, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")
    ))

    firsts = copies.select(F.col("first_id").alias("doc_id"))
    banded = described.join(firsts, "doc_id", "left_semi").select(F.col("doc_id").alias("u"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("u").alias("v"), F.max("u").alias("last")).where("last > v")
    clusters = connected_components(banded.join(shared, "band").select("u", "v"))

    roots = clusters.select(F.col("component").alias("node"), "component").distinct()
    members = clusters.union(roots).withColumnsRenamed({"node": "doc_id", "component": "cluster"})
    sizes = described.select("doc_id", "n_shingles").dropDuplicates(["doc_id"])
    members = saved(members.join(sizes, "doc_id"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    tiles = F.greatest(F.ceil(F.count("*") / TILE_DOCUMENTS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).cast("int")
    planned = members.join(members.groupBy("cluster").agg(tiles.alias("tiles")), "cluster").select(
        "doc_id",
        "cluster",
        F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int").alias("tile"),
        "tiles",
        F.lit(int(total // BIN_SHINGLES) + 1).alias("bins"),
    )
    sets = (
        docs.select("doc_id", "text").join(planned, "doc_id")
        .select("doc_id", "cluster", "tile", "tiles", "bins", "text")
        .mapInArrow(_expand(width), "doc_id long, cluster long, tile int, tiles int, bins int, shingles binary")
    )
    # every pair of tiles of a large cluster is a task's work; small clusters share one
    other = F.when(F.col("tiles") > 1, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(F.lit(0)))
    work = sets.withColumn("other", F.explode(other)).select(
        "doc_id",
        "cluster",
        "shingles",
        F.when(F.col("tiles") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.col("bins"))).alias("part"),
        F.when(F.col("tiles") > 1, F.least("tile", "other")).otherwise(-1).alias("low"),
        F.greatest("tile", "other").alias("high"),
    )
    links = work.groupBy("part", "low", "high").applyInPandas(_compare(percent), "u long, v long")
    groups = connected_components(links)
    return (
        stands_for.join(groups, stands_for["first_id"] == groups["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without all but one document of each group; rows without a ``doc_id`` stay."""
    dropped = near_groups(docs, width, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_groups(documents(spark, folder, "doc_id", "text"), width=3, percent=85)
