"""Near-duplicate clusters of many tiles give the groups that a comparison of all pairs gives."""

from __future__ import annotations

import random
from itertools import combinations

from conftest import prose

from loanlens.llm import near_dedup


def variants(seed: int, count: int, edits: int) -> list[str]:
    """Copies of one made-up text, each with some words changed."""
    draw, base = random.Random(seed), prose(seed, 150).split()
    out = []
    for _ in range(count):
        words = list(base)
        for at in draw.sample(range(len(words)), draw.randint(0, edits)):
            words[at] = f"x{draw.randint(0, 10**6)}"
        out.append(" ".join(words))
    return out


def groups_of_all_pairs(texts: dict[int, str], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
    least = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and least[a] != least[b]:
            low, high = sorted((least[a], least[b]))
            least = {i: low if c == high else c for i, c in least.items()}
    return least


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_DOCUMENTS", 10)
    texts = variants(1, 60, 4) + variants(2, 45, 9) + variants(3, 12, 2)
    random.Random(5).shuffle(texts)
    rows = dict(enumerate(texts))
    expected = groups_of_all_pairs(rows, 3, 85)
    assert 3 < len(set(expected.values())) < 100
    found = near_dedup.near_groups(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
