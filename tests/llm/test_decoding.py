"""Models against plain versions that try every labelling or every phrase."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import language_id, line_quality, transcripts


def test_line_marginals_equal_the_sum_over_all_labellings():
    draw = np.random.default_rng(3)
    texts = pa.array(["One line.\n\n### $$ %%\nanother line, longer than the first\nEND", None, "", "a\nb"])
    lines = line_quality.read_lines(texts)
    field = line_quality.LineField(draw.normal(size=lines.features.shape[1]), draw.normal(size=(2, 2)), np.array([1.0, 0.0]))
    good, pairs = field.marginals(lines)
    for a, b in itertools.pairwise(lines.first):
        total, each, both = 0.0, np.zeros(b - a), np.zeros((b - a, 2, 2))
        for labels in itertools.product((0, 1), repeat=b - a):
            logs = sum(x @ field.emission for x, y in zip(lines.features[a:b], labels, strict=True) if y)
            weight = math.exp(logs + sum(field.transition[p] for p in itertools.pairwise(labels)))
            total += weight
            each += weight * np.array(labels)
            for t, pair in enumerate(itertools.pairwise(labels), 1):
                both[t][pair] += weight
        assert good[a:b] == pytest.approx(each / total)
        assert pairs[a + 1 : b] == pytest.approx(both[1:] / total)


def test_decoded_speakers_are_the_likeliest_of_all():
    model = transcripts.first_model()
    draw = np.random.default_rng(5)
    for signs in draw.integers(0, model.show.shape[1], (12, 4)):

        def chance(states, signs=signs):
            moves = sum(model.move[pair] for pair in itertools.pairwise(states))
            return model.start[states[0]] + moves + sum(model.show[s, x] for s, x in zip(states, signs, strict=True))

        best = max(map(chance, itertools.product(range(transcripts.STATES), repeat=4)))
        assert chance(tuple(model.decode(signs).tolist())) == pytest.approx(best)


def test_code_lengths_equal_a_search_for_the_longest_phrases():
    learned = {"x": "the cat sat on the mat and the dog sat too", "y": "le chat est sur le lit et le chien dort"}
    model = language_id.train({name: pa.array([text]) for name, text in learned.items()})
    texts = ["the dog", "le chat et the cat", "zzz the", "t", "sat on le lit", "", None]
    lengths = model.code_lengths(pa.array(texts))

    def plain(text):
        data, offsets = language_id.letters_only(pa.array([text], pa.string()))
        return bytes(data[offsets[0] : offsets[-1]])

    for k, name in enumerate(model.languages):
        source = plain(learned[name])
        for text, length in zip(texts, lengths[:, k], strict=True):
            rest, phrases = plain(text), 0
            while rest:
                n = max((i for i in range(1, len(rest) + 1) if rest[:i] in source), default=1)
                rest, phrases = rest[n:], phrases + 1
            assert length == pytest.approx(phrases * math.log2(len(source)))
