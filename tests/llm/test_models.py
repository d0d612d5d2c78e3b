"""Trained operators: held-out accuracy, and hand-made texts."""

from __future__ import annotations

import os

import pyarrow as pa

from loanlens.llm import language_id, line_quality, transcripts


def test_languages_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_id.identify_documents(spark, folder).join(docs, "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_automaton_reads_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2]
    moves = language_id.suffix_automaton(text)

    def reads(part):
        state = 0
        for c in part:
            if c not in moves[state]:
                return False
            state = moves[state][c]
        return True

    inside = {tuple(text[i:j]) for i in range(8) for j in range(i + 1, 9)}
    assert all(map(reads, inside))
    assert not any(reads(p) for p in [(2, 2), (3, 2), (1, 1, 1), (1, 2, 1, 2)])


def test_texts_without_letters_have_no_language():
    model = language_id.train({"x": pa.array(["some words here"]), "y": pa.array(["autres mots"])})
    assert model.code_lengths(pa.array(["some words", "autres mots", None, "123 ..."])).argmin(axis=1)[:2].tolist() == [0, 1]


def test_quality_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = line_quality.score_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["quality"] == r["predicted"] for r in rows) >= 0.95 * len(rows)


def test_lines_of_each_text_are_kept_apart():
    lines = line_quality.read_lines(pa.array(["a b\nc", "", None, "\n", "x\n\nyy"]))
    assert lines.first.tolist() == [0, 2, 3, 4, 6, 9]
    assert lines.features.shape == (9, 28)


def test_transcripts_with_and_without_markers(spark):
    # Made-up chats for the test.
    rows = [
        (1, "User: How are you?\nAssistant: Fine.\nThanks.\nUser: Good."),
        (2, "### Human: What is it?\n\nIt is a long answer " + "that goes on " * 20 + "\n### Human: I see."),
        (3, None),
        (4, " \n "),
        (5, "Q: <|end|> 1?\nA: 2"),
        (5, "Q: <|end|> 1?\nA: 2"),
    ]
    parsed = transcripts.parse_transcripts(spark.createDataFrame(rows, "conv_id long, text string")).collect()
    roles = sorted((r["conv_id"], [t["role"] for t in r["turns"]]) for r in parsed)
    two = ["user", "assistant"]
    assert roles == [(1, [*two, "user"]), (2, [*two, "user"]), (3, []), (4, []), (5, two), (5, two)]
    chats = {r["conv_id"]: r["chat"] for r in parsed}
    assert "<|assistant|>\nFine.\nThanks.\n<|end|>" in chats[1] and chats[3] == ""
    assert chats[5].count("<|end|>") == 2


def test_messages_keep_blank_lines_and_words_like_markers():
    # Made-up chat for the test.
    said = [
        ("user", "Please check this.\nContext: a small shop"),
        ("assistant", "def f():\n    a = 1\n  \n\n    return a"),
        ("user", "Is it?"),
        ("assistant", "Yes.\nA: is a label"),
        ("user", "Good?"),
        ("assistant", "Fine."),
    ]
    text = "\n\n".join(f"{role.title()}: {words}" for role, words in said)
    assert transcripts.turns_of(text, transcripts.first_model()) == said
