"""Recover the turns of raw transcripts and render them in one chat format.

A hidden Markov model reads a transcript line by line.  Its states say who
speaks and whether the line opens a turn; a line shows a speaker marker or none,
its length, whether it asks something, and whether a blank line stands before
it.  Viterbi decoding finds the likeliest speakers, also for turns whose marker is
missing.  The model starts from what markers mean and is refined on a sample of
the transcripts themselves by repeated decoding and counting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Words that name a speaker at the start of a line.
SPEAKERS = {
    "system": ("system", "context", "instructions"),
    "user": ("user", "human", "question", "q", "customer", "prompt"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "response"),
}
MARKER = re.compile(
    r"^[\s#>*\[<|]*(" + "|".join(w for words in SPEAKERS.values() for w in words) + r")\s*(?:[\]>*|]+\s*:?|:)[*\s]*",
    re.IGNORECASE,
)
ROLE_OF = {word: i for i, role in enumerate(ROLES) for word in SPEAKERS[role]}
#: Marker (none or a role), length class, question, after a blank line.
SIGNS = (4, 4, 2, 2)
STATES = 2 * len(ROLES)  # state = 2 * role + 1 if the line goes on with a turn


@dataclass
class Line:
    """A line as written, the blank lines before it, and its speaker marker: length and role, if any."""

    text: str
    blanks: list[str]
    marked: int = 0
    speaker: int | None = None


@dataclass
class Transcript:
    lines: list[Line]
    signs: np.ndarray


def read(text: str | None) -> Transcript:
    """Non-blank lines, and what each line shows."""
    lines, signs, blanks = [], [], []
    for line in (text or "").split("\n"):
        if not line.strip():
            blanks.append(line)
            continue
        found = MARKER.match(line)
        own = Line(line, blanks, found.end(), ROLE_OF[found[1].lower()]) if found else Line(line, blanks)
        marker = 1 + own.speaker if found else 0
        rest = line[own.marked :]
        size = (len(rest) > 60) + (len(rest) > 200) + (len(rest) > 600)
        signs.append(np.ravel_multi_index((marker, size, int(rest.rstrip().endswith("?")), int(bool(blanks))), SIGNS))
        lines.append(own)
        blanks = []
    return Transcript(lines, np.array(signs, np.int64))


@dataclass
class SpeakerModel:
    """Log probabilities of the first state, of the next state, and of a line's signs."""

    start: np.ndarray
    move: np.ndarray
    show: np.ndarray

    def decode(self, signs: np.ndarray) -> np.ndarray:
        """The likeliest states (Viterbi); ties go to the first state."""
        if not len(signs):
            return np.zeros(0, np.int64)
        best = self.start + self.show[:, signs[0]]
        came = np.zeros((len(signs), STATES), np.int64)
        for t, sign in enumerate(signs[1:], 1):
            reach = best[:, None] + self.move
            came[t] = reach.argmax(axis=0)
            best = reach[came[t], np.arange(STATES)] + self.show[:, sign]
        states = np.empty(len(signs), np.int64)
        states[-1] = best.argmax()
        for t in range(len(signs) - 1, 0, -1):
            states[t - 1] = came[t, states[t]]
        return states


def first_model() -> SpeakerModel:
    """Markers name the speaker of an opening line; users and assistants take turns."""
    start, move, show = np.full(STATES, 1e-4), np.full((STATES, STATES), 1e-4), np.zeros((STATES, *SIGNS))
    start[[0, 2, 4]] = 0.2, 0.7, 0.1
    for role in range(len(ROLES)):
        other = 4 if role == 1 else 2
        for state in (2 * role, 2 * role + 1):
            move[state, 2 * role + 1] = 0.4
            move[state, other] = 0.6
        show[2 * role] = 0.02
        show[2 * role, 0] = 0.1
        show[2 * role, 1 + role] = 0.9
        show[2 * role + 1] = 0.001
        show[2 * role + 1, 0] = 1.0
        show[2 * role + 1, :, :, :, 1] *= 0.2
    show = show.reshape(STATES, -1)
    return SpeakerModel(np.log(start / start.sum()), np.log(move / move.sum(1, keepdims=True)), np.log(show / show.sum(1, keepdims=True)))


def refine(texts: list[str | None], rounds: int = 4, prior: float = 20.0) -> SpeakerModel:
    """Decode the sample, count states and signs, and repeat; ``prior`` weighs the first model."""
    model = base = first_model()
    sample = [read(text).signs for text in texts]
    for _ in range(rounds if sample else 0):
        start, move, show = (prior * np.exp(x) for x in (base.start, base.move, base.show))
        for signs in sample:
            states = model.decode(signs)
            if len(states):
                start[states[0]] += 1
                np.add.at(move, (states[:-1], states[1:]), 1)
                np.add.at(show, (states, signs), 1)
        model = SpeakerModel(*(np.log(x / x.sum(axis=-1, keepdims=True)) for x in (start, move, show)))
    return model


def turns_of(text: str | None, model: SpeakerModel) -> list[tuple[str, str]]:
    """Role and text of each turn, with the blank lines inside it.

    Only a marker that opens a turn and names its speaker is left out; elsewhere
    such words belong to the message.
    """
    transcript, turns = read(text), []
    for line, state in zip(transcript.lines, model.decode(transcript.signs).tolist(), strict=True):
        role = ROLES[state // 2]
        if state % 2 and turns and turns[-1][0] == role:
            turns[-1] = (role, "\n".join([turns[-1][1], *line.blanks, line.text]))
        else:
            turns.append((role, line.text[line.marked :] if line.speaker == state // 2 else line.text))
    return turns


def render(turns: list[tuple[str, str]]) -> str:
    """One canonical chat text; the tags of turns inside a text are broken up by a blank."""
    clean = [(role, text.replace("<|", "< |")) for role, text in turns]
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in clean)


def parse_transcripts(transcripts: DataFrame, sample: int = 400) -> DataFrame:
    """Turns and canonical chat text of each transcript.

    ``transcripts`` has ``conv_id`` and ``text``.  Returns ``conv_id``, ``turns`` (array of
    ``role`` and ``text``) and ``chat``.  A null or blank text has no turns and an
    empty chat; repeated rows are parsed one by one.  About ``sample`` transcripts
    come to the driver to refine the model.
    """
    rows = transcripts.select("conv_id", "text")
    share = F.pmod(F.xxhash64("conv_id", F.lit("speakers")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = rows.where(share < sample / max(1, rows.count())).toPandas().sort_values(["conv_id", "text"])
    model = refine([t for t in chosen["text"] if isinstance(t, str)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [turns_of(text, model) for text in batch["text"]]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "turns": [[{"role": r, "text": t} for r, t in own] for own in turns],
                "chat": [render(own) for own in turns],
            })

    kind = transcripts.schema["conv_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"conv_id {kind}, turns array<struct<role: string, text: string>>, chat string")
