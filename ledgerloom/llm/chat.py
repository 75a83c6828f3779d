"""Chat formatting of transcripts: who speaks in which line is recovered by a hidden Markov
model, and the turns are written in one canonical form."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import sampled

ROLES = ("system", "user", "assistant")
# A state is a role, with a plus in the first line of a turn.
STATES = tuple(f"{plus}{role}" for role in ROLES for plus in ("+", ""))
# What may stand for a speaker at the start of a line: words in brackets, or before a colon,
# with signs of a heading, quote or bullet before them. The first group has the asterisks
# that open an emphasis, the last one is there if the emphasis ends with the marker.
NAME = r"[^\W\d_][\w.'-]*(?:\x20[\w.'-]+)*"
MARKER = re.compile(rf"(?:[\s#>]|\*+\s)*(\**)(?:[\[<(]({NAME})[\])>](?:(\1:|:\1|\1)|:?)|({NAME})(?:(\1:|:\1)|:)(?!//))")
SMOOTHING = 0.1
# Words are a speaker's marker if they start so many lines, nearly all of them first lines of
# one role's turns. Others, like "Note:", also stand within turns or before several roles.
LEAST_LINES, LEAST_SHARE = 3, 0.9


def split_marker(line: str) -> tuple[str, str]:
    """The words that may name a speaker, in lower case, and the line without their marker.
    An emphasis that goes on behind the marker stays."""
    found = MARKER.match(line)
    if not found:
        return "", line
    stars, bracketed, closed, plain, closed_plain = found.groups()
    rest = line[found.end():]
    return (bracketed or plain).lower(), rest if closed is not None or closed_plain is not None else stars + rest.lstrip()


def features(line: str, before: str | None) -> tuple[tuple[str, object], ...]:
    """What the model sees of a line: its marker, its length in powers of four, whether it
    asks, and whether it follows a blank line or nothing."""
    return (("marker", split_marker(line)[0]),
            ("length", len(line).bit_length() // 2),
            ("asks", line.rstrip().endswith("?")),
            ("before", "start" if before is None else "blank" if not before.strip() else "text"))


def lines_with_features(text: str):
    lines = text.split("\n")
    return lines, [features(line, before) for line, before in zip(lines, [None, *lines])]


def names_speaker(states: Counter) -> bool:
    """Whether words that start lines of these states are a speaker's marker."""
    lines = sum(states.values())
    first = max(states[k] for k, state in enumerate(STATES) if state[0] == "+")
    return lines >= LEAST_LINES and first >= LEAST_SHARE * lines


def train(transcripts: DataFrame, at_most: int = 5000) -> dict:
    """Log probabilities of states and features, from transcripts with known speakers.

    ``labels`` has a state for each line of ``transcript``. About ``at_most`` transcripts,
    chosen by a hash of their text, are counted on the driver; those without a known state
    for every line teach nothing. Features that no line has shown count as rare, but words that
    are no speaker's marker count as none.
    """
    known = transcripts.select("transcript", "labels").filter(
        F.col("transcript").isNotNull() & (F.size("labels") == F.size(F.split("transcript", "\n")))
        & F.forall("labels", lambda x: F.coalesce(x.isin(*STATES), F.lit(False))))
    moves = np.full((len(STATES) + 1, len(STATES)), SMOOTHING)  # the last row: first lines
    seen: dict[str, dict] = defaultdict(lambda: defaultdict(Counter))
    for row in sampled(known, "transcript", at_most).toLocalIterator():
        states = [STATES.index(label) for label in row.labels]
        for last, state, line in zip([-1, *states], states, lines_with_features(row.transcript)[1]):
            moves[last, state] += 1
            for name, value in line:
                seen[name][value][state] += 1
    spoke = (moves.sum(axis=0) > SMOOTHING * len(moves) + 0.5).reshape(len(ROLES), 2).any(axis=1)
    if spoke.any():  # a role that never speaks would else win lines by its even probabilities
        moves[:, np.repeat(~spoke, 2)] = 1e-9
    if seen:
        words = seen["marker"]
        for word in [w for w, states in words.items() if w and not names_speaker(states)]:
            words[""].update(words.pop(word))
        words.setdefault("", Counter())
    logs = {}
    for name, values in seen.items():
        counts = np.array([[values[v][k] for k in range(len(STATES))] for v in values]) + SMOOTHING
        total = counts.sum(axis=0) + SMOOTHING
        logs[name] = dict(zip(values, np.log(counts / total))) | {None: np.log(SMOOTHING / total)}
    if logs:
        logs["marker"][None] = logs["marker"][""]
    return {"moves": np.log(moves / moves.sum(axis=1, keepdims=True)), "features": logs}


def viterbi(model: dict, lines: list) -> list[str]:
    """The likeliest states of a transcript's lines."""
    moves, score, back = model["moves"], None, []
    for line in lines:
        fit = sum((logs.get(value, logs[None]) for name, value in line if (logs := model["features"].get(name))), np.zeros(len(STATES)))
        if score is None:
            score = moves[-1] + fit
        else:
            paths = score[:, None] + moves[:-1]
            back.append(paths.argmax(axis=0))
            score = paths.max(axis=0) + fit
    state = int(score.argmax())
    found = [state]
    for step in reversed(back):
        found.append(state := int(step[state]))
    return [STATES[k] for k in reversed(found)]


def turns(text: str, model: dict) -> list[dict[str, str]]:
    """Role and text of each turn, without markers and outer white space. Turns that are
    empty then are left out."""
    if not text.strip():
        return []
    lines, seen = lines_with_features(text)
    speakers = model["features"].get("marker", {})
    found: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, viterbi(model, seen)):
        role = state.lstrip("+")
        if state[0] == "+" or not found or found[-1][0] != role:
            word, rest = split_marker(line)
            found.append((role, [rest if word and word in speakers else line]))
        else:
            found[-1][1].append(line)
    return [{"role": role, "text": said} for role, part in found if (said := "\n".join(part).strip())]


def render(found: list[dict[str, str]]) -> str:
    """One block for each turn: its role, its text, and signs around them."""
    return "".join(f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n" for turn in found)


def format_chats(transcripts: DataFrame, model: dict) -> DataFrame:
    """Add ``turns`` and ``chat``, the rendered turns, to rows with a ``transcript``.
    Columns of these names are replaced. A null or blank transcript has no turns."""
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def batch(texts: pd.Series) -> pd.DataFrame:
        found = [turns(text or "", shared.value) for text in texts]
        return pd.DataFrame({"turns": found, "chat": [render(x) for x in found]})

    batch.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    parsed = F.pandas_udf(batch, "turns array<struct<role: string, text: string>>, chat string").asNondeterministic()
    others = [c for c in transcripts.columns if c not in ("turns", "chat")]
    return (transcripts.select(F.struct(*others).alias("row"), parsed("transcript").alias("new"))
            .select("row.*", "new.turns", "new.chat"))
