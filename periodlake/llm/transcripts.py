"""Recover who speaks in chat transcripts, and render them as canonical turns.

Each line shows a speaker marker or none, and features such as a question
mark.  A hidden Markov model over the roles, in which turns tend to alternate,
gives the most likely roles by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlake.llm.common import python_ready, read_table

ROLES = ["system", "user", "assistant"]
RUN_TURNS = 1000  # turns of a conversation that are decoded together

# Names that transcripts use for each role.
MARKERS = {
    "system": ["system", "instructions", "context"],
    "user": ["user", "human", "customer", "question", "q", "me", "client"],
    "assistant": ["assistant", "ai", "bot", "agent", "answer", "a", "model", "support"],
}
_ROLE_OF = {name: i for i, role in enumerate(ROLES) for name in MARKERS[role]}
_MARKER = re.compile(r"^[\s#>*\[<|-]{0,8}(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True)) + r")[\]>|*]{0,4}\s*:[ \t*]*", re.I)

# Log-probabilities: first role; next role at a new turn; next role on a line without a turn's start.
FIRST = [log(0.2), log(0.7), log(0.1)]
TURN = [[log(0.05), log(0.85), log(0.1)], [log(0.02), log(0.08), log(0.9)], [log(0.02), log(0.9), log(0.08)]]
LINE = [[log(0.98) if a == b else log(0.01) for b in range(3)] for a in range(3)]
RIGHT_MARKER, WRONG_MARKER = log(0.97), log(0.015)
QUESTION = [log(0.05), log(0.5), log(0.15)]
NO_QUESTION = [log(0.95), log(0.5), log(0.85)]


def best_roles(lines: list[tuple[bool, int | None, bool]]) -> list[int]:
    """Most likely role of each line, given (starts a turn, role of its marker, ends in a question mark)."""
    score, came = list(FIRST), []
    for i, (starts, marker, question) in enumerate(lines):
        if i:
            step = TURN if starts else LINE
            back = [max(range(3), key=lambda a, b=b: score[a] + step[a][b]) for b in range(3)]
            score = [score[a] + step[a][b] for b, a in enumerate(back)]
            came.append(back)
        seen = QUESTION if question else NO_QUESTION
        score = [s + seen[r] + (0 if marker is None else RIGHT_MARKER if marker == r else WRONG_MARKER)
                 for r, s in enumerate(score)]
    if not lines:
        return []
    path = [max(range(3), key=score.__getitem__)]
    for back in reversed(came):
        path.append(back[path[-1]])
    return path[::-1]


def parse_turns(rows: list[tuple[str | None, str | None]]) -> list[tuple[int, str, str]]:
    """Turns (number of their first row, role, text) of a transcript's rows (speaker, text)."""
    lines, texts = [], []
    for n, (speaker, text) in enumerate(rows):
        for k, line in enumerate((text or "").split("\n")):
            match = _MARKER.match(line)
            own = match[1] if match else speaker if k == 0 else None
            marker = _ROLE_OF.get((own or "").strip().strip(":").lower())
            lines.append((k == 0 or match is not None, marker, line.rstrip().endswith("?")))
            texts.append((n, line[match.end() :] if match else line))
    turns: list[tuple[int, str, str]] = []
    last = None
    for (n, line), role, (starts, _, _) in zip(texts, best_roles(lines), lines, strict=True):
        if starts or role != last:
            turns.append((n, ROLES[role], line))
        else:
            turns[-1] = (*turns[-1][:2], f"{turns[-1][2]}\n{line}")
        last = role
    return turns


def format_transcripts(lines: DataFrame) -> DataFrame:
    """Turns of the transcripts in ``lines`` (conv_id, turn, role, text), where ``role`` is any speaker marker or null.

    Returns conv_id, turn (of the row where it begins), part (its number among
    the turns of that row), role and rendered: ``<|role|>`` and the text, which
    concatenate to the conversation in the order of turn and part.  Runs of
    ``RUN_TURNS`` turn numbers are decoded apart, so that no task holds a
    conversation of any length.  Null texts are empty turns; exact repeats of a
    row count once; rows without a number come as a run of their own.
    """
    python_ready(lines.sparkSession)

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["conv_id", "turn", "role", "text"]).to_pylist(),
                      key=lambda r: (r["turn"] or 0, r["text"] or "", r["role"] or ""))
        turns = parse_turns([(r["role"], r["text"]) for r in rows])
        part = [k for _, own in groupby(turns, lambda turn: turn[0]) for k, _ in enumerate(own)]
        return pa.table({
            "conv_id": pa.array([rows[n]["conv_id"] for n, _, _ in turns], table.schema.field("conv_id").type),
            "turn": pa.array([rows[n]["turn"] for n, _, _ in turns], table.schema.field("turn").type),
            "part": pa.array(part, pa.int64()), "role": pa.array([r for _, r, _ in turns], pa.string()),
            "rendered": pa.array([f"<|{r}|>\n{t.strip()}\n" for _, r, t in turns], pa.string())})

    kinds = {c: lines.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    return lines.select("conv_id", "turn", "role", "text").distinct().groupBy(
        "conv_id", F.floor(F.col("turn") / RUN_TURNS).alias("run")).applyInArrow(
        run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, part long, role string, rendered string")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as canonical turns."""
    return format_transcripts(read_table(spark, folder, "conversations"))
