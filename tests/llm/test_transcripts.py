import itertools

import numpy as np
import pytest

from periodlake.llm import transcripts as t
from tests.conftest import data_dir


@pytest.mark.parametrize("seed", range(10))
def test_roles_are_the_best_of_all_paths(seed):
    rng = np.random.default_rng(seed)
    lines = [(bool(rng.integers(2)), [None, 0, 1, 2][rng.integers(4)], bool(rng.integers(2))) for _ in range(6)]

    def value(path):
        total = t.FIRST[path[0]]
        for i, (starts, marker, question) in enumerate(lines):
            if i:
                total += (t.TURN if starts else t.LINE)[path[i - 1]][path[i]]
            total += (t.QUESTION if question else t.NO_QUESTION)[path[i]]
            total += 0 if marker is None else t.RIGHT_MARKER if marker == path[i] else t.WRONG_MARKER
        return total

    assert value(t.best_roles(lines)) == pytest.approx(max(map(value, itertools.product(range(3), repeat=6))))


def test_markers_within_a_text():
    # A made-up transcript; the second answer has no marker.
    text = "Human: How are you?\nBot: Fine.\nAnd well.\nHuman: What is new?"
    turns = t.parse_turns([(None, text), (None, "Nothing much.")])
    assert [(r, x) for _, r, x in turns] == [
        ("user", "How are you?"), ("assistant", "Fine.\nAnd well."), ("user", "What is new?"), ("assistant", "Nothing much.")]


def test_conversations_keep_their_roles(spark):
    rows = spark.read.parquet(data_dir("sf0.01") + "/conversations.parquet")
    truth = {(r["conv_id"], r["turn"]): r["role"] for r in rows.collect()}
    hidden = rows.selectExpr("conv_id", "turn", "case when turn % 3 <> 2 then role end as role", "text")
    for table, least in ((rows, 0.99), (hidden, 0.9)):
        got = [r for r in t.format_transcripts(table).collect() if r["part"] == 0]
        assert len(got) == len(truth)
        assert np.mean([truth[r["conv_id"], r["turn"]] == r["role"] for r in got]) >= least


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, None, None, None, 1), (1, 0, "user", None, 2), (1, 0, "user", None, 3), (1, 5000, "x", "", 4)],
                                 "conv_id long, turn long, role string, text string, part int")
    assert t.format_transcripts(rows).count() == 3
    assert t.format_transcripts(rows.limit(0)).count() == 0


def test_turns_of_a_long_row_keep_their_order(spark):
    # A made-up transcript in one row, and a short one after it.
    text = "\n".join(f"{'Human' if i % 2 == 0 else 'Bot'}: line {i}" for i in range(2500))
    rows = spark.createDataFrame([(1, 0, None, text), (1, 1, "user", "end")], "conv_id long, turn long, role string, text string")
    got = sorted((r["turn"], r["part"], r["rendered"].split("\n")[1]) for r in t.format_transcripts(rows).collect())
    assert got == [(0, i, f"line {i}") for i in range(2500)] + [(1, 0, "end")]
