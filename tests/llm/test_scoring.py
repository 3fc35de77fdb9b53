import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from periodlake.llm import scoring
from tests.conftest import data_dir


def tokens_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def test_scores_equal_a_model_of_plain_counters(spark, monkeypatch):
    monkeypatch.setattr(scoring, "SHARD_TOKENS", 20_000)
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text", "source")
    odd = [(-1, None, "x"), (-2, "", "x"), (-3, " \t", None), (-4, "ÄB äb AB ab", "x"), (-4, "ÄB äb AB ab", "x"), (None, "no id", "x")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    got = scoring.score_texts(docs, F.col("doc_id") % 7 != 2).collect()
    rows = [(r["doc_id"], tokens_of(r["text"])) for r in docs.collect()]
    words, pairs = Counter(), Counter()
    for i, own in rows:
        if i is not None and math.fmod(i, 7) != 2:
            words.update(own)
            pairs.update(zip([None, *own], own, strict=False))
    n, v = words.total(), len(words)

    def score(own, prior):
        return sum(math.log10((pairs[a, b] + prior * (words[b] + 1) / (n + v + 1)) / (words[a] + prior))
                   for a, b in zip([None, *own], own, strict=False))

    assert len(got) == len(rows)
    expected = dict(rows)
    prior = min(scoring.PRIORS, key=lambda p: abs(score(expected[0], p) - next(r["score"] for r in got if r["doc_id"] == 0)))
    for r in got:
        own = expected[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(words[t] > 0 for t in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((words[t] + 1) / (n + v + 1)) for t in own))
        assert r["score"] == pytest.approx(score(own, prior))


def test_model_beats_single_words_on_held_out_texts(spark):
    rows = [r for r in scoring.document_scores(spark, data_dir("sf0.01")).collect() if r["held_out"]]
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert scoring.score_texts(empty, F.lit(True)).count() == 0
