import itertools

import numpy as np
import pytest

from periodlake.llm import language
from tests.conftest import data_dir


@pytest.mark.parametrize("seed", range(20))
def test_labels_equal_the_best_of_all_paths(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(0, 7, 6)
    first = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.normal(0, 2, (first[-1], 3)).astype(np.float32)

    def value(labels, own):
        return own[np.arange(len(own)), labels].sum() - 1.5 * np.count_nonzero(np.diff(labels))

    for labels in (language.viterbi(scores, first, 1.5), language.label_words(scores, first, 1.5)):
        for a, b in itertools.pairwise(first):
            if b > a:
                paths = [np.array(p) for p in itertools.product(range(3), repeat=int(b - a))]
                best = max(value(p, scores[a:b]) for p in paths)
                assert value(labels[a:b], scores[a:b]) == pytest.approx(best, abs=1e-4)


def test_held_out_accuracy(spark):
    rows = language.document_languages(spark, data_dir("sf0.01")).collect()
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()}
    held = [r for r in rows if r["held_out"]]
    assert len(rows) == len(truth) and 100 < len(held) < 300
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_mixed_scripts_and_odd_rows(spark):
    # Made-up labelled texts: two languages in one script and one in another.
    known = [("the thing with the other thing that they think", "en"), ("der schöne und nicht schlechte schrank", "de"),
             ("привет как дела сегодня хорошо", "ru")] * 5
    model = language.fit(spark.createDataFrame(known, "text string, lang string"))
    mixed = "the thing with that other thing they think. " * 3 + "привет как дела " * 3 + "der schrank und nicht der schöne " * 4
    docs = spark.createDataFrame(
        [(1, mixed, "x"), (2, None, None), (3, "", "x"), (4, "12 34 !?", "x"), (5, "привет", "en"), (None, "the thing", None),
         (5, "привет", "en")], "doc_id int, text string, lang_pred string")
    got = language.identify(docs, model).collect()
    by = {r["doc_id"]: r for r in got}
    assert len(got) == 7
    assert [s["lang"] for s in by[1]["spans"]] == ["en", "ru", "de"]
    assert all(mixed[s["start"]:s["end"]].strip() for s in by[1]["spans"])
    assert [by[i]["lang_pred"] for i in (2, 3, 4, 5, None)] == ["und", "und", "und", "ru", "en"]
    assert language.identify(docs.limit(0), model).count() == 0


def test_no_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.fit(empty)
    docs = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert language.identify(docs, model).first()["lang_pred"] == "und"


def test_marks_without_a_letter_are_no_words():
    """A heart with a variation selector and digits hold no letter; an accent on a letter stays in its word."""
    letters = language.Letters(["❤️ 12", "́", "été", "1️⃣"])
    assert np.diff(letters.first).tolist() == [0, 0, 1, 0]


def test_many_languages_keep_their_numbers():
    scores = np.zeros((6, 200), np.float32)
    scores[:3, 150], scores[3:, 199] = 9, 9
    assert language.label_words(scores, np.array([0, 6]), 2.0).tolist() == [150] * 3 + [199] * 3
