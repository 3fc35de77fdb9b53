import re

import numpy as np

from periodlake.llm import quality
from tests.conftest import data_dir


def plain_counts(text):
    """The counts of one text, by loops over its words and lines."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_counts_equal_plain_loops(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text", "lang")
    # Made-up odd texts: only spaces, unusual spaces, overlapping repeats, symbols, astral characters.
    odd = [None, "", " \t\n", "\x0b a b \x0c", "a " * 30, "x y z " * 9 + "end", "\n\na\na\n \n \n", "🙂 <|#|> $%&* é", "one"]
    docs = docs.union(spark.createDataFrame([(-i, t, None) for i, t in enumerate(odd, 1)], docs.schema))
    got = {r["doc_id"]: r for r in quality.judge_quality(docs, np.zeros(quality.BUCKETS)).collect()}
    for row in docs.collect():
        r = got[row["doc_id"]]
        own = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
        assert own == plain_counts(row["text"]), (row["doc_id"], row["text"])
        assert r["kept"] == (not r["base_failed"])


def test_good_documents_stay_and_junk_goes(spark):
    folder = data_dir("sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(folder + "/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, folder).collect() if not r["base_failed"] and r["doc_id"] in labels]
    good = [r["kept"] for r in rows if labels[r["doc_id"]] == 1]
    bad = [r["kept"] for r in rows if labels[r["doc_id"]] == 0]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.25


def test_rows_keep_their_columns(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, 5, "a"), (1, text, 6, "b"), (2, "short", 7, "c"), (None, None, None, None)],
                                 "doc_id long, text string, n_words int, row string")
    none = docs.select("doc_id").limit(0)
    kept = quality.keep_good(docs, quality.fit_ratio(docs, none))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, text, 5, "a"), (1, text, 6, "b")]
    assert quality.keep_good(docs.limit(0), np.zeros(quality.BUCKETS)).count() == 0


def test_toxic_documents_go(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(folder + "/documents.parquet")
    labels = spark.read.parquet(folder + "/labels.parquet")
    words = quality.fit_toxic_words(docs, labels.where("doc_id % 2 = 0"))
    other = labels.where("doc_id % 2 = 1 and quality = 1")
    kept = quality.keep_good(docs.join(other, "doc_id"), np.zeros(quality.BUCKETS), toxic_words=words).groupBy("toxic").count()
    fine = quality.keep_good(docs.join(other, "doc_id"), np.zeros(quality.BUCKETS)).groupBy("toxic").count()
    kept, fine = ({r["toxic"]: r["count"] for r in x.collect()} for x in (kept, fine))
    assert kept.get(1, 0) < 0.15 * fine[1] and kept[0] > 0.97 * fine[0]
    assert quality.fit_toxic_words(docs, labels.limit(0)) == []
