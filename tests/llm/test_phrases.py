import re
from collections import Counter

import pytest

from periodlake.llm import phrases
from tests.conftest import data_dir


def plain(rows, top=2000, least=10):
    """Collocations by counting every phrase of every piece."""
    counts, words = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            own.update(tuple(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {p for q, b in candidates.items() if len(q) == 3 for p in (q[:2], q[1:]) if 100 * b >= 50 * f[p]}
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                s, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("wide", [1 << 14, 3])
def test_phrases_equal_plain_counts(spark, monkeypatch, wide):
    monkeypatch.setattr(phrases, "WIDE_STRIPE", wide)
    monkeypatch.setattr(phrases, "BATCH_BYTES", 300_000)
    monkeypatch.setattr(phrases, "SHARD_WORDS", 50_000)
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == plain(rows)


def test_odd_rows_and_ties(spark):
    """Made-up texts with ties at the last place, empty and missing ones, and pieces that phrases mustn't cross."""
    rows = [("New  york city.New york\tcity", None)] * 6 + [(None, "en"), ("", "en"), (" . ", None)] + [("é ß, x y; b c! d e", "en")] * 11
    rows += [("w " * 200_000, "fr")]
    frame = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as a", "'x' as phrase")
    for top in (1, 2, 2000):
        assert sorted(map(tuple, phrases.collocations(frame, top).collect())) == plain(rows, top)
    assert phrases.collocations(frame.limit(0)).count() == 0
