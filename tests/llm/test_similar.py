import re

import numpy as np
import pyarrow as pa
import pytest

from periodlake.llm import similar
from tests.conftest import data_dir


def plain_groups(rows, words, percent):
    """Number of shingles and smallest linked id of each document, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    p, q = sorted([find(a), find(b)])
                    root[q] = p
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, monkeypatch, words, percent):
    monkeypatch.setattr(similar, "CELL_ROWS", 7)
    monkeypatch.setattr(similar, "CELL_SHINGLES", 3000)
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text").where("length(text) < 8000")
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in range(120)]
    # Made-up near copies around the threshold, odd and short texts.
    odd = [(-i, " ".join(np.where(rng.random(120) < 0.03, f"x{i}", base))) for i in range(1, 60)]
    odd += [(-100, None), (-101, ""), (-102, "a b"), (-103, "A  B"), (-104, "a b c"), (-105, "a b c d e f g h i j"),
            (-106, "a b c d e f g h i j k"), (-107, " ")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_documents(docs, words, percent).collect()}
    assert got == plain_groups([tuple(r) for r in docs.collect()], words, percent)


@pytest.mark.parametrize("task_links", [0, 1 << 20])
def test_components_are_those_of_a_plain_search(spark, monkeypatch, task_links):
    monkeypatch.setattr(similar, "TASK_LINKS", task_links)
    links = [(int(a), int(b)) for a, b in np.random.default_rng(5).integers(-60, 60, (55, 2))] + [(k, k + 1) for k in range(100, 130)]
    least = {x: x for link in links for x in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    table = spark.createDataFrame(links, "a long, b long")
    got = {r["node"]: r["root"] for r in similar.components(table).collect()}
    assert got == {x: low for x, low in least.items() if x != low}
    assert similar.components(table.limit(0)).count() == 0


@pytest.mark.parametrize(("percent", "pieces"), [(80, 3), (85, 3), (80, 4), (85, 4)])
def test_similar_sets_share_a_signature(percent, pieces):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 300, 1000]:
        a = rng.integers(1, 2**63, size, dtype=np.uint64)
        for kept in range(int(size * percent / 100), size + 1):
            b = np.concatenate([a[:kept], rng.integers(1, 2**63, rng.integers(0, size - kept + 1), dtype=np.uint64)])
            both = len(np.intersect1d(a, b))
            if both < size and 100 * both >= percent * (len(a) + len(b) - both):
                found, owner = similar.signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), percent, pieces)
                assert np.intersect1d(found[owner == 0], found[owner == 1]).size, (size, kept)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", 1), (5, "a b c d e f", 2), (5, "a b c d e f", 3), (7, "A b c d e f", 4), (8, None, 5)],
                                 "doc_id long, text string, key int")
    got = similar.similar_documents(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got) == [(0, 5), (5, 5), (5, 5), (7, 5), (8, 8)]
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["key"] for r in kept.collect()) in ([2, 5], [3, 5])
    assert similar.similar_documents(docs.limit(0)).count() == 0


def test_rows_without_an_id_pass_on_links(spark):
    # Made-up texts: the one without an id is near to both others, which are not near to each other.
    words = [f"w{i}" for i in range(200)]
    texts = [(1, ["x", *words[1:]]), (None, words), (2, [*words[:-16], "y"]), (None, ["z"] * 9), (None, ["z"] * 9)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    docs = docs.union(docs)
    got = {(r["doc_id"], r["component_id"]) for r in similar.similar_documents(docs, 5, 91).collect()}
    assert got == {(1, 1), (2, 1), (None, 1), (None, None)}
    assert sorted(r["doc_id"] or 0 for r in similar.keep_one_of_each(docs, 5, 91).collect()) == [0, 1]


def test_long_words_and_rows_hash_alike():
    texts = ["x" * 3_000_000 + " b c d e", "b c d e " + "x" * 3_000_000]
    values, first = similar.shingle_sets(pa.array(texts), 4)
    assert np.intersect1d(values[: first[1]], values[first[1] :]).size == 1


def test_packed_signatures_stay_apart():
    found = np.sort(np.random.default_rng(3).integers(0, 2**64, 30_000, dtype=np.uint64))
    width = 2**64 // 3
    for shard in range(3):
        own = found[(found >= shard * width) & (found < (shard + 1) * width)]
        back = similar._unpack([similar._pack(own[:100], shard, 3), similar._pack(own[100:], shard, 3), b""])
        assert len(np.unique(back)) == len(own) and (np.diff(back.astype(float)) > 0).all()


def test_texts_are_not_dealt_out_to_find_their_group(spark):
    """The small table of groups travels to the texts, also where Spark would not choose so itself."""
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(i % 2, 40))) for i in range(6)], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = similar.keep_one_of_each(docs)
        assert [r.doc_id for r in kept.collect()] == [0]
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
