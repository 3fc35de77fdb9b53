import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from periodlake.llm import neighbours
from tests.conftest import data_dir


def plain(rows, asks, count):
    """All pairs: for each query id its nearest ids, best first."""
    rows = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, v in rows:
        if asks(i):
            best = {}
            for j, w in rows:
                if j != i:
                    score = (v / np.linalg.norm(v) * (w / np.linalg.norm(w))).sum()
                    best[j] = max(score, best.get(j, -2))
            out[i] = sorted(best.items(), key=lambda x: (-round(x[1], 12), x[0]))[:count]
    return out


def answers(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall_against_all_pairs(spark):
    table = spark.read.parquet(data_dir("sf0.1") + "/embeddings.parquet")
    got = answers(neighbours.nearest(table, F.col("vec_id") % 50 == 0))
    true = plain([tuple(r) for r in table.select("vec_id", "embedding").collect()], lambda i: i % 50 == 0, 5)
    assert got.keys() == true.keys() and all(len(got[i]) == 5 for i in got)
    assert np.mean([len({v for v, _ in got[i]} & {v for v, _ in true[i]}) / 5 for i in true]) >= 0.9


def test_small_blocks_ties_and_copies(spark, monkeypatch):
    """Clusters with many equal vectors, spread over blocks: found in order, ties by id."""
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 8 * 6 * 40)
    monkeypatch.setattr(neighbours, "TARGET_RECALL", 1.0)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6))
    rows = [(i, [float(x) for x in (centres[i % 5] if i % 3 else centres[i % 5] + rng.normal(size=6) / 50)]) for i in range(600)]
    got = answers(neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0))
    true = plain(rows, lambda i: i % 20 == 0, 5)
    assert {i: [v for v, _ in x] for i, x in got.items()} == {i: [v for v, _ in x] for i, x in true.items()}
    assert all(abs(a[1] - b[1]) < 1e-12 for i in got for a, b in zip(got[i], true[i], strict=True))


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0, 0.0]), (1, [2.0, 0.0, 0.0]), (1, [1.0, 1.0, 0.0]), (2, None), (3, [0.0, 0.0, 0.0]), (4, [None, 1.0, 0.0]),
            (5, [float("nan"), 1.0, 0.0]), (6, [1.0]), (None, [1.0, 0.0, 0.0]), (7, [1e300, 1e300, 0.0]), (0, [1.0, 0.0, 0.0]), (8, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cell", F.lit("x")).withColumn("rank", F.lit(1))
    got = answers(neighbours.nearest(table, F.col("vec_id") == 0))
    assert [v for v, _ in got[0]] == [1, 7] and got[0][0][1] == pytest.approx(1) and got[0][1][1] == pytest.approx(0.5**0.5)
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(table.where("vec_id in (2, 3)"), F.lit(True)).count() == 0


def test_cells_are_passed_in_order_of_distance():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b, counts = rng.random(7), rng.random(5), rng.integers(0, 9, 35)
        wanted = rng.integers(1, counts.sum())
        summed = (a[:, None] + b).ravel()
        order = np.argsort(summed)
        assert neighbours.reach(a, b, counts, wanted) == summed[order][np.searchsorted(np.cumsum(counts[order]), wanted)]


def test_vectors_keep_their_direction():
    rows, unit = neighbours.unit_vectors(pa.array([[3.0, 4.0], None, [0.0, 0.0], [1e-310, 0.0]]))
    assert rows.tolist() == [0, 3] and np.allclose(unit, [[0.6, 0.8], [1, 0]])
