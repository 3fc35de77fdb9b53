"""Nearest neighbours of vectors by cosine, through an inverted multi-index.

The two halves of a vector are quantised separately, each with its own small
codebook, so that a pair of centroids names a cell.  A query visits the cells
in order of the summed distances of its halves from their centroids, taking
the next pair from a heap, until it has passed the share of all entries that
the sample says is needed.  What it finds there is ranked by exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodlake.llm.common import python_ready, read_table, stage

SAMPLE_ROWS = 20_000  # vectors that the codebooks are fitted on, at most
SAMPLE_BYTES = 64 << 20
CELL_ENTRIES = 64  # entries that a cell should have on average
MAX_CENTROIDS = 256
TARGET_RECALL = 0.97  # share of the sample's true neighbours that must lie in visited cells
BLOCK_BYTES = 2 << 20  # vectors that are compared with queries at once
CHUNK = 256  # queries that travel together


def unit_vectors(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows that can be compared, and their vectors in double precision, scaled to length 1.

    Left out are vectors that are null or zero, that hold a null or something
    that isn't finite, and those of another length than ``size``.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.asarray(column.value_lengths().fill_null(-1))
    size = size or int(np.bincount(lengths[lengths > 0]).argmax()) if (lengths > 0).any() else size or 0
    rows = np.flatnonzero(lengths == size) if size else np.zeros(0, np.int64)
    flat = column.take(pa.array(rows)).flatten()
    vectors = np.asarray(flat.cast(pa.float64()).fill_null(np.nan), np.float64).reshape(len(rows), size)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        largest = np.abs(vectors).max(1, initial=0)
        scaled = vectors / largest[:, None]
        unit = scaled / np.sqrt((scaled * scaled).sum(1))[:, None]
    good = np.isfinite(unit).all(1) & (largest > 0)
    return rows[good], unit[good]


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and the share of entries that a query has to pass."""

    size: int
    first: np.ndarray
    second: np.ndarray
    share: float

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the halves of each vector from their centroids."""
        half = self.size // 2
        return tuple(((part * part).sum(1)[:, None] - 2 * part @ book.T + (book * book).sum(1)).clip(0)
                     for part, book in ((unit[:, :half], self.first), (unit[:, half:], self.second)))

    def cells(self, unit: np.ndarray) -> np.ndarray:
        a, b = self.distances(unit)
        return a.argmin(1) * len(self.second) + b.argmin(1)


def reach(a: np.ndarray, b: np.ndarray, counts: np.ndarray, wanted: float) -> float:
    """Summed distance at which a query has passed ``wanted`` entries.

    Pairs of centroids come in order of a[i] + b[j]: both lists are sorted, and
    the heap holds the next pair of each row that has been entered.
    """
    by_a, by_b = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
    a, b = a[by_a].tolist(), b[by_b].tolist()
    held = counts.reshape(len(a), len(b))[np.ix_(by_a, by_b)].tolist()
    heap, passed, at = [(a[0] + b[0], 0, 0)], 0, 0.0
    while heap and passed < wanted:
        at, i, j = heapq.heappop(heap)
        passed += held[i][j]
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
    return at


def _centroids(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Codebook of one half by k-means, from a fixed random start."""
    book = points[np.random.default_rng(7).choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = ((book * book).sum(1) - 2 * points @ book.T).argmin(1)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, points)
        held = np.bincount(nearest, minlength=len(book))[:, None]
        book = np.where(held > 0, sums / np.maximum(held, 1), book)
    return book


def fit_index(sample: pa.Array, rows: int, neighbours: int) -> MultiIndex:
    """Codebooks for ``rows`` vectors from a sample, with the share that its own nearest neighbours call for."""
    _, unit = unit_vectors(sample)
    size = unit.shape[1]
    if not len(unit):
        return MultiIndex(size, np.zeros((1, size // 2)), np.zeros((1, size - size // 2)), 1.0)
    count = int(np.clip((rows / CELL_ENTRIES) ** 0.5, 1, MAX_CENTROIDS))
    index = MultiIndex(size, _centroids(unit[:, : size // 2], count), _centroids(unit[:, size // 2 :], count), 1.0)
    cells = index.cells(unit)
    asked = np.linspace(0, len(unit) - 1, min(len(unit), 500)).astype(int)
    near = unit[asked] @ unit.T
    near[np.arange(len(asked)), asked] = -np.inf
    found = np.argsort(-near, axis=1)[:, : min(neighbours, len(unit) - 1)]
    a, b = index.distances(unit[asked])
    summed = (a[:, :, None] + b[:, None, :]).reshape(len(asked), -1)
    passed = np.take_along_axis(summed, cells[found], 1)
    counts = np.bincount(cells, minlength=summed.shape[1])
    order = np.argsort(summed, axis=1)
    before = np.cumsum(counts[order], axis=1)
    place = [np.searchsorted(row[o], p, "right") - 1 for row, o, p in zip(summed, order, passed, strict=True)]
    needed = np.take_along_axis(before, np.array(place).reshape(len(asked), -1), 1) / len(unit)
    share = float(np.quantile(needed, TARGET_RECALL)) if needed.size else 1.0
    return MultiIndex(size, index.first, index.second, share)


def _top(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the best ``count`` different ids: highest score first, ties to the smaller id."""
    order = np.lexsort([ids, -scores])
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:count]]


def nearest(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The ``count`` nearest of all other vectors for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the rows that ask.
    The order is by cosine, ties go to the smaller vec_id.  Rows without an id
    and vectors that :func:`unit_vectors` leaves out take no part.  A query
    doesn't find its own id; an id that occurs several times is found once, with
    its best score.  Other columns are ignored, and an empty table has no rows.

    Entries are compared block by block.  A cell of any size is spread over
    blocks of bounded size, and queries stream past a block in chunks.
    """
    spark = vectors.sparkSession
    python_ready(spark)
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                                                      F.coalesce(is_query, F.lit(False)).alias("asks"))
    total = rows.count()
    width = (rows.select(F.max(F.size("embedding"))).first()[0] or 1) * 8
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(max(1, min(SAMPLE_ROWS, SAMPLE_BYTES // width)))
    index = fit_index(sample.select("embedding").toArrow().column("embedding"), total, count)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, unit = unit_vectors(batch.column("embedding"), index.size)
            ids, asks = (batch.column(c).take(pa.array(at)) for c in ("vec_id", "asks"))
            binary = pa.array([v.tobytes() for v in unit], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, asks, pa.array(index.cells(unit)), binary], ["vec_id", "asks", "cell", "unit"])

    entries = stage(rows.mapInArrow(assign, "vec_id long, asks boolean, cell long, unit binary"), "vectors")
    # At most MAX_CENTROIDS squared cells.
    counts = np.zeros(len(index.first) * len(index.second), np.int64)
    for r in entries.groupBy("cell").count().collect():
        counts[r["cell"]] = r["count"]
    # Neighbouring cells share a block; a large cell has several.
    held = max(1, BLOCK_BYTES // (8 * max(index.size, 1)))
    ends = np.cumsum(counts)
    first_block, last_block = (ends - counts) // held, np.maximum(ends - 1, ends - counts) // held
    blocks = int(last_block.max(initial=0)) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries with their block, and queries, in chunks, with each block that they visit."""
        for batch in batches:
            ids, cells = (np.asarray(batch.column(c)) for c in ("vec_id", "cell"))
            asks = np.asarray(batch.column("asks").cast(pa.int8())) == 1
            unit = np.frombuffer(b"".join(batch.column("unit").to_pylist())).reshape(len(ids), index.size)
            spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            block = first_block[cells] + spread % (last_block - first_block + 1)[cells]
            order = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1))
            out = [(int(block[order[s]]), 0, ids[p].tobytes(), cells[p].tobytes(), unit[p].tobytes())
                   for s, e in zip(cuts[:-1], cuts[1:], strict=True) for p in [order[s:e]]]
            for at in range(0, int(asks.sum()), CHUNK):
                own = np.flatnonzero(asks)[at : at + CHUNK]
                a, b = index.distances(unit[own])
                reached = np.array([reach(x, y, counts, index.share * ends[-1]) for x, y in zip(a, b, strict=True)])
                seen = ((a[:, :, None] + b[:, None, :]).reshape(len(own), -1) <= reached[:, None]) & (counts > 0)
                visited = np.zeros((len(own), blocks + 1), np.int32)
                who, cell = np.nonzero(seen)
                np.add.at(visited, (who, first_block[cell]), 1)
                np.add.at(visited, (who, last_block[cell] + 1), -1)
                visited = np.cumsum(visited, axis=1) > 0
                for to in np.flatnonzero(visited.any(0)):
                    p = visited[:, to]
                    out.append((int(to), 1, ids[own[p]].tobytes(), reached[p].tobytes(), unit[own[p]].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 5, _DEALT.types, strict=True)], schema=_DEALT)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Best entries of each block for each query; a block's entries come before its queries."""
        block, parts, entries = None, [], None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["block"] != block:
                    block, parts, entries = row["block"], [], None
                ids, unit = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["unit"]).reshape(-1, index.size)
                if not row["queries"]:
                    parts.append((ids, np.frombuffer(row["place"], np.int64), unit))
                    continue
                if entries is None:
                    entries = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else None
                if entries is None:
                    continue
                own, cells, held_units = entries
                a, b = index.distances(unit)
                near = (a[:, cells // len(index.second)] + b[:, cells % len(index.second)]
                        <= np.frombuffer(row["place"])[:, None] + 1e-12) & (ids[:, None] != own)
                rough = np.where(near, unit @ held_units.T, -np.inf)
                for q in range(len(ids)):
                    best = _top(rough[q], own, count)
                    least = rough[q][best[-1]]
                    # Products of matrices round differently from place to place, so what comes close is measured alike.
                    p = np.flatnonzero(near[q] & (rough[q] >= least - 1e-9))
                    exact = (held_units[p] * unit[q]).sum(1)
                    top = _top(exact, own[p], count)
                    found.append((np.full(len(top), ids[q]), own[p][top], exact[top]))
            if found:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    dealt = entries.mapInArrow(deal, "block long, queries long, ids binary, place binary, unit binary")
    met = dealt.repartition("block").sortWithinPartitions("block", "queries")
    found = met.mapInArrow(compare, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("score"))


_DEALT = pa.schema([("block", pa.int64()), ("queries", pa.int64()), ("ids", pa.binary()), ("place", pa.binary()), ("unit", pa.binary())])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)
