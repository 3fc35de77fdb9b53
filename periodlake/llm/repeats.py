"""Remove passages that the corpus already holds, byte by byte.

A passage repeats if a string of ``LENGTH`` bytes stands earlier in the corpus.
Equal strings hold the same anchor, the string of ``ANCHOR`` bytes with the
smallest hash in them, so neighbouring strings with one anchor form a stretch,
and equal strings meet where stretches are grouped by anchor.  Equal stretches
are settled by their hashes.  Where stretches with one anchor differ, a
Burrows-Wheeler transform of their text tells which strings they share: the
intervals of all strings of one length are extended backward to those of the
next, up to ``LENGTH``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlake.llm.common import python_ready, read_table, span_hashes, stage

LENGTH = 100
ANCHOR = 32
CHUNK_BYTES = 1 << 20  # text hashed at a time
BATCH_BYTES = 16 << 20  # text whose stretches are compared before they travel
SHARD_BYTES = 1 << 20  # text whose anchors one group holds
UNIT_BYTES = 1 << 17  # text of one transform; an anchor with up to 32 times as much has its own
NO_ID = -(2**63)
SEPARATOR = 0xFF  # no byte of UTF-8


def stretches(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of a text: first string, number of strings, hash of the anchor, hash of the whole stretch."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for at in range(0, len(raw) - LENGTH + 1, CHUNK_BYTES):
        chunk = raw[at : at + CHUNK_BYTES + LENGTH - 1]
        places = np.arange(len(chunk) - ANCHOR + 1)
        hashes = span_hashes(chunk, places, places + ANCHOR)
        # The upper half of the hash decides, then the leftmost place.
        least = hashes >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
        width, wanted = 1, LENGTH - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & np.uint64(2**32 - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchor, prepend=-1))
        counts = np.diff(starts, append=len(anchor))
        found.append((starts + at, counts, hashes[anchor[starts]], span_hashes(chunk, starts, starts + counts + LENGTH - 1)))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def repeated_strings(texts: list[bytes]) -> np.ndarray:
    """Starts, in the texts joined by one separator, of the ``LENGTH``-byte strings that also start earlier there.

    The texts must differ from each other.
    """
    text = np.frombuffer(b"".join(t + bytes([SEPARATOR]) for t in texts), np.uint8)
    n = len(text)
    # Order of all rotations, by prefixes of doubling length.
    eight = np.ndarray((n,), ">u8", np.concatenate([text, text[:7]]).tobytes(), strides=(1,)).astype(np.uint64)
    rank, known = np.unique(eight, return_inverse=True)[1], 8
    while rank.max() < n - 1:
        rank, known = np.unique(rank * n + np.roll(rank, -known), return_inverse=True)[1], 2 * known
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    transform = text[order - 1]

    # ``begins`` marks where the interval of a string begins.  Row i of the interval of a string w
    # comes from row source[i] of the interval of w without its first byte.
    source = np.argsort(transform, kind="stable")
    begins = np.diff(transform[source].astype(np.int16), prepend=-1) != 0
    unsplit = np.flatnonzero(~begins)
    above, own = source[unsplit - 1], source[unsplit]
    for _ in range(1, LENGTH):
        interval = np.cumsum(begins, dtype=np.int32)
        same = interval[above] == interval[own]
        begins[unsplit[~same]] = True
        unsplit, above, own = unsplit[same], above[same], own[same]

    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    whole = np.arange(n) + LENGTH <= np.repeat(ends, [len(t) + 1 for t in texts])
    starts = np.flatnonzero(whole)
    later = np.ones(len(starts), bool)
    later[np.unique(np.cumsum(begins)[rank[starts]], return_index=True)[1]] = False
    return starts[later]


def _joined(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings (document, first string, number), with those that follow each other made one."""
    order = np.lexsort([start, doc])
    doc, start, end = doc[order], start[order], (start + count)[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != end[:-1])
    last = np.roll(new, -1)
    return doc[new], start[new], end[last] - start[new]


def _deal(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Stretches of documents (doc, text), packed by shard of their anchors.

    Those that equal an earlier one of the same batch are repeats; they
    travel without hashes, in shards below 0.
    """
    def pack(found: list[tuple]) -> pa.RecordBatch:
        doc, start, count, anchor, run = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.lexsort([start, doc, run, anchor])
        doc, start, count, anchor, run = (part[order] for part in (doc, start, count, anchor, run))
        new = np.ones(len(doc), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1])
        shard = (anchor[new] // np.uint64(2**64 // shards + 1)).astype(np.int64)
        names, cuts = np.unique(shard, return_index=True)
        parts = [np.split(part[new], cuts[1:]) for part in (doc, start.astype(np.int32), count.astype(np.int32), anchor, run)]
        rows = [(int(name), *(p.tobytes() for p in row)) for name, *row in zip(names, *parts, strict=True)] if len(names) else []
        again = _joined(doc[~new], start[~new], count[~new])
        if len(again[0]):
            rows.append((-1 - int(again[0][0]) % shards, again[0].tobytes(), again[1].astype(np.int32).tobytes(),
                         again[2].astype(np.int32).tobytes(), b"", b""))
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(columns)],
            ["shard", "doc", "start", "count", "anchor", "run"])

    found, size = [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text"), strict=True):
            raw = np.frombuffer(text.as_buffer() or b"", np.uint8)
            start, count, anchor, run = stretches(raw)
            found.append((np.full(len(start), doc), start, count, anchor, run))
            size += len(raw)
            if size >= BATCH_BYTES:
                yield pack(found)
                found, size = [], 0
    if found:
        yield pack(found)


def _judge(table: pa.Table, unit_bytes: int) -> pa.Table:
    """Repeats (unit 0) among the stretches of one shard, and those whose text must be compared, by unit.

    An anchor with too much text for one transform has units of its own below
    0: ``unit`` is the first of them and ``spread`` their number, over which
    its single strings are dealt out.
    """
    doc, start, count, anchor, run = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in
        [("doc", np.int64), ("start", np.int32), ("count", np.int32), ("anchor", np.uint64), ("run", np.uint64)])
    unit, spread = np.zeros(len(doc), np.int64), np.ones(len(doc), np.int64)
    if len(anchor):
        order = np.lexsort([start, doc, run, anchor])
        doc, start, count, anchor, run = (part[order] for part in (doc, start, count, anchor, run))
        group = np.cumsum(np.diff(anchor, prepend=anchor[:1]) != 0)
        first = np.ones(len(doc), bool)
        first[1:] = (np.diff(group) != 0) | (run[1:] != run[:-1])
        several = np.bincount(group, first)[group] > 1
        size = np.bincount(group, (count + LENGTH) * (first & several)).astype(np.int64)
        shard = table.column("shard")[0].as_py() << 24
        number = 1 + (np.cumsum(size) - size) // unit_bytes + shard
        strings = np.bincount(group, count * first).astype(np.int64)
        large = size > 32 * unit_bytes
        units = np.where(large, 1 + strings * LENGTH // unit_bytes, 0)
        number = np.where(large, -1 - shard - (np.cumsum(units) - units), number)
        unit, spread = np.where(first, number[group], 0), units[group]
        keep = ~first | several
        doc, start, count, unit, spread = doc[keep], start[keep], count[keep], unit[keep], spread[keep]
    return pa.table({"doc": doc, "start": start, "count": count, "unit": unit, "spread": spread})


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text of the listed stretches of each document, by unit."""
    for batch in batches:
        rows = []
        for doc, text, listed in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "listed")), strict=True):
            raw = text or b""
            for one in listed:
                start, count, unit = one["start"], one["count"], one["unit"]
                if unit > 0:
                    rows.append((unit, doc, start, raw[start : start + count + LENGTH - 1]))
                    continue
                at = np.arange(count)
                own = span_hashes(np.frombuffer(raw, np.uint8)[start : start + count + LENGTH - 1], at, at + LENGTH)
                rows.extend((unit - int(h) % one["spread"], doc, start + k, raw[start + k : start + k + LENGTH]) for k, h in enumerate(own))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)],
            ["unit", "doc", "start", "part"])


def _expand(table: pa.Table) -> pa.Table:
    """Strings of one unit's stretches that also start earlier, as runs."""
    table = table.sort_by([("doc", "ascending"), ("start", "ascending")])
    doc, start = table.column("doc").to_numpy(), table.column("start").to_numpy().astype(np.int64)
    parts = table.column("part").to_pylist()
    # Single strings can be equal; the first of them stands for all.
    known: dict[bytes, int] = {}
    once = np.array([known.setdefault(part, i) == i for i, part in enumerate(parts)])
    texts = [part for part, new in zip(parts, once, strict=True) if new]
    begin = np.cumsum([0, *(len(t) + 1 for t in texts)])
    at = repeated_strings(texts)
    owner = np.searchsorted(begin, at, "right") - 1
    rows = np.flatnonzero(once)[owner]
    sizes = np.array([len(part) - LENGTH + 1 for part in parts])
    doc, start, count = _joined(
        np.concatenate([doc[rows], doc[~once]]), np.concatenate([start[rows] + at - begin[owner], start[~once]]),
        np.concatenate([np.ones(len(at), np.int64), sizes[~once]]))
    return pa.table({"doc": doc, "start": start.astype(np.int32), "count": count.astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that its listed strings cover."""
    for batch in batches:
        rows = []
        for text, listed in zip(batch.column("text"), batch.column("listed"), strict=True):
            raw = np.frombuffer(text.as_buffer() or b"", np.uint8)
            edge = np.zeros(len(raw) + 1, np.int32)
            if listed.is_valid:
                start, count = (listed.values.field(name).to_numpy() for name in ("start", "count"))
                np.add.at(edge, start, 1)
                np.add.at(edge, start + count + LENGTH - 1, -1)
            gone = np.cumsum(edge)[:-1] > 0
            spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            rows.append((len(raw), int(gone.sum()), spans, raw[~gone].tobytes()))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, unit_bytes: int = UNIT_BYTES) -> DataFrame:
    """Each whole text of ``docs`` (integer doc_id, text) without the bytes of strings that also start earlier.

    Earlier means a smaller doc_id, or an earlier start in the same document.
    Returns doc_id, n_bytes, n_removed, n_spans and kept (binary).  Null texts
    are empty.  Different texts with one id are rows of their own, in the order
    of their hashes; rows that repeat both id and text count once.  All rows
    without an id are returned, and come first.  Other columns are ignored.  ``unit_bytes`` is about the text
    that one task transforms at a time; results do not depend on it.
    """
    python_ready(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    if docs.groupBy("doc").count().where("count > 1").limit(1).count():
        rows = docs.where("doc_id is not null").dropDuplicates(["doc", "text"]).union(docs.where("doc_id is null"))
        # Row numbers follow the order of the sorted rows; staged, they stay the same.
        rows = rows.orderBy("doc", F.xxhash64("text"))
        docs = stage(rows.select("doc_id", F.monotonically_increasing_id().alias("doc"), "text"), "texts")
    shards = 2 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_BYTES

    dealt = docs.select("doc", "text").mapInArrow(lambda batches: _deal(batches, shards),
                            "shard long, doc binary, start binary, count binary, anchor binary, run binary")
    judged = stage(dealt.groupBy("shard").applyInArrow(lambda table: _judge(table, unit_bytes), "doc long, start int, count int, unit long, spread long"), "repeats")

    open_ = judged.where("unit <> 0").groupBy("doc").agg(F.collect_list(F.struct("start", "count", "unit", "spread")).alias("listed"))
    parts = docs.join(open_, "doc").select("doc", "text", "listed").mapInArrow(_texts, "unit long, doc long, start int, part binary")
    shared = parts.groupBy("unit").applyInArrow(_expand, "doc long, start int, count int")

    repeats = judged.where("unit = 0").select("doc", "start", "count").union(shared)
    repeats = repeats.groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("listed"))
    return docs.join(repeats, "doc", "left").select("doc_id", "text", "listed").mapInArrow(
        _cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
