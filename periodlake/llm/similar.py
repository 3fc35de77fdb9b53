"""Group documents whose sets of word shingles are alike, losing no link.

Candidates come from partition signatures: the shingles are dealt into parts,
and each part into pieces, so that similar sets of neighbouring bands of size
have all pieces but one of some part in common.  Near copies meet by a few of
their signatures first and share one name from then on, so that the hundreds of
signatures that they have in common link them once.  Sets that signatures
connect form groups; fresh signatures within each group split it further.  What
is still together is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from periodlake.functions.joins import bounded_broadcast
from periodlake.llm.common import mix, python_ready, read_table, stage, window_hashes, word_hashes

WORDS = 5
PERCENT = 80
BATCH_BYTES = 4 << 20
SHARD_SIGNATURES = 1 << 20
FEW = 8  # signatures by which near copies meet first
TASK_LINKS = 1 << 20  # links that one task connects by itself
CELL_ROWS = 1000  # texts that one task compares with as many others
CELL_SHINGLES = 1 << 20  # and their shingles, unless one text has more


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, and the n+1 offsets of the texts.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, first = word_hashes(texts)
    windows, at = window_hashes(hashes, first, words)
    row = np.repeat(np.arange(len(texts)), np.diff(at))
    for n in range(1, words):
        short = np.flatnonzero(np.diff(first) == n)
        if len(short):
            whole = mix(window_hashes(hashes, first, n)[0][window_hashes(hashes, first, n)[1][short]] + np.uint64(n))
            windows, row = np.concatenate([windows, whole]), np.concatenate([row, short])
    order = np.lexsort([windows, row])
    windows, row = windows[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (windows[1:] != windows[:-1]) | (row[1:] != row[:-1])
    return windows[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _set_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def signatures(values: np.ndarray, first: np.ndarray, percent: int, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set, and the number of the set that has them.

    Two linked sets, the smaller one in a band of sizes up to ``top``, differ in
    at most ``top * (100 - percent) / percent`` shingles.  The shingles are dealt
    into more parts than half of that, so some parts differ in one shingle at
    most.  Each part is dealt into ``pieces``, and each choice of all pieces but
    one is a signature: such parts have a choice in common.

    With a few parts more, at least ``common`` signatures are the same.  So a set
    can do without its ``common - 1`` signatures of fewest shingles: of those
    that two linked sets share, both keep the fullest.  Few unlike sets share
    full signatures.  Another number of pieces deals the shingles anew.
    """
    sizes = np.diff(first)
    values = mix(values ^ np.uint64(pieces))
    spread = mix(values)
    lows = [1]
    while lows[-1] <= sizes.max(initial=1):
        lows.append(lows[-1] * 100 // percent + 1)
    lows = np.array([*lows, lows[-1] * 100 // percent + 1])
    own_band = np.searchsorted(lows, np.maximum(sizes, 1), "right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for band in (own_band - 1, own_band):
        differ = (lows[band + 1] - 1) * (100 - percent) // percent
        parts = np.where((band >= 0) & (sizes > 0) & (differ > 0), np.maximum(differ // 2 + 1, differ * 3 // 5), 0)
        common = np.maximum(2 * parts - differ, pieces * parts - (pieces - 1) * differ)
        base = np.concatenate([[0], np.cumsum(parts)])
        used = parts[owner] > 0
        of, value = parts[owner[used]].astype(np.uint64), values[used]
        slot = (base[owner[used]] + (value % of).astype(np.int64)) * pieces + (value // of % np.uint64(pieces)).astype(np.int64)
        sums, counts = np.zeros(base[-1] * pieces, np.uint64), np.bincount(slot, minlength=base[-1] * pieces)
        np.add.at(sums, slot, spread[used])
        sums, counts = ((x.sum(1, keepdims=True) - x).ravel() for x in (sums.reshape(-1, pieces), counts.reshape(-1, pieces)))
        whose = np.repeat(np.arange(len(sizes)), parts * pieces)
        number = np.arange(len(whose)) - pieces * base[whose]
        least = np.zeros(len(sizes), np.int64)
        some = parts > 0
        least[some] = counts[np.lexsort([counts, whose])][(pieces * base[:-1] + common - 1)[some]]
        keep = counts >= least[whose]
        label = mix((band[whose] * 2**32 + number).astype(np.uint64) + np.uint64(1))
        found.append(mix(sums + label)[keep])
        owners.append(whose[keep])
    return np.concatenate(found), np.concatenate(owners)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) with the same connected components as the links (a, b)."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label, new)
        new = new[new]
        if (new == label).all():
            break
        label = new
    far = label != np.arange(len(nodes))
    return nodes[far], nodes[label[far]]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most about ``BATCH_BYTES`` of text."""
    for batch in batches:
        step = max(1, int(len(batch) * BATCH_BYTES / max(batch.nbytes, 1)))
        for at in range(0, len(batch), step):
            yield batch.slice(at, step)
    pa.default_memory_pool().release_unused()  # a worker that waits keeps no more than it needs


def _link_table(a: np.ndarray, b: np.ndarray) -> pa.Table:
    a, b = forest(a, b)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _pack(found: np.ndarray, shard: int, shards: int) -> bytes:
    """Sorted signatures of one shard in 40 bits each, highest bytes first, as those compress.

    A shard has about a million signatures, so few unlike ones become equal;
    they only add candidates.
    """
    low = (found - np.uint64(shard) * np.uint64(2**64 // shards)) * np.uint64(shards)
    return low.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].T.tobytes()


def _unpack(packed: list[bytes]) -> np.ndarray:
    """Signatures of one shard as comparable numbers."""
    out = np.zeros((sum(map(len, packed)) // 5, 8), np.uint8)
    out[:, 3:] = np.concatenate([np.zeros((0, 5), np.uint8), *[np.frombuffer(x, np.uint8).reshape(5, -1).T for x in packed]])
    return out.view(">u8").ravel().astype(np.uint64)


def _signed(docs: DataFrame, words: int, percent: int, pieces: int) -> DataFrame:
    """``docs`` (root, doc with a text) with the size and key of each text's set, and the ``FEW`` smallest of its signatures."""
    at = docs.schema["doc"].dataType.names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            values, first = shingle_sets(batch.column("doc").flatten()[at], words)
            found, owner = signatures(values, first, percent, pieces)
            found = mix(found ^ batch.column("root").to_numpy().view(np.uint64)[owner])
            order = np.lexsort([found, owner])
            found, owner = found[order], owner[order]
            few = np.arange(len(owner)) - np.searchsorted(owner, owner) < FEW
            ends = np.searchsorted(owner[few], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.diff(first)), pa.array(_set_keys(values, first)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(found[few].view(np.int64)))],
                [*batch.schema.names, "n_shingles", "key", "few"])

    docs = docs.select("root", "doc")
    schema = StructType(list(docs.schema)).add("n_shingles", LongType()).add("key", LongType()).add("few", ArrayType(LongType()))
    return docs.mapInArrow(run, schema)


def _near_copies(signed: DataFrame) -> DataFrame:
    """Groups (node, root) of set keys that have one of their few smallest signatures in common."""
    rows = signed.select("key", F.explode("few").alias("signature")).distinct()
    shared = rows.groupBy("signature").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least <> most")
    return components(rows.join(shared, "signature").select(F.col("key").alias("a"), F.col("least").alias("b")))


def _candidates(docs: DataFrame, words: int, percent: int, shards: int, pieces: int) -> DataFrame:
    """Links (a, b) between names that connect all sets of ``docs`` (root, name, key, text) with a root and a signature in common.

    Within a batch of documents, sets with the same signature are linked to
    the first of them, and only that one travels on, so that a signature of
    very many documents is one row for each batch.
    """
    width = np.uint64(2**64 // shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            _, once = np.unique(batch.column("key").to_numpy(), return_index=True)
            batch = batch.take(pa.array(np.sort(once)))
            values, first = shingle_sets(batch.column("text"), words)
            found, owner = signatures(values, first, percent, pieces)
            found = mix(found ^ batch.column("root").to_numpy().view(np.uint64)[owner])
            names = batch.column("name").to_numpy()[owner]
            order = np.lexsort([names, found])
            found, names = found[order], names[order]
            leads = np.ones(len(found), bool)
            leads[1:] = found[1:] != found[:-1]
            leader = names[np.flatnonzero(leads)][np.cumsum(leads) - 1] if len(found) else names
            cuts = np.append(np.searchsorted(found, np.arange(shards, dtype=np.uint64) * width), len(found))
            rows = []
            for shard in np.flatnonzero(np.diff(cuts)):
                a, b = cuts[shard], cuts[shard + 1]
                lead = leads[a:b]
                other = ~lead & (leader[a:b] != names[a:b])
                here = forest(leader[a:b][other], names[a:b][other])
                rows.append((shard, _pack(found[a:b][lead], shard, shards), names[a:b][lead].tobytes(), here[0].tobytes(), here[1].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["shard", "found", "names", "a", "b"])

    def link(table: pa.Table) -> pa.Table:
        found = _unpack(table.column("found").to_pylist())
        names, a, b = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ["names", "a", "b"])
        order = np.lexsort([names, found])
        found, names = found[order], names[order]
        same = np.flatnonzero((found[1:] == found[:-1]) & (names[1:] != names[:-1]))
        return _link_table(np.concatenate([a, names[same]]), np.concatenate([b, names[same + 1]]))

    dealt = docs.select("root", "name", "key", "text").mapInArrow(deal, "shard long, found binary, names binary, a binary, b binary")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Smallest node (``root``) of the connected component of each ``node`` in the links (a, b).

    Up to ``TASK_LINKS`` different links are connected by one task.  With more,
    each round hangs the neighbours of a node under the smallest of them, first
    the larger ones, then the smaller ones, until nothing changes.
    """
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[batch.column(c).to_numpy() for c in "ab"] for batch in batches]
        if parts:
            yield from _link_table(*map(np.concatenate, zip(*parts, strict=True))).to_batches()

    def order(x: DataFrame) -> DataFrame:
        return x.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links, before = stage(order(links), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if before is None and state[0] <= TASK_LINKS:
            links = stage(links.coalesce(1).mapInArrow(connect, "a long, b long"), "groups")
            before = state
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = order(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stage(order(small.union(least.select("a", "low"))), "links")


def _shared(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of common shingles of every two sets of one cell."""
    n = len(first) - 1
    row = np.repeat(np.arange(n), np.diff(first))
    ids, at, index, counts = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    # Shingles in order of the first set that has them, so that few sets have those of one slice.
    common = np.flatnonzero(counts > 1)
    common = common[np.argsort(at[common], kind="stable")]
    place = np.full(len(ids), -1)
    place[common] = np.arange(len(common))
    column = place[index]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((n, n), np.float32)
    for begin in range(0, len(common), 2048):
        a, b = np.searchsorted(column, [begin, begin + 2048])
        rows, own = np.unique(row[a:b], return_inverse=True)
        has = np.zeros((len(rows), 2048), np.float32)
        has[own, column[a:b] - begin] = 1
        out[np.ix_(rows, rows)] += has @ has.T
    return out


def _linked_sets(sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Groups (node, root) of the keys of linked sets; ``sets`` is what ``_signed`` made of all texts, written."""
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    shards = 2 + total // SHARD_SIGNATURES

    def groups(signed: DataFrame, pieces: int) -> DataFrame:
        copies = _near_copies(signed)
        named = signed.where("n_shingles > 0").join(bounded_broadcast(copies.withColumnRenamed("root", "name")), F.col("key") == F.col("node"), "left").select(
            "root", "key", F.coalesce("name", "key").alias("name"), "doc.text")
        links = _candidates(named, words, percent, shards, pieces)
        near = components(links.union(copies.select("node", "root")))
        return near.union(near.select("root", "root").distinct())

    # One text for each set that has a candidate, in groups that are then split by fresh signatures.
    # The groups travel to the texts, as far as they fit, not the texts to them.
    members = bounded_broadcast(stage(groups(sets, 3), "groups"))
    texts = sets.select("key", "doc.text").join(members, F.col("key") == F.col("node")).groupBy("key", "root").agg(F.first("text").alias("text"))
    chosen = stage(_signed(texts.select("root", F.struct("text").alias("doc")), words, percent, 4), "candidates")
    members = bounded_broadcast(stage(groups(chosen, 4).withColumnRenamed("root", "group"), "groups"))
    band = F.floor(F.log(F.col("n_shingles")) / math.log(102 / percent))
    chosen = chosen.join(members, F.col("key") == F.col("node")).select(
        F.col("group").alias("root"), "key", band.alias("band"), "n_shingles", "doc.text")

    # Linked sets lie in the same or neighbouring bands of size; each band of a group is cut into parts of bounded size.
    sizes = chosen.groupBy("root", "band").agg(
        F.ceil(F.greatest(F.count("*") / CELL_ROWS, F.sum("n_shingles") / CELL_SHINGLES)).alias("parts"))
    by_band = Window.partitionBy("root").orderBy("band").rangeBetween
    sizes = sizes.select("root", "band", "parts", *[
        F.coalesce(F.sum("parts").over(by_band(d, d)), F.lit(0)).alias(name) for d, name in [(-1, "below"), (1, "above")]])
    texts = chosen.join(sizes, ["root", "band"]).withColumn("part", F.pmod(F.xxhash64("key"), "parts"))

    def with_parts(count: str, cell: Callable[[Column], tuple]) -> Column:
        """Cells of a text with each of the ``count`` parts of a band: band and part of the one, then of the other."""
        every = F.filter(F.sequence(F.lit(0).cast("long"), F.col(count)), lambda x: x < F.col(count))
        return F.transform(every, lambda x: F.struct(*[c.cast("long").alias(n) for c, n in zip(cell(x), "abcd", strict=True)]))

    own, part = F.col("band"), F.col("part")
    cells = texts.select("root", "text", F.explode_outer(F.concat(
        with_parts("parts", lambda x: (own, F.least(part, x), own, F.greatest(part, x))),
        with_parts("below", lambda x: (own - 1, x, own, part)),
        with_parts("above", lambda x: (own, part, own + 1, x)))).alias("cell"))

    def compare(table: pa.Table) -> pa.Table:
        values, first = shingle_sets(table.column("text"), words)
        size, keys = np.diff(first), _set_keys(values, first)
        shared = _shared(values, first)
        a, b = np.nonzero(np.triu(100 * shared >= percent * (size[:, None] + size[None, :] - shared), 1))
        return _link_table(keys[a], keys[b])

    return components(cells.groupBy("root", "cell").applyInArrow(compare, "a long, b long"))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows of ``docs`` as ``doc``, each with a number (``row``), n_shingles and the key of its group (null without words)."""
    python_ready(docs.sparkSession)
    rows = docs.select(F.lit(0).cast("long").alias("root"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    sets = stage(_signed(rows, words, percent, 3).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    links = bounded_broadcast(_linked_sets(sets, words, percent).withColumnRenamed("root", "linked"))
    return sets.join(links, sets["key"] == links["node"], "left").select(
        "row", "doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("linked", "key")).alias("group"))


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Connected groups of ``docs`` (doc_id, text) by shingle similarity of at least ``percent`` of the union.

    Returns doc_id, n_shingles and component_id (the smallest doc_id that
    links reach), one row for each row of ``docs``; an empty table gives none.
    Texts of any length are compared whole; those without words, and null
    ones, link with nothing.  Rows without an id, or with a repeated one, pass
    on links like all others; a group without any id has none either.  Texts
    with equal sets are compared once; other columns are ignored.
    """
    rows = _grouped(docs.select("doc_id", "text"), words, percent).select("doc.doc_id", "n_shingles", "group")
    names = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return rows.join(names, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of ``docs`` for each group of similar texts: that with the smallest doc_id, one without an id only if none has any.

    Of rows that share this id one stays.  All rows without words stay.
    """
    rows = _grouped(docs, words, percent)
    rank = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row"))
    first = rows.where("group is not null").groupBy("group").agg(F.min(rank)["row"].alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(bounded_broadcast(stage(first, "first-of-group")), "group", "left").where("first is null or first = row").select("doc.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)
