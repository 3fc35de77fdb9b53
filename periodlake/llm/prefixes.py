"""Prefix trie of conversations: which openings they share, and what sharing them saves.

The trie is built as a burst trie.  A container holds the conversations that
share a head, the turns from the root down to it.  A container with too many
turns bursts: its common turns become heads, and the rest is dealt to new
containers by the next turn.  What remains is sorted and swept into nodes,
container by container, and the heads add up what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodlake.llm.common import python_ready, stage

CONTAINER_TURNS = 1 << 15  # a container with more turns bursts
TURN = 16  # bytes of a turn id; a path is the ids of all turns from the root

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string")
_NO_ENDS = hashlib.sha256().hexdigest()


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: conv_id, path, and the code points of each turn's text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN)
    order = F.struct(F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"), turn.alias("id"),
                     F.length(text).cast("long").alias("chars"))
    rows = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(order)).alias("t")
    ).select("conv_id", F.unhex(F.array_join("t.id", "")).alias("path"), F.col("t.chars").alias("chars"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        rows = rows.union(silent.join(rows, "conv_id", "left_anti").select("conv_id", F.lit(b""), F.array().cast("array<long>")))
    return rows


def _same_paths(rows: DataFrame) -> DataFrame:
    """One row for each different path: members, the smallest of them, and the hash of all their ids.

    Ids are hashed in order, however many share a path: a sort over all rows
    first joins them to pieces of text, and only those meet.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, last = [], None
            for conv, path, chars in zip(*(batch.column(c) for c in ("conv_id", "path", "chars")), strict=True):
                path, conv = path.as_py(), conv.as_py()
                if path != last:
                    out.append([path, conv, 0, [], chars.as_py()])
                    last = path
                out[-1][2] += 1
                out[-1][3].append(str(conv))
            yield _batch([(p, c, n, ",".join(ids), chars) for p, c, n, ids, chars in out], _RUNS)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = first = count = chars = digest = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    if path is not None:
                        out.append((path, first, count, digest.hexdigest(), chars))
                    path, first, count, chars, digest = row["path"], row["conv_id"], 0, row["chars"], hashlib.sha256()
                digest.update((("," if count else "") + row["ends"]).encode())
                count += row["n"]
            yield _batch(out, _RUNS)
        if path is not None:
            yield _batch([(path, first, count, digest.hexdigest(), chars)], _RUNS)

    schema = "path binary, conv_id long, n long, ends string, chars array<long>"
    pieces = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(runs, schema)
    return pieces.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(join, schema)


_RUNS = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string()), ("chars", pa.list_(pa.int64()))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def _prefix(path: Column, turns: Column) -> Column:
    return F.substring(path, F.lit(1), (turns * TURN).cast("int"))


def _common(a: bytes, b: bytes) -> int:
    """Number of turns that two paths begin with alike."""
    n, end = 0, min(len(a), len(b))
    while n < end and a[n : n + TURN] == b[n : n + TURN]:
        n += TURN
    return n // TURN


def _burst(distinct: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Containers that are small enough, as their paths with the ``head``, and the heads of those that burst.

    All paths of a container share as many turns as its first and its last in
    order do, so a long common opening bursts in one pass.
    """
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = zip(batch.column("low").to_pylist(), batch.column("high").to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([_common(a, b) for a, b in ends], pa.int64())],
                                             [*batch.schema.names, "to"])

    waiting, done, heads = distinct.withColumn("head", F.lit(b"")), [], []
    while True:
        groups = waiting.groupBy("head").agg(
            F.sum(F.size("chars") + 1).alias("turns"), F.count("*").alias("paths"), F.min("path").alias("low"), F.max("path").alias("high"),
            F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"), F.min_by("chars", "path").alias("chars"))
        large = groups.where((F.col("turns") > CONTAINER_TURNS) & (F.col("paths") > 1))
        fields = "head binary, low binary, high binary, n long, conv_id long, chars array<long>"
        large = stage(large.select("head", "low", "high", "n", "conv_id", "chars").mapInArrow(shared, fields + ", to long"), "trie-heads")
        if not large.limit(1).count():
            return _union([*done, waiting]), heads
        heads.append(large)
        dealt = waiting.join(large.select("head", "to"), "head", "left")
        done.append(waiting.join(large.select("head"), "head", "left_anti"))
        # A path that ends where its container bursts belongs to that head and goes no further.
        waiting = stage(dealt.where(F.length("path") > F.col("to") * TURN).withColumn(
            "head", _prefix(F.col("path"), F.col("to") + 1)).select(*waiting.columns), "trie-containers")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose paths come in order; the top node of each keeps its ``head``.

    Open nodes lie on a stack.  A closed node waits at its parent, whose
    smallest member is known only when it closes too.
    """
    head, last, stack, out = None, b"", [], []

    def close(depth: int) -> None:
        while stack and stack[-1]["depth"] > depth:
            node = stack.pop()
            node["leaves"] = node["leaves"] or 1
            node["saved"] += (node["n"] - 1) * node["chars"]
            for child in node["below"]:
                out.append((None, child["conv"], child["depth"], node["conv"], child["n"], child["children"], child["leaves"],
                            child["saved"], child["ends"]))
            children, node["children"], node["below"] = len(node["below"]), len(node["below"]), None
            if stack:
                up = stack[-1]
                up["conv"] = node["conv"] if up["conv"] is None else min(up["conv"], node["conv"])
                for key in ("n", "leaves", "saved"):
                    up[key] += node[key]
                up["below"].append(node)
            else:
                out.append((head, node["conv"], node["depth"], None, node["n"], children, node["leaves"], node["saved"], node["ends"]))

    for batch in batches:
        for row in batch.to_pylist():
            path, chars = row["path"], row["chars"]
            if row["head"] != head:
                close(-1)
                head, last = row["head"], None
            top = len(head) // TURN
            same = top - 1 if last is None else _common(last, path)
            close(same)
            for depth in range(same + 1, len(chars) + 1):
                stack.append({"depth": depth, "conv": None, "n": 0, "leaves": 0, "saved": 0, "chars": chars[depth - 1] if depth else 0,
                              "ends": _NO_ENDS, "below": []})
            node, last = stack[-1], path
            node["n"] += row["n"]
            node["conv"] = row["conv_id"] if node["conv"] is None else min(node["conv"], row["conv_id"])
            node["ends"] = row["ends"]
        yield _batch(out, _SWEPT)
        out.clear()
    close(-1)
    yield _batch(out, _SWEPT)


_SWEPT = pa.schema([("head", pa.binary()), *((c, pa.int64()) for c in (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("ends_sha256", pa.string())])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node at depth d is a sequence of d turns that some conversation begins
    with; the root has none.  Columns: conv_id (smallest member), depth,
    parent_conv_id (the parent's conv_id), n_convs (members), n_children,
    n_leaves (childless nodes below and including it), saved_tokens (code
    points that needn't be repeated below and including it: of each node's last
    text, once less than it has members) and ends_sha256 (hash of the ids,
    in order, that end here).

    Turns are ordered by ``turn``, null first, and equal ones by role and text.  A null
    role or text is empty; rows without a conv_id are ignored, repeated rows
    are repeated turns, and other columns play no part.  ``conversations`` may
    name further ones (conv_id) that have no turns.  Without any conversation
    there are no rows.  Texts are read once, however long; a conversation's
    path takes 24 bytes a turn and must fit in memory.
    """
    python_ready(turns.sparkSession)
    distinct = stage(_same_paths(paths(turns, conversations)), "paths")
    contained, heads = _burst(distinct)
    ordered = contained.select("head", "path", "chars", "n", "conv_id", "ends").repartition("head").sortWithinPartitions("head", "path")
    nodes = ordered.mapInArrow(sweep, "head binary, " + _NODE)
    names = [c.split()[0] for c in _NODE.split(", ")]
    if not heads:
        return nodes.select(*names)
    nodes = stage(nodes, "trie-nodes")

    # Heads: every turn from where a container began to where it burst.
    first = F.floor(F.length("head") / TURN)
    chain = _union(heads).select("*", F.explode(F.sequence(first, F.col("to"))).alias("depth")).select(
        _prefix(F.col("low"), F.col("depth")).alias("path"), "depth", "n", "conv_id", (F.col("depth") < F.col("to")).alias("inner"),
        F.when(F.col("depth") > 0, (F.col("n") - 1) * F.get("chars", (F.col("depth") - 1).cast("int"))).otherwise(0).alias("own"))
    tops = nodes.where("head is not null").select(F.col("head").alias("path"), "depth", "n_leaves", "saved_tokens")
    parts = tops.unionByName(chain.select("path", "depth", F.lit(0).cast("long").alias("n_leaves"), F.col("own").alias("saved_tokens")))
    below = parts.select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth"))).alias("at"), "*").groupBy(
        _prefix(F.col("path"), F.col("at")).alias("path")).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    children = parts.where("depth > 0").groupBy(_prefix(F.col("path"), F.col("depth") - 1).alias("path")).agg(F.count("*").alias("n_children"))
    ends = distinct.select("path", "ends")
    parents = chain.select(F.col("path").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    up = F.when(F.col("depth") > 0, _prefix(F.col("path"), F.col("depth") - 1))
    inner = chain.join(below, "path").join(children, "path").join(ends, "path", "left").withColumn("up", up).join(parents, "up", "left")
    inner = inner.select("conv_id", "depth", "parent_conv_id", F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256"))
    top = nodes.where("head is not null").drop("parent_conv_id").withColumn(
        "up", _prefix(F.col("head"), F.col("depth") - 1)).join(parents, "up", "left")
    return nodes.where("head is null").select(*names).unionByName(top.select(*names)).unionByName(inner.select(*names))
