"""Scans of the landing area: fingerprints, formats, encodings and text lines.

The landing store keeps every landed file as ordered byte pieces
``(path, line_no, content)``: a file's bytes are its pieces' ``content`` in
ascending ``line_no``, and every piece but the last ends just after a LF
byte.  The listing ``(path, modification_time)`` says which files exist; a
listed path without pieces is an empty file.

Whole-file facts that are associative (size, UTF-8 validity, the leading
bytes) are plain aggregations with map-side partial aggregation.  Only the
SHA-256 digest needs the bytes in order; it streams each file's pieces
through one hash in a Python worker, never holding a file in memory.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodlake.constants import CP1252_HIGH, CP1252_UNDEFINED, HEAD_LINES, MAGIC_OLE2, MAGIC_ZIP, UTF8_BOM
from periodlake.functions.joins import bounded_broadcast


def listed_pieces(source_files: DataFrame, source_lines: DataFrame) -> DataFrame:
    """Pieces of listed files only; pieces of unlisted paths are ignored.

    The listing goes to the pieces.  Left to its size estimate, which for a
    derived listing can be that of the pieces, Spark would shuffle them all.
    """
    return source_lines.select("path", "line_no", "content").join(
        bounded_broadcast(source_files.select("path")), "path", "left_semi"
    )


def piece_facts(pieces: DataFrame) -> DataFrame:
    """Associative per-file facts of a piece table, one row per path with pieces.

    Columns: path, bytes, lines, first_line_no, head (first 8 bytes),
    utf8_ok (all pieces valid UTF-8), cp1252_ok (no byte cp1252 leaves undefined).
    """
    content = F.col("content")
    undefined = None
    for b in CP1252_UNDEFINED:
        hit = F.contains(content, F.lit(bytes([b])))
        undefined = hit if undefined is None else (undefined | hit)
    return pieces.groupBy("path").agg(
        F.sum(F.length(content)).cast("long").alias("bytes"),
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.min_by(F.substring(content, 1, 8), F.col("line_no")).alias("head"),
        F.bool_and(F.expr("is_valid_utf8(cast(content as string))")).alias("utf8_ok"),
        F.bool_and(~undefined).alias("cp1252_ok"),
    )


def magic_kind(head: Column, nbytes: Column) -> Column:
    """'EMPTY', 'PK' (a ZIP container), 'XLS' (OLE2) or 'CSV' from the leading bytes."""
    return (
        F.when(F.coalesce(nbytes, F.lit(0)) == 0, F.lit("EMPTY"))
        .when(F.substring(head, 1, 4) == F.lit(MAGIC_ZIP), F.lit("PK"))
        .when(F.substring(head, 1, 8) == F.lit(MAGIC_OLE2), F.lit("XLS"))
        .otherwise(F.lit("CSV"))
    )


def file_facts(source_files: DataFrame, source_lines: DataFrame) -> DataFrame:
    """One row per listed file with its piece facts (empty files get zeros)."""
    facts = piece_facts(listed_pieces(source_files, source_lines))
    listed = source_files.select("path").distinct()
    return listed.join(facts, "path", "left").select(
        "path",
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        "first_line_no",
        "head",
        F.coalesce("utf8_ok", F.lit(True)).alias("utf8_ok"),
        F.coalesce("cp1252_ok", F.lit(True)).alias("cp1252_ok"),
        magic_kind(F.col("head"), F.col("bytes")).alias("kind"),
        (F.substring(F.col("head"), 1, 3) == F.lit(UTF8_BOM)).alias("has_bom"),
    )


# --- SHA-256 -----------------------------------------------------------------

def binary_slices(arr: pa.Array):
    """(offsets, data) of a binary Arrow array: value i is data[offsets[i]:offsets[i+1]]."""
    import numpy as np

    bufs = arr.buffers()
    dtype = np.int64 if pa.types.is_large_binary(arr.type) else np.int32
    offsets = np.frombuffer(bufs[1], dtype=dtype)[arr.offset : arr.offset + len(arr) + 1]
    data = memoryview(bufs[2]) if bufs[2] is not None else memoryview(b"")
    return offsets, data


def runs(batch: pa.RecordBatch, columns: tuple[str, ...]) -> list[tuple[int, int]]:
    """Start and end of each run of rows that are equal in some columns."""
    n = batch.num_rows
    if not n:
        return []
    differ = [pc.not_equal(c.slice(1), c.slice(0, n - 1)) for c in map(batch.column, columns)]
    starts = [0] + [i + 1 for i in pc.indices_nonzero(functools.reduce(pc.or_, differ)).to_pylist()]
    return list(zip(starts, [*starts[1:], n], strict=True))


# Line numbers of a file whose pieces are packed by one task.
CHUNK_LINES = 1 << 16
# Pieces that one task sorts, on average.
TASK_PIECES = 1 << 18


def sorted_blocks(pieces: DataFrame) -> DataFrame:
    """Pieces that have a ``block`` in order of path, block and line_no, each block within one task.

    There are more tasks when there are more pieces, so that a task's share,
    which it holds in memory to sort it, doesn't grow with the landing.
    """
    tasks = -(-pieces.select("path").count() // TASK_PIECES)
    usual = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.repartition(tasks, "path", "block") if tasks > usual else pieces.repartition("path", "block")
    return dealt.sortWithinPartitions("path", "block", "line_no")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces as compressed chunks, numbered in their order."""
    number = 0
    for batch in batches:
        offsets, data = binary_slices(batch.column("content"))
        rows = []
        for start, end in runs(batch, ("path", "block")):
            content = data[int(offsets[start]) : int(offsets[end])]
            rows.append({"path": batch.column("path")[start], "block": batch.column("block")[start], "number": number,
                         "lines": end - start, "bytes": len(content), "packed": pa.compress(content, "zstd", asbytes=True)})
            number += 1
        if rows:
            yield pa.RecordBatch.from_pydict({c: pa.array([r[c] for r in rows], t) for c, t in _CHUNKS.items()})


_CHUNKS = {"path": pa.string(), "block": pa.int64(), "number": pa.int64(), "lines": pa.int64(), "bytes": pa.int64(),
           "packed": pa.binary()}


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted chunks into one SHA-256 per path."""
    chunks = (row for batch in batches for row in zip(*(batch.column(c) for c in ("path", "lines", "bytes", "packed")), strict=True))
    for path, of_path in itertools.groupby(chunks, key=lambda row: row[0].as_py()):
        hasher, lines, size = hashlib.sha256(), 0, 0
        for _, n, length, packed in of_path:
            hasher.update(pa.decompress(packed.as_buffer(), length.as_py(), "zstd"))
            lines, size = lines + n.as_py(), size + length.as_py()
        yield pa.RecordBatch.from_pydict(
            {"path": [path], "digest": ["sha256:" + hasher.hexdigest()], "bytes": [size], "lines": [lines]}, schema=_DIGEST_SCHEMA)


_DIGEST_SCHEMA = pa.schema(
    [("path", pa.string()), ("digest", pa.string()), ("bytes", pa.int64()), ("lines", pa.int64())]
)
_EMPTY_SHA256 = "sha256:e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def digest_pieces(pieces: DataFrame) -> DataFrame:
    """(path, digest, bytes, lines) for every path that has pieces.

    SHA-256 is sequential, so a file's bytes meet in one task.  Before that
    many tasks sort its pieces, by blocks of line numbers, and pack them into
    compressed chunks, so the last task orders a few chunks instead of every
    piece of the file.
    """
    from periodlake.session import ship_package

    ship_package(pieces.sparkSession)
    keyed = pieces.select("path", F.floor(F.col("line_no") / F.lit(CHUNK_LINES)).alias("block"), "line_no", "content")
    chunks = sorted_blocks(keyed).mapInArrow(_pack, "path string, block long, number long, lines long, bytes long, packed binary")
    return chunks.repartition("path").sortWithinPartitions("path", "block", "number").mapInArrow(
        _hash_chunks, "path string, digest string, bytes long, lines long")


def fingerprint_sources(source_files: DataFrame, source_lines: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """SHA-256 provenance digest of every listed file's raw bytes.

    ``paths`` (a one-column DataFrame) restricts the work to those files, so
    that hashing runs only where a digest is needed.
    """
    listed = source_files.select("path").distinct()
    if paths is not None:
        listed = listed.join(paths.select(F.col(paths.columns[0]).alias("path")), "path", "left_semi")
    hashed = digest_pieces(source_lines.select("path", "line_no", "content").join(listed, "path", "left_semi"))
    return listed.join(hashed, "path", "left").select(
        "path",
        F.coalesce("digest", F.lit(_EMPTY_SHA256)).alias("digest"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )


# --- encodings and decoded lines --------------------------------------------

def encoding_of(utf8_ok: Column, cp1252_ok: Column) -> Column:
    """First candidate that decodes the whole file: utf-8-sig, cp1252, latin-1."""
    return F.when(utf8_ok, F.lit("utf-8-sig")).when(cp1252_ok, F.lit("cp1252")).otherwise(F.lit("latin-1"))


def resolve_encodings(facts: DataFrame) -> DataFrame:
    """Encoding of every text (CSV) or empty file, from :func:`file_facts` rows."""
    return facts.where(F.col("kind").isin("CSV", "EMPTY")).select(
        "path",
        encoding_of(F.col("utf8_ok"), F.col("cp1252_ok")).alias("encoding"),
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
    )


def _cp1252_translate(text: Column) -> Column:
    src = "".join(chr(b) for b in sorted(CP1252_HIGH))
    dst = "".join(CP1252_HIGH[b] for b in sorted(CP1252_HIGH))
    return F.translate(text, src, dst)


def decode_piece(content: Column, encoding: Column, strip_bom: Column) -> Column:
    """Text of one piece in its file's encoding; the file's BOM is dropped."""
    latin = F.decode(content, "ISO-8859-1")
    text = (
        F.when(encoding == "utf-8-sig", F.decode(content, "UTF-8"))
        .when(encoding == "cp1252", _cp1252_translate(latin))
        .otherwise(latin)
    )
    return F.when(strip_bom & text.startswith("\ufeff"), F.substring(text, F.lit(2), F.length(text))).otherwise(text)


def text_lines(pieces: DataFrame, encodings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Physical lines of text files: (path, line_no, sub, text, terminated).

    Each piece is decoded with its file's encoding and split at LF; a line that
    had a terminator loses it (CR LF or LF).  ``(line_no, sub)`` orders lines
    within a file.  ``encodings`` has path, encoding, has_bom, first_line_no.
    Columns named in ``keep`` are carried from the pieces to their lines.
    """
    enc = bounded_broadcast(encodings.select("path", "encoding", "has_bom", "first_line_no"))
    decoded = pieces.join(enc, "path", "inner").select(
        "path",
        "line_no",
        *keep,
        decode_piece(
            F.col("content"),
            F.col("encoding"),
            F.col("has_bom") & (F.col("line_no") == F.col("first_line_no")),
        ).alias("__text"),
    )
    parts = decoded.select("path", "line_no", *keep, F.posexplode(F.split("__text", "\n", -1)).alias("sub", "raw"),
                           F.size(F.split("__text", "\n", -1)).alias("__n"))
    terminated = F.col("sub") < F.col("__n") - 1
    return parts.where(terminated | (F.col("raw") != "")).select(
        "path",
        "line_no",
        *keep,
        "sub",
        F.when(terminated, F.regexp_replace("raw", r"\r\z", "")).otherwise(F.col("raw")).alias("text"),
        terminated.alias("terminated"),
    )


def head_pieces(pieces: DataFrame, n: int = HEAD_LINES) -> DataFrame:
    """The first ``n`` pieces of every file.

    ``row_number() <= n`` lets Spark cut each partition to n rows per file
    before the shuffle, so only the heads move, however large a file is.
    """
    w = Window.partitionBy("path").orderBy("line_no")
    return pieces.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def head_lines(pieces: DataFrame, encodings: DataFrame, n: int = HEAD_LINES) -> DataFrame:
    """The first ``n`` physical lines of each text file, numbered from 1 as ``line``."""
    lines = text_lines(head_pieces(pieces, n), encodings)
    w = Window.partitionBy("path").orderBy("line_no", "sub")
    return lines.withColumn("line", F.row_number().over(w)).where(F.col("line") <= n)
