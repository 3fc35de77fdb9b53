"""Helpers that the corpus operators share: staging, and word hashes of Arrow text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from periodlake.session import ship_package, work_folder

# Words are runs of bytes other than space and 0x09-0x0D; A-Z compare as a-z.
# Separators and A-Z are ASCII, so working on UTF-8 bytes is exact.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES[LOWER]
_powers: list[np.ndarray] = []


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, by Spark's reader (any store that Spark can open)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then read the written rows and survive the loss of an
    executor without computing them again.
    """
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_ready(spark: SparkSession) -> None:
    """Make this package importable in Python workers; operators that run Python call it first."""
    ship_package(spark)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of them."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, _BLOCK + 4096)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column without copying, and the n+1 offsets of its rows (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_spans(raw: np.ndarray, rows: np.ndarray, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the n+1 offsets of the rows' words."""
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = ~separator[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    border = rows[1:-1]
    starts[border] |= inside[border]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = border[border > 0] - 1
    ends[last] |= inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, rows)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """64-bit hashes of the strings from ``starts`` to ``ends`` in ``raw``; equal strings have equal hashes."""
    power, inverse = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(codes[raw] * power[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word, A-Z lower-cased, and the n+1 offsets of the rows' words."""
    raw, rows = text_bytes(column)
    starts, ends, first = word_spans(raw, rows)
    return folded_hashes(raw, starts, ends), first


def folded_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the strings from ``starts`` to ``ends``, which follow each other, with A-Z lower-cased.

    They are hashed in blocks of about a megabyte, so memory follows the
    longest string, not the longest text.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        size = int(ends[to - 1] - base)
        out[at:to] = span_hashes(raw[base : base + size], starts[at:to] - base, ends[at:to] - base, _FOLDED_CODES)
        at = to
    return out


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words that lie within one row, and the n+1 offsets by row."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    total = int(offsets[-1])
    if not total:
        return np.zeros(0, np.uint64), offsets
    at = np.arange(total) + np.repeat(first[:-1] - offsets[:-1], counts)
    h = words[at]
    for k in range(1, size):
        h = h * np.uint64(0xD6E8FEB86659FD93) + words[at + k]
    return mix(h), offsets
