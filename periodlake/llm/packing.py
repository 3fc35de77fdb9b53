"""Pack tokenized documents into training sequences of fixed length.

The plan is made over the histogram of piece lengths, not over documents:
best-fit decreasing places all pieces of one length at once, so planning
costs the same for a thousand or a trillion documents.  Each piece then takes
the planned slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodlake.llm.common import python_ready, read_table, stage

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
CACHED_WORDS = 1_000_000

# Pieces that the tokenizer's own pattern makes of a word in lower-case ASCII.
_ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


class WordTokenizer(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The vocabulary drops white space and never merges across it, so a text's
    ids are those of its words in order.  Words repeat; their ids are kept for
    up to ``CACHED_WORDS`` words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if "<|" in text:  # may spell a special token, which only the whole tokenizer finds
            out = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        elif text.isascii() and text.isprintable():
            out = b"".join([self._piece(p) for p in _ASCII_PIECES.findall(text.lower())])
        else:
            plain = self.tokenizer.normalizer.normalize_str(text)
            out = b"".join([self._piece(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)])
        if len(self) < CACHED_WORDS:
            self[word] = out
        return out

    def _piece(self, piece: str) -> bytes:
        if (out := self.pieces.get(piece)) is None:
            out = np.array([t.id for t in self.model.tokenize(piece)], "<u4").tobytes()
            if len(self.pieces) < CACHED_WORDS // 2:
                self.pieces[piece] = out
        return out

    def encode(self, text: bytes) -> bytes:
        """Ids of a text; ``bytes.split`` cuts at ASCII white space only."""
        return b"".join(map(self.__getitem__, text.split()))


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut what is longer than a sequence.

    Each document is its ids followed by one separator id.  One row per piece:
    doc_id, piece, start, length, ids (little-endian 32-bit), and ``part`` and
    ``nth``: the task that wrote it and its rank among that task's pieces of
    the same length.
    """
    end, step = np.array([SEPARATOR_ID], "<u4").tobytes(), 4 * sequence_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, seen = _tokenizer(tokenizer_path), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            keys = batch.column("doc_id")
            texts = batch.column("text").cast(pa.binary())
            rows, size = [], 0
            for i in range(len(texts)):
                ids = tokenizer.encode(texts[i].as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    own = ids[at : at + step]
                    n = len(own) // 4
                    rows.append((i, piece, at // 4, n, own, part, seen[n]))
                    seen[n] += 1
                    size += len(own)
                if size > 1 << 24:
                    yield _piece_batch(keys, rows)
                    rows, size = [], 0
            if rows:
                yield _piece_batch(keys, rows)

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
              "ids binary, part int, nth long")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _piece_batch(keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    i, piece, start, length, ids, part, nth = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [keys.take(pa.array(i)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
         pa.array(ids, pa.binary()), pa.array(part, pa.int32()), pa.array(nth, pa.int64())],
        ["doc_id", "piece", "start", "length", "ids", "part", "nth"])


def plan_best_fit(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit decreasing over counts of lengths.

    Returns runs of slots: pieces of ``length`` with ranks from ``rank`` on
    take sequences ``sequence``, ``sequence + 1``, ... at ``offset``.  Open
    sequences are kept as ranges by free space, and each length meets each
    free space once, so the plan's size depends on ``capacity`` alone.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    runs: list[tuple[int, int, int, int]] = []
    opened = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            space = min((s for s, ranges in free.items() if s >= length and ranges), default=None)
            if space is None:
                # Open as many sequences as the rest of this length fills.
                n = -(-left // (capacity // length))
                free[capacity].append((opened, n))
                opened, space = opened + n, capacity
            first, n = free[space].pop()
            each = min(space // length, -(-left // n))
            full = min(n, left // each)
            if full < n:
                free[space].append((first + full, n - full))
            for k in range(each):
                runs.append((length, rank + k * full, first, capacity - space + k * length))
            rank, left = rank + each * full, left - each * full
            if rest := space - each * length:
                free[rest].append((first, full))
    plan = pd.DataFrame(runs, columns=["length", "rank", "sequence", "offset"], dtype="int64")
    return plan.sort_values(["length", "rank"], ignore_index=True)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = True
) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``sequence_tokens`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, ids
    (only ``with_ids``), sequence_id, offset.  A null or empty text is one separator token.  Rows
    that repeat, and rows without an id, are packed like any other.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    python_ready(spark)
    pieces = stage(tokenize_pieces(docs, tokenizer_path, sequence_tokens).withColumn("ids_crc32", F.crc32("ids")),
                   "token-pieces")
    counts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    # At most one row per possible length reaches the driver.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_best_fit(histogram, sequence_tokens)
    shift = 48
    keys = (plan["length"].to_numpy() << shift) + plan["rank"].to_numpy()
    sequence, offset, rank = (plan[c].to_numpy() for c in ("sequence", "offset", "rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, own = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = np.searchsorted(keys, (length << shift) + own, "right") - 1
            batch = batch.drop_columns(["rank"])
            yield batch.append_column("sequence_id", pa.array(sequence[run] + own - rank[run])).append_column(
                "offset", pa.array(offset[run]))

    ranked = pieces.join(firsts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, (F.col("first") + F.col("nth")).alias("rank"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(place, schema + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into 2048-token sequences: where each piece lies, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path, with_ids=False)
