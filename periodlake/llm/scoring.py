"""Score texts with an n-gram language model learned from the corpus itself.

The model is a weighted backoff automaton: a state for each word, an arc for
each pair of words seen in training, and a failure arc from each state to the
single-word distribution.  It grows with the corpus, so no task holds it all.
Documents are tokenized into blocks of some megabytes; each block asks for
the corpus counts of just its own words and pairs, builds the part of the
automaton that its documents can reach, and walks every document once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlake.llm.common import mix, python_ready, read_table, stage, text_bytes, word_hashes

BLOCK_BYTES = 16 << 20
SHARD_TOKENS = 1 << 20  # corpus tokens for each shard of the counting step
END = np.uint64(0x0123456789ABCDEF)  # the token after the last word of each text
PRIORS = [10.0**k for k in range(7)]  # candidate weights of the single-word distribution


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents as token numbers, many to a row: each row's distinct words, and their order in the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            _, rows = text_bytes(batch.column("text"))
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(rows, rows[at] + BLOCK_BYTES, "right")) - 1)
                own = batch.slice(at, to - at)
                hashes, first = word_hashes(own.column("text"))
                tokens = np.insert(hashes, first[1:], END)
                ends = first[1:] + np.arange(1, len(first))
                words, index = np.unique(tokens, return_inverse=True)
                learn = own.column("learn").to_numpy(zero_copy_only=False).astype(bool)
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), pa.array([own.column("doc_id").to_pylist()], pa.list_(own.column("doc_id").type)),
                    pa.array([learn.tolist()]), pa.array([ends.astype("<i8").tobytes()]), pa.array([words.tobytes()]),
                    pa.array([index.astype("<i4").tobytes()]), pa.array([len(tokens)]),
                    pa.array([int(np.diff(ends, prepend=0)[learn].sum())]),
                ], ["block", "doc_id", "learn", "ends", "words", "index", "tokens", "learned"])
                number, at = number + 1, to

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "learn").mapInArrow(run, (
        f"block long, doc_id array<{kind}>, learn array<boolean>, ends binary, words binary, index binary, "
        "tokens long, learned long"))


class Block:
    """The token sequence of one row of ``_blocks``, with its distinct words and pairs."""

    def __init__(self, row: dict):
        self.ends = np.frombuffer(row["ends"], "<i8")
        self.words = np.frombuffer(row["words"], np.uint64)
        self.index = np.frombuffer(row["index"], "<i4")
        # A text begins in the state in which the one before it ended.
        before = np.concatenate([[np.searchsorted(self.words, END)], self.index[:-1]])
        hashes = mix(self.words[before] * np.uint64(0xD6E8FEB86659FD93) + self.words[self.index])
        self.pairs, where, self.pair = np.unique(hashes, return_index=True, return_inverse=True)
        self.state, self.word = before[where], self.index[where]
        self.learn = np.repeat(np.array(row["learn"], bool), np.diff(self.ends, prepend=0))


def _shards(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """First key of each of ``shards`` equal ranges of hashes, and where it falls in the sorted ``keys``."""
    firsts = np.arange(shards, dtype=np.uint64) * np.uint64(2**64 // shards)
    return firsts, np.append(np.searchsorted(keys, firsts), len(keys))


def _count(blocks: DataFrame, shards: int) -> DataFrame:
    """Corpus counts of the distinct words and pairs of each block, in the order of their hashes.

    Keys travel once, 48 bits each beyond those that their shard implies; hot
    words are one key per block.  ``known`` is the number of learned words in
    the shard.
    """
    drop = np.uint64(max(0, 16 - (shards.bit_length() - 1)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                for kind, (keys, index) in enumerate([(block.words, block.index), (block.pairs, block.pair)]):
                    counts = np.bincount(index[block.learn], minlength=len(keys)).astype("<u4")
                    firsts, cuts = _shards(keys, shards)
                    short = (keys - np.repeat(firsts, np.diff(cuts))) >> drop
                    short = short.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
                    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.arange(shards) + kind * shards), pa.array(np.full(shards, row["block"])),
                        pa.array([short[a:b].tobytes() for a, b in spans], pa.binary()),
                        pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
                    ], ["shard", "block", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, np.uint8).reshape(-1, 6) for k in table.column("keys").to_pylist()]
        keys = np.zeros((sum(map(len, parts)), 8), np.uint8)
        np.concatenate(parts, out=keys[:, :6])
        found, index = np.unique(keys.view("<u8").ravel(), return_inverse=True)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), "<u4")
        total = np.bincount(index, weights=counts, minlength=len(found)).astype("<i8")
        cuts = np.cumsum([0, *map(len, parts)])
        return pa.table({
            "shard": table.column("shard"), "block": table.column("block"),
            "counts": pa.array([total[index[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
            "known": pa.array(np.full(len(parts), np.count_nonzero(total))),
        })

    asked = blocks.select("block", "learn", "ends", "words", "index").mapInArrow(
        ask, "shard long, block long, keys binary, counts binary")
    return asked.groupBy("shard").applyInArrow(answer, "shard long, block long, counts binary, known long")


def _walk(row: dict, words: np.ndarray, pairs: np.ndarray, tokens: int, known: int) -> dict[str, np.ndarray]:
    """Sums of log10 probabilities over each text of a block.

    ``words`` and ``pairs`` are corpus counts.  The weight of an arc is that
    of (pair count + prior * word probability) / (state count + prior); with a
    pair count of 0 this is the failure arc followed by the word's own arc.
    """
    block = Block(row)
    starts = np.concatenate([[0], block.ends[:-1]])

    def along(weights: np.ndarray, index: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[index], starts)

    out = {
        "n_tokens": np.diff(block.ends, prepend=0), "n_known": along((words > 0).astype(np.int64), block.index),
        "base_score": along(np.log10((words + 1) / (tokens + known + 1)), block.index),
    }
    state, word = words[block.state], words[block.word]
    share = (word + 1) / (tokens + known + 1)
    # For the choice of the prior: training tokens scored as if each had not been seen itself.
    share_unseen = np.maximum(word, 1) / (tokens + known)
    seen = np.bincount(block.pair[block.learn], minlength=len(pairs))
    for k, prior in enumerate(PRIORS):
        out[f"score_{k}"] = along(np.log10((pairs + prior * share) / (state + prior)), block.pair)
        unseen = (np.maximum(pairs - 1, 0) + prior * share_unseen) / (np.maximum(state - 1, 0) + prior)
        out[f"unseen_{k}"] = np.zeros(len(starts))
        out[f"unseen_{k}"][0] = (seen * np.log10(unseen)).sum()
    return out


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every whole text of ``docs`` (doc_id, text), learned from the rows where ``learn`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (those seen in
    training), train_tokens, base_score (single words, add-one) and score (the
    automaton).  A null or empty text is its end alone.  Repeated rows count
    and are scored each; other columns are ignored.
    """
    python_ready(docs.sparkSession)
    blocks = stage(_blocks(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))), "token-blocks")
    size = blocks.agg(F.sum("tokens").alias("all"), F.sum("learned").alias("learned")).first()
    tokens = size["learned"] or 0
    shards = 2 + (size["all"] or 0) // SHARD_TOKENS
    counts = stage(_count(blocks, shards), "token-counts")
    known = counts.where(F.col("shard") < shards).groupBy("shard").agg(F.max("known").alias("n")).agg(F.sum("n")).first()[0] or 0

    def walk(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        right = right.sort_by("shard")
        found = [np.frombuffer(c, "<i8") for c in right.column("counts").to_pylist()]
        sums = _walk(row, np.concatenate(found[:shards]), np.concatenate(found[shards:]), tokens, known)
        return pa.table({"doc_id": left.column("doc_id").combine_chunks().flatten(), **sums})

    sums = ["n_tokens long", "n_known long", "base_score double"]
    for k in range(len(PRIORS)):
        sums += [f"score_{k} double", f"unseen_{k} double"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    walked = stage(blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        walk, ", ".join([f"doc_id {kind}", *sums])), "text-scores")
    fits = walked.agg(*[F.sum(f"unseen_{k}") for k in range(len(PRIORS))]).first()
    best = max(range(len(PRIORS)), key=lambda k: fits[k] or 0.0)
    return walked.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
                         F.col(f"score_{best}").alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
