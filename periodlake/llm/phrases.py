"""Collocations: phrases of two or three words that occur together more than their parts would suggest.

Counts are kept in stripes: each pair of words has one counter of the words
that follow it.  Stripes of the same pair are merged element by element, and
the merged one gives the pair's count (its sum), its extensions (its entries)
and whether one of them makes the pair redundant (its greatest entry).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodlake.llm.common import LOWER, folded_hashes, mix, python_ready, read_table, stage, text_bytes, word_spans

BATCH_BYTES = 8 << 20
SPELL_BYTES = 2 << 20
SHARD_WORDS = 1 << 20
WIDE_STRIPE = 1 << 14  # a stripe with more next words than this is dealt out by next word
LEAST = 10

# Pieces end at .,;:!? and at line breaks; within them, spaces and tabs part the words.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
PARTING = BREAK.copy()
PARTING[[0x20, 0x09]] = True

# Numbers that stand for no word: none (or the end of the piece), and the sum of entries that are elsewhere.
NONE, ELSEWHERE = np.uint64(0), np.uint64(1)


def piece_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, start, end and hash of each word, and whether the next word follows in the same piece."""
    raw, rows = text_bytes(texts)
    starts, ends, first = word_spans(raw, rows, PARTING)
    words = np.maximum(folded_hashes(raw, starts, ends), np.uint64(2))
    breaks = np.concatenate([np.zeros(1, np.int32), np.cumsum(BREAK[raw], dtype=np.int32)])
    follows = np.zeros(len(words), bool)
    follows[:-1] = breaks[starts[1:]] == breaks[ends[:-1]]
    last = first[1:][np.diff(first) > 0] - 1
    follows[last] = False
    return raw, starts, ends, words, follows


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(0x9FB21C651E98DF25) + b)


def merged(a: np.ndarray, b: np.ndarray, c: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Entries (a, b, c) with their counts summed, stripe by stripe, and where each stripe starts."""
    pair = _pair(a, b)
    order = np.lexsort([c, pair])
    pair, c = pair[order], c[order]
    new = np.ones(len(order), bool)
    new[1:] = (pair[1:] != pair[:-1]) | (c[1:] != c[:-1])
    at = np.flatnonzero(new)
    pair, c = pair[at], c[at]
    n = np.add.reduceat(n[order], at) if len(at) else n[:0]
    stripe = np.ones(len(at), bool)
    stripe[1:] = pair[1:] != pair[:-1]
    return a[order[at]], b[order[at]], c, n, pair, np.flatnonzero(stripe)


def stripes(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Merged entries of some texts: single words as (word, none, none), others as (word, next, next but one)."""
    _, _, _, words, follows = piece_words(texts)
    ones, times = np.unique(words, return_counts=True)
    a, b, c = words[:-1][follows[:-1]], words[1:][follows[:-1]], np.append(words[2:], NONE)[: max(len(words) - 1, 0)]
    c = np.where(follows[1:], c, NONE)[follows[:-1]]
    nothing = np.zeros(len(ones), np.uint64)
    return merged(np.concatenate([ones, a]), np.concatenate([nothing, b]), np.concatenate([nothing, c]),
                  np.concatenate([times, np.ones(len(a), np.int64)]))


def _planes(x: np.ndarray) -> bytes:
    """Bytes of numbers by place, so that equal high bytes lie together and compress."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def _numbers(packed: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(size, -1).T).view(kind).ravel() for p in packed]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _dealt(entries: tuple[np.ndarray, ...], shards: int, wide: int) -> Iterator[tuple]:
    """Packed entries by shard.  A stripe stays whole, but for a wide one, of which only the sum does."""
    a, b, c, n, pair, begins = entries
    sizes = np.diff(np.append(begins, len(a)))
    large = np.repeat(sizes > wide, sizes)
    width = np.uint64(min(2**64 // shards + 1, 2**64 - 1))
    at = np.flatnonzero(sizes > wide)
    sums = np.add.reduceat(n, begins)[at] if len(at) else n[:0]
    stay = (np.concatenate([a[~large], a[begins[at]]]), np.concatenate([b[~large], b[begins[at]]]),
            np.concatenate([c[~large], np.full(len(at), ELSEWHERE)]), np.concatenate([n[~large], sums]),
            np.concatenate([pair[~large], pair[begins[at]]]))
    for apart, (x, y, z, count, place) in ((False, stay), (True, (a[large], b[large], c[large], n[large], mix(pair[large] ^ c[large])))):
        shard = (place // width).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
        for s, e in zip(cuts[:-1], cuts[1:], strict=True):
            p = order[s:e]
            head = np.ones(len(p), bool)
            head[1:] = place[p][1:] != place[p][:-1]
            lengths = np.diff(np.append(np.flatnonzero(head), len(p))).astype(np.uint32)
            yield int(shard[p[0]]), apart, _planes(x[p][head]), _planes(y[p][head]), _planes(lengths), _planes(z[p]), _planes(count[p].astype(np.uint32))


def _frequent(table: pa.Table, least: int) -> pa.Table:
    """Counts of one shard: words, pairs and triples that are frequent, and the parts of those counted elsewhere too."""
    lengths = _numbers(table["lengths"].to_pylist(), np.uint32)
    a, b = (np.repeat(_numbers(table[x].to_pylist(), np.uint64), lengths) for x in "ab")
    c, n = _numbers(table["c"].to_pylist(), np.uint64), _numbers(table["n"].to_pylist(), np.uint32).astype(np.int64)
    if table["apart"][0].as_py():
        a, b, c, n, _, _ = merged(a, b, c, n)
        keep = c != NONE
        return _counts(a[keep], b[keep], c[keep], n[keep])
    a, b, c, n, _, begins = merged(a, b, c, n)
    if not len(a):
        return _counts(a, b, c, n)
    sizes = np.diff(np.append(begins, len(a)))
    sums = np.add.reduceat(n, begins)
    partial = np.repeat(np.logical_or.reduceat(c == ELSEWHERE, begins), sizes)
    triple = (c > ELSEWHERE) & ((n >= least) | partial)
    whole = begins[sums >= least]
    total = sums[b[begins] == NONE].sum()
    none = np.zeros(1, np.uint64)
    return _counts(*(np.concatenate(x) for x in (
        (a[triple], a[whole], none), (b[triple], b[whole], none), (c[triple], np.zeros(len(whole), np.uint64), none),
        (n[triple], sums[sums >= least], [total]))))


def _counts(a: np.ndarray, b: np.ndarray, c: np.ndarray, n: np.ndarray) -> pa.Table:
    return pa.table({**{k: pa.array(v.view(np.int64)) for k, v in zip("abc", (a, b, c), strict=True)}, "n": pa.array(n.astype(np.int64))})


def _sized(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Batches of about ``size`` bytes, but of one text at least."""
    for batch in batches:
        step = max(1, int(len(batch) * size / max(batch.nbytes, 1)))
        for at in range(0, len(batch), step):
            yield batch.slice(at, step)


def count_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, a, b, c, n): how often word a, pair a b and triple a b c occur, where at least ``least`` times.

    Words are hashes and absent ones 0; the row of a lang without any word has
    its number of words.
    """
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(total // (6 * SHARD_WORDS)) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sized(batches, BATCH_BYTES):
            for lang in batch.column("lang").unique():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                rows = [(lang.as_py(), *row) for row in _dealt(stripes(texts), shards, WIDE_STRIPE)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                     ["lang", "shard", "apart", "a", "b", "lengths", "c", "n"])

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        found = _frequent(table, least)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    dealt = docs.select("lang", "text").mapInArrow(
        deal, "lang string, shard long, apart boolean, a binary, b binary, lengths binary, c binary, n binary")
    counts = dealt.groupBy("lang", "shard", "apart").applyInArrow(merge, "lang string, a long, b long, c long, n long")
    return counts.groupBy("lang", "a", "b", "c").agg(F.sum("n").alias("n")).where(f"n >= {least} or a = 0")


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST, redundant: int = 50) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (text, lang), by how firmly their parts belong together.

    A phrase is two or three words of one piece of text, found at least
    ``least`` times.  Cut in two, its count a and those of its parts l and r
    give floor(1000000 * a * a / (l * r)); the weakest cut counts, the first one
    on a tie.  A pair is dropped if a frequent triple around it has at least
    ``redundant`` percent of its count.  Order: score, then a, then the phrase.

    Columns: lang, rank, phrase, a, l, r, n (words of the language) and score.
    A null text is empty and a null lang ``und``; repeated rows count each
    time, texts of any length are read whole, other columns play no part, and
    an empty table has no rows.
    """
    spark = docs.sparkSession
    python_ready(spark)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stage(count_phrases(docs, least), "phrase-counts")
    words = counts.where("a <> 0 and b = 0").select("lang", "a", "n")
    pairs = counts.where("b <> 0 and c = 0").select("lang", "a", "b", "n")
    triples = counts.where("c <> 0").select("lang", "a", "b", "c", "n")

    def with_count(phrases: DataFrame, of: DataFrame, name: str, *parts: str) -> DataFrame:
        """``phrases`` with the count of the given part of each, which is at least as frequent."""
        keys = [F.col(k).alias(p) for k, p in zip("ab", parts, strict=False)]
        return phrases.join(of.select("lang", *keys, F.col("n").alias(name)), ["lang", *parts])

    around = triples.select("lang", "a", "b", "n").union(triples.select("lang", "b", "c", "n")).groupBy("lang", "a", "b").agg(
        F.max("n").alias("longer"))
    two = pairs.join(around, ["lang", "a", "b"], "left").where(f"longer is null or 100 * longer < {redundant} * n")
    two = with_count(with_count(two, words, "l", "a"), words, "r", "b").select("lang", "a", "b", F.lit(0).cast("long").alias("c"), "n", "l", "r")
    three = with_count(with_count(triples, words, "l1", "a"), pairs, "r1", "b", "c")
    three = with_count(with_count(three, pairs, "l2", "a", "b"), words, "r2", "c")

    def score(left: str, right: str) -> F.Column:
        wide = "cast({} as decimal(19, 0))".format
        return F.expr(f"(cast(1000000 as decimal(7, 0)) * ({wide('n')} * {wide('n')})) div ({wide(left)} * {wide(right)})")

    first = score("l1", "r1") <= score("l2", "r2")
    three = three.select("lang", "a", "b", "c", "n", F.when(first, F.col("l1")).otherwise(F.col("l2")).alias("l"),
                         F.when(first, F.col("r1")).otherwise(F.col("r2")).alias("r"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    # Phrases tied with the last one stay until their words are known.
    chosen = two.unionByName(three).withColumn("score", score("l", "r")).withColumn("place", F.rank().over(best)).where(
        F.col("place") <= top).drop("place")
    chosen = stage(chosen, "phrases")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash and letters of the different words of each batch."""
        for batch in _sized(batches, SPELL_BYTES):
            raw, starts, ends, hashes, _ = piece_words(batch.column("text"))
            ids, at = np.unique(hashes, return_index=True)
            lengths = ends[at] - starts[at]
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            letters = LOWER[raw[np.arange(offsets[-1]) + np.repeat(starts[at] - offsets[:-1], lengths)]]
            spelt = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets), pa.py_buffer(letters))
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), spelt.cast(pa.string())], ["id", "word"])

    needed = chosen.select(F.explode(F.array("a", "b", "c")).alias("id")).where("id <> 0").distinct()
    letters = stage(docs.select("text").mapInArrow(spell, "id long, word string").join(needed, "id", "left_semi").distinct(), "phrase-words")
    for part in "abc":
        chosen = chosen.join(letters.select(F.col("id").alias(part), F.col("word").alias(f"word_{part}")), part, "left")
    phrase = F.concat_ws(" ", "word_a", "word_b", "word_c")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("a = 0").select("lang", F.col("n").alias("all"))
    return chosen.join(totals, "lang").select("lang", phrase.alias("phrase"), F.col("n").alias("a"), "l", "r", F.col("all").alias("n"), "score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
