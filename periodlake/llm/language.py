"""Identify the languages of texts, span by span.

Letters are scored by how typical their three-letter neighbourhood is of each
language.  The script of a word narrows its candidates, and a Viterbi walk
over the word scores, with a penalty for switching, labels spans of
mixed-language text.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlake.llm.common import python_ready, read_table

SWITCH_PENALTY = 12.0
SAMPLE_ROWS = 20_000  # labelled documents per language that the model is fitted on, about
BUCKETS = 1 << 16
SMOOTHING = 0.5

# First code point of ranges that one script uses; a range ends where the next begins.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"),
    (0xFB50, "arabic"), (0xFE00, "other"), (0xFF21, "latin"), (0xFF66, "kana"), (0x10000, "other"), (0x20000, "han"),
]
_SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@cache
def _letter_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: its script's number, or -1 if it is no letter; its lower-case form; whether it only marks others."""
    starts = np.array([at for at, _ in SCRIPTS])
    names = np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.int8)
    points = np.arange(sys.maxunicode + 1)
    script = names[np.searchsorted(starts, points, "right") - 1]
    kind = np.fromiter(("LM".find(unicodedata.category(chr(i))[0]) for i in points), np.int8, len(points))
    lower = points.astype(np.uint32)
    for i in range(0x10000):
        if len(low := chr(i).lower()) == 1:
            lower[i] = ord(low)
    return np.where(kind >= 0, script, -1).astype(np.int8), lower, kind == 1


class Letters:
    """The words (runs of letters of one script) of a batch of texts, and the bucket of each letter's trigram."""

    def __init__(self, texts: list[str]):
        script_of, lower, marks = _letter_tables()
        # A line break between texts keeps their words apart.
        points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        script, mark = script_of[points], marks[points]
        # A mark belongs to a word only if a letter bears it; on a symbol or a digit it is none.
        bearer = np.maximum.accumulate(np.where(mark, 0, np.arange(len(points))))
        script = np.where(mark & (mark[bearer] | (script[bearer] < 0)), -1, script)
        self.rows = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        change = np.flatnonzero(np.diff(script, prepend=-1, append=-1))
        begin = change[:-1] if len(change) else change
        keep = script[begin] >= 0
        self.starts, self.ends = begin[keep], change[1:][keep] if len(change) else change
        self.script = script[self.starts]
        self.first = np.searchsorted(self.starts, self.rows)
        letters = np.where(script >= 0, lower[points], 0x20).astype(np.uint32)
        padded = np.concatenate([[0x20], letters, [0x20]]).astype(np.uint32)
        mixed = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1]) * np.uint32(0x85EBCA6B) + padded[2:]
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35)
        self.buckets = mixed >> np.uint32(16)
        self.is_letter = script >= 0


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Learn from ``labelled`` (text, lang): languages, log-probability of each bucket, scripts of each.

    Fitted on about ``sample_rows`` whole documents per language, chosen by a
    hash of their text.  The model has a fixed number of buckets per language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    langs = sorted(counts)
    if not langs:
        return [], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(_SCRIPT_NAMES), 0), bool)
    share = F.lit(1.0)
    for lang, n in counts.items():
        if n > sample_rows:
            share = F.when(F.col("lang") == lang, sample_rows / n).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    number = {lang: i for i, lang in enumerate(langs)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((len(langs), BUCKETS), np.int64)
        scripts = np.zeros((len(langs), len(_SCRIPT_NAMES)), np.int64)
        for batch in batches:
            texts, own = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for lang in set(own):
                x = Letters([t for t, k in zip(texts, own, strict=True) if k == lang])
                grams[number[lang]] += np.bincount(x.buckets[x.is_letter], minlength=BUCKETS)
                scripts[number[lang]] += np.bincount(x.script, minlength=len(_SCRIPT_NAMES))
        both = np.concatenate([grams, scripts], axis=1)
        i, k = np.nonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(k), pa.array(both[i, k])], ["i", "k", "n"])

    table = sample.mapInArrow(count, "i long, k long, n long").groupBy("i", "k").agg(F.sum("n").alias("n")).toPandas()
    both = np.zeros((len(langs), BUCKETS + len(_SCRIPT_NAMES)))
    both[table["i"].to_numpy(), table["k"].to_numpy()] = table["n"].to_numpy()
    grams, scripts = both[:, :BUCKETS] + SMOOTHING, both[:, BUCKETS:]
    weights = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32).T
    # A script belongs to a language if at least one word in a hundred is written in it.
    return langs, np.ascontiguousarray(weights), (scripts >= 0.01 * scripts.sum(axis=1, keepdims=True)).T & (scripts.T > 0)


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of each word for texts whose words are ``scores[first[i]:first[i + 1]]``.

    All texts advance together, longest first, one word a step.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    labels = np.zeros(len(scores), np.int16)
    if not len(scores):
        return labels
    came = np.zeros(scores.shape, np.int16)
    best = np.zeros((len(sizes), scores.shape[1]), np.float32)
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), "right")
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(active):
        now, top = best[:n], best[:n].argmax(axis=1)
        switched = now[np.arange(n), top] - penalty
        stay = now >= switched[:, None]
        at = begin[:n] + t
        came[at] = np.where(stay, own, top[:, None].astype(np.int16))
        best[:n] = np.where(stay, now, switched[:, None]) + scores[at]
    state = best.argmax(axis=1).astype(np.int16)
    for t in range(len(active) - 1, -1, -1):
        at = begin[: active[t]] + t
        labels[at] = state[: active[t]]
        state[: active[t]] = came[at, state[: active[t]]]
    return labels


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The labels of ``viterbi``, walking only the texts that may switch language.

    The label that is best for a whole text stays so if no stretch of words
    favours another by more than half the penalty: other paths have at least
    one switch for every two of their stretches.
    """
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=np.float64)])
    main = (sums[first[1:]] - sums[first[:-1]]).argmax(axis=1)
    own = scores - scores[np.arange(len(row)), main[row]][:, None]
    gain = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(own, axis=0, dtype=np.float64)])
    # Each text starts far below the one before, so that a running minimum starts anew with it.
    drop = (np.ptp(gain) + 1) * row[:, None]
    before = np.minimum.accumulate(gain[:-1] - drop, axis=0)
    mixed = np.zeros(len(first) - 1, bool)
    mixed[row[(gain[1:] - drop - before > penalty / 2).any(axis=1)]] = True
    labels = main[row].astype(np.int16)
    if mixed.any():
        words = mixed[row]
        labels[words] = viterbi(scores[words], np.concatenate([[0], np.cumsum(np.diff(first)[mixed])]), penalty)
    return labels


def identify(docs: DataFrame, model: tuple, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Languages of every whole text of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred (the language of most letters; ``und`` without
    any letter or model), score (its share of the letters, times how sure its
    words are of it), and spans (start, end, lang) in characters.  Texts of
    any length are walked to their end; repeated rows are labelled alike.
    """
    python_ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS rows by language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in _parts(texts):
                keys = batch.column("doc_id").slice(part.start, part.stop - part.start)
                found = _label([t or "" for t in texts[part]], *shared.value, penalty)
                yield pa.RecordBatch.from_pandas(found, _FOUND, preserve_index=False).add_column(0, "doc_id", keys)

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
              "spans array<struct<start:long,end:long,lang:string>>")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


_FOUND = pa.schema([
    ("lang_pred", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])))])


def _parts(texts: list[str | None], size: int = 4_000_000) -> Iterator[slice]:
    """Slices of about ``size`` characters, so that memory does not follow the batch."""
    begin = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= size:
            yield slice(begin, i + 1)
            begin, total = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def _label(texts: list[str], langs: list[str], weights: np.ndarray, scripts: np.ndarray, penalty: float) -> pd.DataFrame:
    x = Letters(texts)
    n, k = len(texts), len(langs)
    if not k or not len(x.starts):
        return pd.DataFrame({"lang_pred": ["und"] * n, "score": np.zeros(n), "spans": [[] for _ in range(n)]})
    bounds = np.stack([x.starts, x.ends], axis=1).ravel()
    gathered = np.concatenate([weights[x.buckets], np.zeros((1, k), np.float32)])
    scores = np.add.reduceat(gathered, bounds, axis=0)[::2]
    allowed = scripts[x.script]
    scores = np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, scores.min() - 50)
    labels = label_words(scores, x.first, penalty)

    sizes, row = x.ends - x.starts, np.repeat(np.arange(n), np.diff(x.first))
    letters = np.bincount(row * k + labels, weights=sizes, minlength=n * k).reshape(n, k)
    top, total = letters.argmax(axis=1), letters.sum(axis=1)
    # Sureness: the chosen language against the others over the words it was given, per word at most 1.
    best = np.where(labels == top[row], 1.0, 0.0)
    odds = np.exp(np.clip(scores - scores[np.arange(len(row)), top[row]][:, None], -30, 30)).sum(axis=1)
    sure = np.bincount(row, weights=best * sizes / odds, minlength=n) / np.maximum(total, 1)
    share = letters[np.arange(n), top] / np.maximum(total, 1)

    new = np.ones(len(labels), bool)
    new[1:] = (labels[1:] != labels[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(labels)) - 1
    spans: list[list[dict]] = [[] for _ in range(n)]
    for b, e in zip(begin, end, strict=True):
        base = x.rows[row[b]]
        spans[row[b]].append({"start": int(x.starts[b] - base), "end": int(x.ends[e] - base), "lang": langs[labels[b]]})
    return pd.DataFrame({
        "lang_pred": [langs[t] if m else "und" for t, m in zip(top, total, strict=True)],
        "score": np.sqrt(share * np.minimum(sure, 1)),
        "spans": spans,
    })


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    model = fit(docs.where("not held_out"))
    return identify(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "lang_pred", "score", "spans")
