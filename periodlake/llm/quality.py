"""Keep documents whose wording is closer to trusted text than to the raw corpus.

Words and word pairs are hashed into a fixed number of buckets.  Two
multinomials over the buckets, one of trusted documents and one of the whole
corpus, give each document a log-likelihood ratio per n-gram.  Documents that
are too short, too repetitive or score below the threshold are rejected.  Toxic
documents are often well written, so they are told apart by single words that
labelled toxic documents use and labelled clean ones do not.  Everything is
DataFrame expressions; only counts per bucket and per word are aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlake.llm.common import read_table

BUCKETS = 1 << 14
SMOOTHING = 1.0
THRESHOLD = -0.07  # least log-likelihood ratio per n-gram, in nats
TRUSTED_ROWS = 20_000  # trusted documents that the target multinomial is fitted on, at most
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
MIN_TOXIC_DOCS = 5  # labelled toxic documents that a toxic word stands in, at least
BROADCAST_LABELS = 4_000_000  # up to so many labels travel to the texts, not the texts to them
TOXIC_RATIO = 50  # how much more often it stands in toxic documents than in clean ones, at least
_SPACES = " \t\n\x0b\x0c\r"


def _has_word(text: Column) -> Column:
    return F.length(F.btrim(text, F.lit(_SPACES))) > 0


def _joined(hashes: str, step: int) -> Column:
    """Hash of each element with the one ``step`` places on; the last ``step`` have no partner."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``words`` of ``text`` (runs of characters other than space and 0x09-0x0D; null: none), and the
    hashes of the words and of the ``pairs`` that begin at each.

    Each step is a column of its own, so that Spark computes each array once.
    """
    split = F.split(F.btrim("text", F.lit(_SPACES)), "[\\x20\\x09-\\x0D]+")
    words = F.when(_has_word(F.col("text")), split).otherwise(F.array().cast("array<string>"))
    docs = docs.withColumn("words", words).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return docs.withColumn("pairs", _joined("hashes", 1))


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of eight words found twice or more in the text.

    Windows are compared by hash, made of two windows of four, those of two
    pairs.  Sorted with their positions, repeated ones are neighbours; each
    covers its words up to the next repeated window.
    """
    docs = docs.withColumn("fours", _joined("pairs", 2)).withColumn("eights", _joined("fours", 4))
    docs = docs.withColumn("windows", F.slice("eights", 1, F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(0))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ranked = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    docs = docs.withColumn("ranked", F.when(repeats, ranked))

    def same(i: Column, k: int) -> Column:
        return F.coalesce(F.get("ranked", i)["hash"] == F.get("ranked", i + k)["hash"], F.lit(False))

    repeated = F.filter(F.transform("ranked", lambda x, i: F.when(same(i, -1) | same(i, 1), x["at"])), lambda x: x.isNotNull())
    docs = docs.withColumn("repeated", F.when(F.col("ranked").isNotNull(), F.sort_array(repeated)))
    gaps = F.transform("repeated", lambda at, i: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get("repeated", i + 1) - at, F.lit(WINDOW_WORDS))))
    covered = F.aggregate(gaps, F.lit(0), lambda s, n: s + n)
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "fours", "eights", "windows", "ranked", "repeated")


def with_rules(docs: DataFrame) -> DataFrame:
    """Add the plain counts of each text and ``base_failed``."""
    text = F.coalesce("text", F.lit(""))
    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))
    docs = with_repeats(docs).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": symbols.cast("long"),
        "lines": F.filter(F.split(text, "\n"), _has_word),
    })
    return docs.withColumns({
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    }).drop("lines")


def with_buckets(docs: DataFrame) -> DataFrame:
    """Add ``buckets``: those of each word and of each pair of neighbouring words."""
    pairs = F.slice("pairs", 1, F.greatest(F.size("words") - 1, F.lit(0)))
    return docs.withColumn("buckets", F.transform(
        F.concat("hashes", pairs), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")))


def fit_ratio(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each bucket: trusted documents against all of ``docs``.

    ``trusted`` holds the doc_id of trusted documents, of which at most
    ``TRUSTED_ROWS``, chosen by hash, are used; the raw side counts every
    document.  At most ``BUCKETS`` rows reach the driver.
    """
    chosen = trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
    marks = F.broadcast(chosen.limit(TRUSTED_ROWS).withColumn("trusted", F.lit(1)))
    grams = with_buckets(with_words(docs.select("doc_id", "text"))).join(marks, "doc_id", "left")
    # explode() would filter by the size of the buckets first, and so compute them twice.
    counts = grams.select("trusted", F.explode_outer("buckets").alias("bucket")).groupBy("bucket").agg(
        F.count("trusted").alias("target"), F.count("*").alias("raw"))
    table = np.full((2, BUCKETS), SMOOTHING)
    for r in counts.where("bucket is not null").collect():
        table[:, r["bucket"]] += r["target"], r["raw"]
    if table[0].sum() == SMOOTHING * BUCKETS:
        return np.zeros(BUCKETS)  # nothing is trusted: no evidence against any document
    return np.log(table[0] / table[0].sum()) - np.log(table[1] / table[1].sum())


def _letters_only(text: Column) -> Column:
    """Lower-case runs of letters, so that an insult counts with any capitals and punctuation."""
    return F.split(F.lower(text), "[^\\p{L}]+")


def fit_toxic_words(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Words that mark toxic documents, learned from every labelled one (``labels``: doc_id, toxic)."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, clean = labels.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)).first()
    labels = F.broadcast(labels) if toxic + clean <= BROADCAST_LABELS else labels
    words = docs.select("doc_id", "text").join(labels, "doc_id").select(
        "toxic", F.explode_outer(F.array_distinct(_letters_only(F.col("text")))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") != 1).alias("good"))
    marks = counts.where((F.col("word") != "") & (F.col("bad") >= MIN_TOXIC_DOCS)
                         & (F.col("bad") * float(clean) >= F.col("good") * float(TOXIC_RATIO * toxic)))
    return sorted(r["word"] for r in marks.select("word").collect())


def _judged(docs: DataFrame, ratio: np.ndarray, threshold: float, toxic_words: Sequence[str]) -> DataFrame:
    """``docs`` with its counts, score and verdicts; it has no column of those names."""
    weights = F.expr("cast(split('" + ",".join(f"{x:.4f}" for x in ratio) + "', ',') as array<double>)")
    total = F.aggregate("buckets", F.lit(0.0), lambda s, b: s + F.get(weights, b))
    toxic = F.arrays_overlap(_letters_only(F.col("text")), F.split(F.lit(" ".join(toxic_words)), " ")) if toxic_words else F.lit(False)
    docs = with_buckets(with_rules(with_words(docs)))
    # A filter on the verdict must not move below the arrays: Spark would compute them anew
    # for each element.  It never moves below a row number.
    docs = docs.withColumns({
        "score": F.when(F.col("n_words") > 0, total / F.size("buckets")),
        "toxic": F.coalesce(toxic, F.lit(False)), "row": F.monotonically_increasing_id()})
    good = ~F.col("base_failed") & (F.col("score") >= threshold) & (F.col("row") >= 0)
    return docs.withColumn("kept", F.coalesce(good, F.lit(False)))


def judge_quality(docs: DataFrame, ratio: np.ndarray, threshold: float = THRESHOLD, toxic_words: Sequence[str] = ()) -> DataFrame:
    """Counts, score and verdicts of every whole text of ``docs`` (doc_id, text); other columns are ignored.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score (mean ratio of its n-grams; null
    without words), kept (by its wording alone) and toxic (it holds one of
    ``toxic_words``).  A null text has no words and is rejected.  Repeated
    rows are judged alike.
    """
    return _judged(docs.select("doc_id", "text"), ratio, threshold, toxic_words).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept", "toxic")


def keep_good(docs: DataFrame, ratio: np.ndarray, threshold: float = THRESHOLD, toxic_words: Sequence[str] = ()) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps and does not find toxic, with all their columns."""
    whole = docs.select("text", F.struct("*").alias("document"))
    return _judged(whole, ratio, threshold, toxic_words).where("kept and not toxic").select("document.*")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return read_table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of every document, against the labelled ones."""
    docs = read_table(spark, folder, "documents")
    toxic_words = fit_toxic_words(docs, read_table(spark, folder, "labels"))
    return judge_quality(docs, fit_ratio(docs, trusted_documents(spark, folder)), toxic_words=toxic_words)
