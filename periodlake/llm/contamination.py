"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, capitalised words and units become
typed slots.  Windows of template words are joined by hash with those of the
benchmark, and a match counts only if its slots map one to one, so that
"Ann has 3 kg, Ann sells 2 kg" matches "Bob has 5 lb, Bob sells 4 lb" but not
"Bob has 5 lb, Eve sells 4 lb".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlake.llm.common import SEPARATOR, mix, python_ready, read_table, text_bytes, window_hashes, word_hashes, word_spans

WINDOW = 12  # template words of a window
MIN_PLAIN = 6  # words of a window that are no slots, at least
FILTER_BITS = 1 << 23

# Units that may stand for one another.
UNITS = """mm cm m km in ft yd mi miles mile meters metres inches feet yards mg g kg lb lbs oz grams pounds ounces ml l
liters litres gallons s sec min h hr hours hour minutes minute seconds second days day weeks week months month years year
km/h mph usd eur gbp dollars dollar euros euro cents percent""".split()

# Marks that part words; a decimal number is two.
_PARTS = SEPARATOR.copy()
_PARTS[list(b".,;:!?()[]{}\"'")] = True
_DIGIT, _UPPER = np.zeros(256, bool), np.zeros(256, bool)
_DIGIT[48:58] = _UPPER[65:91] = True
_SLOTS = word_hashes(pa.array(["<number>", "<name>", "<unit>"]))[0]
_UNIT_HASHES = word_hashes(pa.array(UNITS))[0]


class Template:
    """The words of a batch of texts, and which of them are slots."""

    def __init__(self, texts: pa.Array):
        raw, self.rows = text_bytes(texts)
        plain = np.where(_PARTS[raw], np.uint8(0x20), raw)
        self.values, self.first = word_hashes(pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(self.rows.astype(np.int32)), pa.py_buffer(plain)))
        self.starts, self.ends, _ = word_spans(plain, self.rows)
        lead = plain[self.starts]
        self.kind = np.select([_DIGIT[lead], np.isin(self.values, _UNIT_HASHES), _UPPER[lead]], [0, 2, 1], -1)

    def windows(self, names: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first word and text of each window with enough plain words."""
        slot = (self.kind >= 0) if names else (self.kind >= 0) & (self.kind != 1)
        hashes, at = window_hashes(np.where(slot, _SLOTS[self.kind], self.values), self.first, WINDOW)
        row = np.repeat(np.arange(len(self.first) - 1), np.diff(at))
        word = np.arange(len(hashes)) + (self.first[:-1] - at[:-1])[row]
        plain = np.concatenate([[0], np.cumsum(~slot)])
        keep = plain[word + WINDOW] - plain[word] >= MIN_PLAIN
        return hashes[keep], word[keep], row[keep]

    def slots(self, word: np.ndarray, names: bool) -> pa.Array:
        """Values of the words in the slots of each window; 0 for plain words."""
        at = word[:, None] + np.arange(WINDOW)
        slot = (self.kind[at] >= 0) & (names | (self.kind[at] != 1))
        values = np.where(slot, self.values[at], np.uint64(0)).view(np.int64).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(len(word) + 1, dtype=np.int32) * WINDOW), pa.array(values))


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.uint64(FILTER_BITS)).astype(np.int64)


def _windows(table: DataFrame, key: str, bits: np.ndarray | None = None) -> DataFrame:
    """Template windows (key, hash, bit, slots, at, start, end); with ``bits``, only those whose bit is set.

    Each window comes twice, with capitalised words as names and as plain
    words, so that texts whose case was changed still match.
    """
    shared = None if bits is None else table.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if shared is None else np.unpackbits(shared.value).view(bool)
        for batch in batches:
            step = max(1, int(len(batch) * 2**23 / max(batch.nbytes, 1)))
            for at in range(0, len(batch), step):
                own = batch.slice(at, step)
                x = Template(own.column("text"))
                for names in (True, False):
                    hashes, word, row = x.windows(names)
                    bit = _bit(hashes)
                    if wanted is not None:
                        hit = wanted[bit]
                        hashes, word, row, bit = hashes[hit], word[hit], row[hit], bit[hit]
                    yield pa.RecordBatch.from_arrays(
                        [own.column(key).take(pa.array(row)), pa.array(hashes.view(np.int64)), pa.array(bit),
                         x.slots(word, names), pa.array(word - x.first[row]), pa.array(x.starts[word] - x.rows[row]),
                         pa.array(x.ends[word + WINDOW - 1] - x.rows[row])],
                        [key, "hash", "bit", "slots", "at", "start", "end"])

    kind = table.schema[key].dataType.simpleString()
    return table.select(key, "text").mapInArrow(
        run, f"{key} {kind}, hash long, bit long, slots array<long>, at long, start long, end long")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that repeat a template of ``benchmark`` (item_id, text).

    Returns one row per document and item: doc_id, item_id, n_windows
    (those of passages whose slots map one to one throughout), start and end
    (bytes of the UTF-8 text that they span).  Items and documents with fewer than ``WINDOW``
    words match nothing, nor do null texts; repeated rows of the benchmark
    count once.  Only windows that pass a filter of ``FILTER_BITS`` bits, made
    of the benchmark's hashes, are shuffled.
    """
    python_ready(docs.sparkSession)
    items = _windows(benchmark, "item_id").select("item_id", "hash", "bit", F.col("slots").alias("own"), F.col("at").alias("item_at")).distinct()
    bits = np.zeros(FILTER_BITS, bool)
    for row in items.select("bit").distinct().toLocalIterator():
        bits[row["bit"]] = True
    pairs = F.filter(F.zip_with("slots", "own", lambda a, b: F.struct(a.alias("a"), b.alias("b"))), lambda x: x["a"] != 0)
    found = _windows(docs, "doc_id", bits).drop("bit").join(items.drop("bit"), "hash").withColumn("pairs", pairs)
    # A passage has at most as many windows as its item.
    names = F.exists("slots", lambda x: x != 0)
    passages = found.groupBy("doc_id", "item_id", names.alias("names"), (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.count("*").alias("n"), F.min("start").alias("start"), F.max("end").alias("end"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    n = F.size("pairs")
    agree = (F.size(F.array_distinct("pairs.a")) == n) & (F.size(F.array_distinct("pairs.b")) == n)
    return passages.where(agree).groupBy("doc_id", "item_id").agg(
        F.sum("n").alias("n_windows"), F.min("start").alias("start"), F.max("end").alias("end"))


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item; rows without an id stay."""
    return docs.join(find_contamination(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat benchmark items, word for word or with other numbers, names or units."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
