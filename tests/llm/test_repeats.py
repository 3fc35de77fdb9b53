import hashlib
import random
from collections import Counter

import pyarrow as pa

from periodlake.llm import repeats
from tests.conftest import data_dir


def plain_removal(rows):
    """What is left of each text, by a dictionary of all strings."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for at in range(len(raw) - 99):
            if (own := raw[at : at + 100]) in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(own)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        out[i] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def removal(docs, **settings):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
            for r in repeats.remove_repeats(docs, **settings).collect()}


def test_strings_that_start_earlier():
    dice = random.Random(5)
    texts = ["".join(dice.choice("ab") for _ in range(150)).encode() for _ in range(4)]
    texts += [texts[0][20:] + texts[1], b"z" * 130, texts[1][:120] + b"z" * 101]
    seen, expected, at = set(), [], 0
    for text in texts:
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                expected.append(at + k)
            seen.add(text[k : k + 100])
        at += len(text) + 1
    assert repeats.repeated_strings(texts).tolist() == expected


def test_a_phrase_with_many_surroundings_is_spread_over_units(spark):
    dice = random.Random(7)
    phrase = "this phrase of some forty letters stands everywhere"
    words = ["".join(dice.choice("abcdefgh") for _ in range(40)) for _ in range(12)]
    rows = [(i, f"{dice.choice(words)} {dice.choice(words)} {phrase} {dice.choice(words)} {dice.choice(words)}") for i in range(300)]
    rows += [(7, rows[7][1]), (None, rows[9][1])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    expected = plain_removal([(-1 if i is None else i, text) for i, text in rows[:7] + rows[8:]])
    expected[None] = expected.pop(-1)
    assert removal(docs, unit_bytes=100) == removal(docs) == expected


def test_removal_equals_a_dictionary_of_strings(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "ab" * 300), (-4, "é" * 99), (-5, "x" * 99), (-6, "x" * 100), (-7, "x" * 101)]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    assert removal(docs) == plain_removal([tuple(r) for r in docs.collect()])
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_frequent_phrases_do_not_share_units():
    dice = random.Random(3)

    def letters(n):
        return "".join(dice.choice("abcdefgh") for _ in range(n))

    def largest_unit(phrases):
        texts = [f"{letters(80)}{phrase}{letters(80)}".encode() for phrase in phrases for _ in range(200)]
        docs = pa.record_batch({"doc": pa.array(range(len(texts))), "text": pa.array(texts, pa.binary())})
        dealt = pa.Table.from_batches(repeats._deal(iter([docs]), 2)).to_pylist()
        shards = [pa.Table.from_pylist([r for r in dealt if r["shard"] == k]) for k in {r["shard"] for r in dealt}]
        judged = [r for shard in shards for r in repeats._judge(shard, 500).to_pylist()]
        listed = [[r for r in judged if r["doc"] == i and r["unit"]] for i in range(len(texts))]
        parts = repeats._texts(iter([pa.RecordBatch.from_pylist(
            [{"doc": i, "text": text, "listed": own} for i, (text, own) in enumerate(zip(texts, listed, strict=True)) if own])]))
        return max(Counter(unit for batch in parts for unit in batch.column("unit").to_pylist() if unit < 0).values())

    phrases = [letters(60) for _ in range(12)]
    assert largest_unit(phrases) < 3 * largest_unit(phrases[:1])


def test_texts_that_share_an_id_or_have_none_all_stay(spark):
    dice = random.Random(9)
    a, b, c = ("".join(dice.choice("abcdefgh") for _ in range(150)) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (1, b), (None, c), (None, c), (None, "short"), (2, a + b)], "doc_id int, text string")
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, 5, 0), (0, 150, 0), (0, 150, 150), (1, 150, 0), (1, 150, 0), (2, 300, 300)]
