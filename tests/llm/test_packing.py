import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from periodlake.llm.common import read_table
from periodlake.llm.packing import WordTokenizer, pack_documents, plan_best_fit
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_tokenizer_equals_whole_text_encoding():
    whole, words = Tokenizer.from_file(PATH), WordTokenizer(PATH)
    # Made-up texts with odd white space, controls, special tokens, sigma and combining marks.
    for text in ["", "  ", "It's THE end, isn't it?!", "a\x1cb !\x1d! c d e", "x<|endoftext|>y <|startoftext|>",
                 "ΟΔΟΣ ΣΑΣ İstanbul ß", "é ́e café", "日本語 テスト 123,456.7e-8", "a\x00b\x7f​", "'S 'Re don'T",
                 "🙂🙂 ok", "\u0085x y", "=" * 300]:
        got = np.frombuffer(words.encode(text.encode()), "<u4").tolist()
        assert got == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("seed", range(5))
def test_plan_fills_every_slot_once(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 101, 3000) if seed else np.array([100] * 500 + [60] * 7 + [1] * 3)
    histogram = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True), strict=True)}
    plan = plan_best_fit(histogram, 100)
    used = {}
    for length, n in histogram.items():
        runs = plan[plan["length"] == length]
        for rank in range(n):
            run = runs[runs["rank"] <= rank].iloc[-1]
            used.setdefault(int(run["sequence"] + rank - run["rank"]), []).append((int(run["offset"]), length))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(used) <= 1.02 * lengths.sum() / 100 + 2


def test_pieces_rebuild_the_corpus(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(None, "no id", "en"), (-1, None, None), (-1, "", None), (-2, "word " * 5000, "en")],
                                docs.schema)
    docs = docs.union(odd).union(docs.limit(3))
    rows = pack_documents(docs, PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    expected = sorted(tuple([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]) for r in docs.collect())
    pieces, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 2048 and r["ids_crc32"] == zlib.crc32(r["ids"])
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], ids))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    total = 0
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
        total += at
    assert total == sum(map(len, expected))
    assert len(sequences) <= total / 2048 * 1.03 + 1
    once = {k: v for k, v in pieces.items() if len([p for p in v if p[0] == 0]) == 1}
    for own in once.values():
        ids = []
        for _, start, part in sorted(own):
            assert start == len(ids)
            ids += part
        assert tuple(ids) in expected


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, length int"), PATH).count() == 0
