"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it kept, as Parquet, and passes on whole
documents: good wording without insults, one of each group of near duplicates, no benchmark
questions, no personal values.  The last stage places them in sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from periodlake.llm import contamination, packing, pseudonyms, quality, similar
from periodlake.llm.common import read_table, stage


def keep_good_wording(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and toxic ones."""
    toxic_words = quality.fit_toxic_words(docs, read_table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, quality.fit_ratio(docs, quality.trusted_documents(spark, sf_dir)), toxic_words=toxic_words)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return similar.keep_one_of_each(docs)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return contamination.without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms."""
    return pseudonyms.pseudonymize(docs, pseudonyms.pseudonym_key(spark)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_wording),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_questions),
    ("personal values", hide_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
