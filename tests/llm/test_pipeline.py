import corpus_pipeline
from periodlake.llm.common import stage
from tests.conftest import data_dir


def test_stages_pass_on_whole_documents(spark):
    folder = data_dir("sf0.01")
    docs = first = spark.read.parquet(folder + "/documents.parquet")
    counts = [docs.count()]
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply(spark, docs, folder), "test")
        assert docs.schema == first.schema, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.5 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()}
