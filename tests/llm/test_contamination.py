from periodlake.llm import contamination
from tests.conftest import data_dir

# Invented questions.
ITEM = "Anna buys 3 kg of apples at the market and then Anna sells 2 kg to her friend. How many kg are left for Anna?"
OTHER = "Peter buys 7 lb of apples at the market and then Peter sells 5 lb to her friend. How many lb are left for Peter?"
MIXED = "Peter buys 7 lb of apples at the market and then Maria sells 5 oz to her friend. How many g are left for Oskar?"


def test_other_parameters_match_if_they_agree(spark):
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, "too short")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "So: " + ITEM + " Done.", 0), (2, "x y " + OTHER, 0), (3, MIXED, 0), (4, None, 0), (5, "", 0), (6, ITEM.upper(), 0),
         (7, "w " * 500, 0), (None, ITEM, 0), (8, "too short", 0)], "doc_id long, text string, item_id int")
    got = {r["doc_id"]: r for r in contamination.find_contamination(docs, items).collect()}
    assert set(got) == {None, 1, 2, 6} and {r["item_id"] for r in got.values()} == {1}
    assert ("So: " + ITEM)[got[1]["start"]:got[1]["end"]] == ITEM[:-1]
    kept = contamination.without_contamination(docs, items)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {None, 3, 4, 5, 7, 8}
    assert contamination.find_contamination(docs, items.limit(0)).count() == 0
    assert contamination.find_contamination(docs.limit(0), items).count() == 0


def test_passages_of_the_benchmark_are_found(spark):
    folder = data_dir("sf0.01")
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(folder + "/benchmark.parquet").collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    got = {(r["doc_id"], r["item_id"]) for r in contamination.contaminated_documents(spark, folder).collect()}
    exact = {(d, i) for d, text in texts.items() for i, item in items.items() if item.lower() in text.lower()}
    assert exact and exact <= got
    for doc, item in got - exact:
        words = items[item].lower().split()
        assert any(" ".join(words[k : k + 6]) in " ".join(texts[doc].lower().split()) for k in range(len(words) - 5))
