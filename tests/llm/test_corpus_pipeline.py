import os

import pytest

import corpus_pipeline
from cartwheel.llm.jobs import read_table


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_pass_on_documents(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = read_table(spark, root, "documents")
    packed = corpus_pipeline.run(spark, root)
    assert 0.5 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0


def test_stages_on_an_empty_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, root, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        assert docs.count() == 0


def test_missing_and_repeated_ids_hide_no_document(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    one, two, three, four = (" ".join(f"{name}{n}" for n in range(40)) for name in ("oak", "elm", "ash", "fir"))
    make = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    docs = make([(None, one), (3, one), (3, one), (None, two), (None, two), (5, three), (5, four)])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, root).collect()
    assert {tuple(row) for row in kept} == {(3, one), (None, two), (5, three), (5, four)} and len(kept) == 4
    question = read_table(spark, root, "benchmark").where("length(text) > 80").first().text
    clean = corpus_pipeline.drop_benchmark_leaks(spark, make([(None, question), (7, question), (7, one), (None, two)]), root).collect()
    assert {tuple(row) for row in clean} == {(7, one), (None, two)}
