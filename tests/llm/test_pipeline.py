import os

import corpus_pipeline
from corpus_pipeline import STAGES, keep_one_of_each_group


def test_stages_on_odd_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    before = docs.count()
    for name, stage in STAGES[:-1]:
        after = stage(spark, docs, odd)
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        docs = corpus_pipeline.stored(after, "test")
        left = docs.count()
        assert 0.5 * before <= left <= before
        before = left
    assert not docs.where("text rlike 'AKIA[A-Z0-9]{12}' or text is null").count()
    pieces = corpus_pipeline.pack_sequences(spark, docs, odd).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (3, text), (3, text), (9, "another text"), (9, "another text"), (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, text), (9, "another text"), (None, text), (None, None)], key=str)


def test_empty_table(spark, odd, monkeypatch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for _, stage in STAGES:
        assert stage(spark, docs, odd).collect() == []


def test_only_the_result_stays(spark, odd):
    from staylens.llm.support import stored_paths

    earlier = corpus_pipeline.stored(spark.range(3), "earlier")
    before = stored_paths()
    result = corpus_pipeline.run(spark, odd)
    assert stored_paths()[:-1] == before and stored_paths()[-1].rpartition("/")[2].startswith("packing-")
    assert earlier.count() == 3 and result.count() > 0


def test_rows_that_share_an_id_are_judged_alone(spark, odd):
    passage = spark.read.parquet(os.path.join(odd, "benchmark.parquet")).where("length(text) > 200").first().text
    rows = [(1, passage), (1, "clean"), (None, passage), (None, None), (2, "clean"), (2, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, odd).collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[1], *rows[3:]], key=str)
