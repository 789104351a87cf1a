"""The corpus queries and the pipeline over the given tables, and what must hold between their results."""
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterwise.llm import queries
from meterwise.llm.common import table


def test_pipeline_keeps_clean_documents(spark, small):
    docs = table(spark, small, "documents")
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = rows.count()
        rows = stage(spark, rows, small).cache()
        assert rows.columns == docs.columns and 0 < rows.count() <= before
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, small).collect()}
    copies = {r.doc_id for r in queries.equal_documents(spark, small).filter("not kept").collect()}
    left = {r.doc_id for r in rows.select("doc_id").collect()}
    assert leaks and copies and not left & (leaks | copies)
    near = {r.doc_id for r in queries.near_documents(spark, small).filter("doc_id <> component_id").collect()}
    assert left | leaks | copies | near == {r.doc_id for r in docs.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, small)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left


def test_stages_take_odd_rows(spark, small):
    docs = spark.createDataFrame(
        [(None, None, None, None, None), (1, None, "en", None, 0), (2, "same text", "en", "s", 9), (2, "same text", "en", "s", 9),
         (None, "other text", None, None, 1)], "doc_id long, text string, lang string, source string, n_chars long")
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, small)
    assert sorted((r.text for r in rows.collect())) == ["other text", "same text"]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small).collect() == []


def test_unlabelled_documents_stay(spark, small):
    docs = spark.createDataFrame([(1, "some words", None), (2, "\u6c34", None), (3, "12 + 3", None), (4, None, None), (5, "", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, small)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_rows_without_id_are_judged_each(spark, small, kind):
    item = table(spark, small, "benchmark").filter("length(text) > 60").first().text
    one = "the river runs past the old mill and turns north behind the church"
    docs = spark.createDataFrame(
        [(None, item, "a"), (None, "a clean text of its own", "a"), (None, one, "a"), (None, one.replace(" ", "  "), "a"),
         (None, one, "b"), (None, one.upper() + " ", "a"), (7, "another text with an id", "a"), (None, "Another text  with an id", "a"),
         (None, "another text with an id", "a")],
        "doc_id long, text string, source string").withColumn("doc_id", F.col("doc_id").cast(kind))
    rows = docs
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_benchmark_leaks):
        rows = stage(spark, rows, small)
    got = sorted((str(r.doc_id), " ".join(r.text.lower().split())) for r in rows.collect())
    assert got == [("7", "another text with an id"), ("None", "a clean text of its own"), ("None", one)]
