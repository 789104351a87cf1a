"""The corpus operators applied to a folder of tables."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import (
    arc,
    decontaminate,
    exact_dedup,
    language_id,
    licences,
    line_dedup,
    packing,
    phrases,
    quality,
    ranked_search,
    repeated_bytes,
    simhash,
    url_rules,
)
from meterwise.llm.common import table
from meterwise.plans import storage

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document repeat an earlier run of lines, and a digest of what is left."""
    kept = line_dedup.drop_repeated_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    kept_back = language_id.held_out(F.col("doc_id"))
    model = language_id.learn_languages(docs.filter(~kept_back))
    return language_id.identify(docs, model).select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"),
                                                    "lang_pred", "score")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is covered by strings of 400 bytes that also start elsewhere, and the text left without them."""
    kept = repeated_bytes.drop_repeated_bytes(table(spark, data_dir, "documents"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.expr("make_valid_utf8(cast(kept as string))").alias("text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by rules on host and path."""
    return url_rules.judge_urls(table(spark, data_dir, "pages"), url_rules.rule_table(spark, URL_RULES))


def archive_digest(arc_files: DataFrame) -> DataFrame:
    """Convert ARC files of web pages to WARC and list what the new archives hold, page by page.

    Pages are told apart by their HTTP header ``X-Page-Id``.
    """
    spark = arc_files.sparkSession

    def page(head):
        return F.expr(f"try_cast(nullif(regexp_extract({head}, 'X-Page-Id: (-?[0-9]+)', 1), '') as bigint)")

    records = arc.read_arc(arc_files)
    path = storage.run_folder(spark, "warc")
    arc.write_warc(records, path, prefer=page("cast(head as string)"))
    return arc.captures(arc.read_warc(spark, path)).select(
        page("http_head").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("payload_of").alias("refers_to"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: where phrases stand, and the labels they give."""
    found = licences.licence_notices(table(spark, data_dir, "documents"))
    base = F.filter("found", lambda m: m["base"])
    starts = F.transform(base, lambda m: m["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        licences.labels(base).alias("base_labels"), licences.labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are identical without white space, and which one stays."""
    return exact_dedup.equal_texts(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or lightly edited."""
    return decontaminate.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in training sequences of 4096 ids."""
    return packing.pack(table(spark, data_dir, "documents"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language that stand together most against chance."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest in wording to each benchmark item."""
    return ranked_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to learn from, and the statistics that decide."""
    judged = quality.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
