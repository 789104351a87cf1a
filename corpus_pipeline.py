"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Documents go when
no language is recognised, when they copy another exactly or nearly, or when
they hold a benchmark item; the rest is packed into sequences.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterwise.llm.common import saved, table
from meterwise.llm.decontaminate import contaminated
from meterwise.llm.exact_dedup import equal_texts
from meterwise.llm.language_id import UNKNOWN, language_of, learn_languages
from meterwise.llm.packing import pack
from meterwise.llm.simhash import near_duplicates

# Shingle length in words and bits of difference for near copies.
SHINGLE, RADIUS = 3, 2


def _with_key(docs: DataFrame) -> DataFrame:
    """Documents with a ``_key``: their id, or for rows without one a hash of the row that sorts behind usual ids."""
    row = F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns))
    behind = F.shiftrightunsigned(row, 2) + F.lit(1 << 62)
    if isinstance(docs.schema["doc_id"].dataType, StringType):
        behind = F.concat(F.lit("\U0010ffff"), behind.cast("string"))
    return docs.withColumn("_key", F.coalesce("doc_id", behind))


def _matching(keyed: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Documents with (``left_semi``) or without (``left_anti``) their key among the ids of ``found``."""
    return keyed.join(found.select(F.col("doc_id").alias("_key")), "_key", how)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language is recognised; those without any letter go.

    Where no document tells its language there is none to recognise, and every text with a letter stays.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(language_of(F.col("text"), model)["lang_pred"] != UNKNOWN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is identical without white space; repeated rows count once."""
    keyed = _with_key(docs)
    kept = _matching(keyed, equal_texts(keyed, "_key").filter("kept"), "left_semi")
    return kept.distinct().select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    keyed = _with_key(docs)
    first = near_duplicates(keyed, SHINGLE, RADIUS, "_key").filter("doc_id = component_id")
    return _matching(keyed, first, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _with_key(docs)
    leaks = contaminated(keyed, table(spark, data_dir, "benchmark"), id_col="_key")
    return _matching(keyed, leaks, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each remaining document's ids lie in training sequences."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "corpus_stage")
    return docs
