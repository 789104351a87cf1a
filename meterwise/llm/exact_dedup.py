"""Exact de-duplication by sorting the texts themselves.

Texts are equal when they are identical without their ASCII white space.
Sampled splitters range-partition the normalised texts, an external sort
places equal ones next to each other, and neighbours are compared in full.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.common import saved

# A text is spread over several ranges once its copies fill this share of an average partition.
HEAVY_SHARE = 8
# Leading characters that range-partition the texts; texts that begin alike are dealt out by a hash.
HEAD = 32


def normalised(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most code points stays, then the one with
    the smallest id; a null id comes last.  A null text counts as empty, and
    all empty texts are equal.  Of repeated rows exactly one is ``kept``.  An
    empty table gives no rows; other columns are ignored.

    A text with very many copies gets several sort keys, so its copies lie in
    several partitions; the best copy of each is then compared again.  At most
    ``2 * HEAVY_SHARE`` such parts exist per partition, whatever the data.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fair = docs.count() // (HEAVY_SHARE * parts) + 1
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        normalised(F.col(text_col)).alias("body"),
        F.coalesce(F.char_length(text_col), F.lit(0)).alias("chars"),
    )
    heavy = (
        texts.groupBy(F.xxhash64("body").alias("digest")).count().filter(F.col("count") > fair)
        .select("digest", F.ceil(F.col("count") / fair).alias("pieces"))
    )
    spread = texts.join(F.broadcast(heavy), F.xxhash64("body") == F.col("digest"), "left").select(
        "doc_id", "body", "chars",
        F.pmod(F.xxhash64("doc_id"), F.col("pieces")).alias("piece"),
    )
    # Splitters are sampled from short keys, since the driver gathers them; the sort compares whole texts.
    spread = spread.withColumns({"head": F.substring("body", 1, HEAD), "digest": F.xxhash64("body")})
    same = Window.partitionBy("head", "digest", "piece", "body")
    best_first = same.orderBy(F.desc("chars"), F.asc_nulls_last("doc_id"))
    first = F.row_number().over(best_first) == 1
    sorted_texts = spread.repartitionByRange("head", "digest", "piece").select(
        "doc_id", "chars", "piece", "body",
        F.first("doc_id").over(best_first).alias("keep_id"),
        F.count(F.lit(1)).over(same).alias("group_size"),
        first.alias("kept"),
    )
    groups = saved(
        sorted_texts.select(
            "doc_id", "chars", "piece", "keep_id", "group_size", "kept",
            F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"),
            F.when(F.col("kept") & F.col("piece").isNotNull(), F.col("body")).alias("body"),
        ),
        "equal_texts",
    )
    across = Window.partitionBy("body")
    across_best = across.orderBy(F.desc("chars"), F.asc_nulls_last("doc_id"))
    merged = groups.filter("body is not null").select(
        "text_sha256", "piece",
        F.first("doc_id").over(across_best).alias("all_keep"),
        F.sum("group_size").over(across).alias("all_size"),
        (F.row_number().over(across_best) == 1).alias("best"),
    )
    in_pieces = F.col("best").isNotNull()
    return groups.join(F.broadcast(merged), ["text_sha256", "piece"], "left").select(
        "doc_id",
        F.when(in_pieces, F.col("all_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(in_pieces, F.col("all_size")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("kept") & F.coalesce("best", F.lit(True))).alias("kept"),
        "text_sha256",
    )
