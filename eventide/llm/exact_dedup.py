"""Exact deduplication that keeps very common texts out of the shuffle.

A Misra-Gries summary of the text digests finds every digest above a given
share of all rows. The winners of those few groups are broadcast, so their
copies are recognised where they are read; all other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.staging import written
from eventide.session import table_path

# Digests above this share of all rows are handled without a shuffle. At most
# 1 / FREQUENT_SHARE groups can be that large, which bounds the broadcast.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def frequent_winners(rows: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Digest, largest id and size of every group above ``share`` of the rows (``doc_id``, ``text_sha256``).

    The summary can name digests that are less frequent, so the groups it names
    are counted exactly.
    """
    summary = rows.stat.freqItems(["text_sha256"], share)
    named = summary.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    return rows.join(F.broadcast(named), "text_sha256").groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    ).where(F.col("group_size") > share * rows.count())


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their characters are; null equals the empty text. The
    row with the largest id stays. A null id counts as smaller than any other.
    Rows that repeat both text and id are all marked as kept: ``drop_copies``
    leaves one of them. An empty table gives no rows.
    """
    rows = written(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256")),
                   "text-digests")
    winners = written(frequent_winners(rows), "frequent-texts")
    others = rows.join(F.broadcast(winners), "text_sha256", "left_anti")
    groups = others.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    marked = rows.join(F.broadcast(winners), "text_sha256").unionByName(others.join(groups, "text_sha256"))
    return marked.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without copies: of equal texts, one row with the largest id stays.

    Copies of very common texts go where they are read; one shuffle by digest
    finds the rest. Null texts equal the empty text, a null id counts as the
    smallest, and all columns are kept as they are.
    """
    digests = docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256"))
    winners = written(frequent_winners(written(digests, "text-digests")), "frequent-texts").select(
        F.col("text_sha256").alias("digest"), "keep_id", F.lit(True).alias("frequent"))
    # Rows travel as one column, so their columns may have any names.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"),
                       text_digest(F.col(text_col)).alias("digest"))
    left = rows.join(F.broadcast(winners), "digest", "left").where(
        F.col("frequent").isNull() | F.col("id").eqNullSafe(F.col("keep_id")))
    order = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    return left.withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return copy_groups(spark.read.parquet(table_path(tables_dir, "documents")))
