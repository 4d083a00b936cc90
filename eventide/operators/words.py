"""Word counting over text records: tokens, totals and running totals.

Tokens come from splitting each line on U+0020 only (see
:func:`eventide.functions.text.space_tokens`); words compare by exact code
points. Processing order is partition, then offset, then token position, and
a record delivered twice is processed twice, the second copy right after the
first.

Running totals are a prefix count per word. A plain window per word would
put the most frequent word, several percent of all tokens, in one task, so
the order is cut into chunks of offsets: each (word, chunk) count is taken
first, prefix sums run over those counts, and a row number inside each
(word, chunk) finishes the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.format import word_count_line
from eventide.functions.text import space_tokens, utf8_text
from eventide.functions.time import window_start_millis
from eventide.operators.records import RECORD_ID

DEFAULT_CHUNK_OFFSETS = 1 << 16


def tokens(records: DataFrame) -> DataFrame:
    """One row per token: partition, offset, position (0-based), token. Copies repeat."""
    return records.select(
        "partition",
        "offset",
        F.posexplode(space_tokens(utf8_text("value"))).alias("position", "token"),
    ).select("partition", "offset", F.col("position").cast("int"), "token")


def totals(records: DataFrame) -> DataFrame:
    """Occurrences of every distinct word; each row counted, so copies count twice."""
    return (
        tokens(records)
        .groupBy(F.col("token").alias("word"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_by_window(records: DataFrame, size_ms: int, k: int) -> DataFrame:
    """The ``k`` most frequent words of every window of record time; of equally frequent ones, the smaller first.

    Columns: window_start, window_end, rank, word, count. Copies of a record count each time.
    """
    start = window_start_millis(F.unix_millis("timestamp"), size_ms)
    counts = records.select(start.alias("start"), F.explode(space_tokens(utf8_text("value"))).alias("word")).groupBy(
        "start", "word").agg(F.count(F.lit(1)).alias("count"))
    # Each task passes on no more than k words of a window.
    by_count = Window.partitionBy("start").orderBy(F.col("count").desc(), "word")
    return counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= k).select(
        F.timestamp_millis("start").alias("window_start"), F.timestamp_millis(F.col("start") + size_ms).alias("window_end"),
        "rank", "word", "count")


def total_lines(totals_df: DataFrame) -> DataFrame:
    """Text form of totals: word and '(' + word + ',' + count + ')'."""
    return totals_df.select("word", word_count_line("word", "count").alias("line"))


def running_counts(records: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """One row per processed token with its word's running total.

    Columns: partition, offset, position, word, count, line. Per word the
    counts over its rows are 1..N without gaps.
    """
    # Copies of a record are numbered so the second copy's tokens follow the
    # first's; the numbering is local to each record.
    per_record = (
        records.where(F.col("value").isNotNull())
        .groupBy(*RECORD_ID)
        .agg(F.first("value").alias("value"), F.count(F.lit(1)).alias("copies"))
        .withColumn("chunk", F.expr(f"offset div {int(chunk_offsets)}"))
    )
    toks = per_record.select(
        "partition",
        "offset",
        "chunk",
        "value",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
    ).select(
        "partition",
        "offset",
        "chunk",
        "copy",
        F.posexplode(space_tokens(utf8_text("value"))).alias("position", "word"),
    )

    per_chunk = toks.groupBy("word", "partition", "chunk").agg(F.count(F.lit(1)).alias("n"))
    earlier_chunks = (
        Window.partitionBy("word")
        .orderBy("partition", "chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_base = per_chunk.select(
        "word", "partition", "chunk", F.coalesce(F.sum("n").over(earlier_chunks), F.lit(0)).alias("base")
    )
    in_chunk = Window.partitionBy("word", "partition", "chunk").orderBy("offset", "copy", "position")
    return (
        toks.join(chunk_base, ["word", "partition", "chunk"])
        .withColumn("count", F.col("base") + F.row_number().over(in_chunk))
        .select(
            "partition",
            "offset",
            F.col("position").cast("int"),
            "word",
            F.col("count").cast("bigint"),
            word_count_line("word", "count").alias("line"),
        )
    )
