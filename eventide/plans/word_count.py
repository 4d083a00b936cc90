"""The word-count job over the text topic, in batch form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import words
from eventide.operators.records import deduplicate
from eventide.plans.common import TEXT_TOPIC, records
from eventide.session import stage
from eventide.sinks.console import print_lines


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every text line with its position."""
    return words.tokens(records(spark, tables_dir, TEXT_TOPIC))


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word, each delivered row counted."""
    return words.totals(records(spark, tables_dir, TEXT_TOPIC))


def word_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printable '(word,count)' line of every word total."""
    return printed(words.total_lines(words.totals(records(spark, tables_dir, TEXT_TOPIC))), "word_totals")


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count job: every processed token with its word's running total and its printed line."""
    return printed(words.running_counts(records(spark, tables_dir, TEXT_TOPIC)), "running_words")


def word_totals_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals counting each text record once, however often it was delivered."""
    return words.totals(deduplicate(records(spark, tables_dir, TEXT_TOPIC)))


def top_words_by_window(spark: SparkSession, tables_dir: str, size_ms: int = 600_000, k: int = 10) -> DataFrame:
    """What is being written about when: the most frequent words of every ten minutes."""
    return words.top_by_window(records(spark, tables_dir, TEXT_TOPIC), size_ms, k)


def printed(lines: DataFrame, job: str) -> DataFrame:
    """Compute rows once, into a written table, and print their ``line`` on the workers."""
    rows = stage(lines, job)
    print_lines(rows)
    return rows
