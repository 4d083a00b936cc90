"""Quality filtering by weak supervision.

Simple rules look at one text each and vote that it is good (1), bad (-1) or
abstain (0). No rule decides alone: expectation-maximisation over the counts of
all vote patterns estimates how each rule votes on good and on bad texts, and a
text stays if it is more likely good than bad given all its votes.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.staging import written
from eventide.session import table_path

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
SYMBOL_RUN = re.compile(b"[" + SYMBOLS + b"]+")
MIN_WORDS = 50
MAX_REPEATED = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_symbol_runs", "n_shouts",
          "n_letters", "n_capitals", "n_marks")

# Each rule votes bad above the larger of its two limits, good up to the
# smaller one, and abstains between them: (name, numerator, denominator, good, bad).
RULES = (
    ("symbols", "n_symbols", "word_chars", 0.01, 0.03),
    ("symbol_words", "n_symbol_runs", "n_words", 0.02, 0.1),
    ("marks", "n_marks", "word_chars", 0.1, 0.18),
    ("capitals", "n_capitals", "n_letters", 0.2, 0.4),
    ("shouting", "n_shouts", "n_words", 0.02, 0.1),
    ("repeated_words", "n_repeat_words", "n_words", 0.2, 0.35),
    ("repeated_lines", "n_dup_lines", "n_lines", 0.3, 0.6),
    ("long_words", "word_chars", "n_words", 12.0, 20.0),
)


@cache
def letter_kinds() -> np.ndarray:
    """For every code point: 2 for a capital letter, 1 for any other letter, else 0."""
    return np.array([c.isalpha() + (c.isalpha() and c.isupper()) for c in map(chr, range(0x110000))], "u1")


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values named in ``COUNTS`` for one text; null counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()  # splits bytes at the characters of SPACE only
    lines = [line for line in data.split(b"\n") if line.strip()]
    codes: dict[bytes, int] = {}
    numbers = np.fromiter((codes.setdefault(w, len(codes)) for w in words), "i8", len(words))
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    _, small, capitals = np.bincount(letter_kinds()[points], minlength=3).tolist()
    word_chars = len(text) - (len(data) - len(data.translate(None, SPACE)))
    return (len(words), word_chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_positions(numbers), len(lines), len(SYMBOL_RUN.findall(data)), data.count(b"!!"),
            small + capitals, capitals, word_chars - small - capitals)


def repeated_positions(words: np.ndarray, size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that occurs at least twice; ``words`` are word numbers."""
    if len(words) <= size:
        return 0
    windows = words[: len(words) - size + 1]
    for k in range(1, size):
        # Numbering the windows anew keeps the products small for texts of any length.
        pairs = windows * (len(words) + 1) + words[k: len(words) - size + 1 + k]
        _, windows, seen = np.unique(pairs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(seen[windows] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[again + k] = True
    return int(covered.sum())


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS))


def votes(values: Column) -> dict[str, Column]:
    """One vote for each rule; a text without anything to measure gets 0."""
    def vote(top, below, good, bad):
        share = values[top] / F.nullif(values[below], F.lit(0))
        return F.coalesce(F.when(share > bad, -1).when(share <= good, 1), F.lit(0))

    return {name: vote(*rule) for name, *rule in RULES}


def fit(patterns: np.ndarray, weights: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Estimate the log odds of a good text and each vote's log likelihood ratio by expectation-maximisation.

    ``patterns`` has a row of votes for each distinct pattern, ``weights`` how many
    texts have it. Returns the prior log odds and an array [rule, vote + 1]. The start
    assumes that rules are mostly right, which fixes which class is the good one.
    Pseudo-counts from the same assumption keep rare votes finite.
    """
    prior = np.array([[0.6, 0.2, 0.2], [0.02, 0.18, 0.8]])  # votes -1, 0, 1 on bad and on good texts
    given = np.repeat(prior[:, None, :], patterns.shape[1], axis=1)
    share, chosen = np.array([0.2, 0.8]), np.stack([patterns == v for v in (-1, 0, 1)], axis=2)
    for _ in range(rounds):
        log = np.log(share)[:, None] + np.einsum("prv,crv->cp", chosen, np.log(given))
        part = np.exp(log - log.max(axis=0))
        part *= weights / part.sum(axis=0)
        share = (part.sum(axis=1) + [2, 8]) / (weights.sum() + 10)
        seen = np.einsum("cp,prv->crv", part, chosen) + 10 * prior[:, None, :]
        given = seen / seen.sum(axis=2, keepdims=True)
    return float(np.log(share[1] / share[0])), np.log(given[1] / given[0])


def verdict(measured: DataFrame, values: str = "counts") -> tuple[Column, Column]:
    """Fit the rules on all rows of ``measured`` that pass the base check; returns the failed base check and the probability of a good text.

    Both are expressions over the column ``values``. What reaches the driver is one row for
    each pattern of votes: at most 3 to the number of rules.
    """
    n_words, repeated = F.col(values)["n_words"], F.col(values)["n_repeat_words"]
    failed = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED * n_words)
    cast = votes(F.col(values))
    table = measured.where(~failed).groupBy(*[v.alias(k) for k, v in cast.items()]).count().toPandas()
    odds, ratios = fit(table[list(cast)].to_numpy("i8"), table["count"].to_numpy(float))
    for (_, v), ratio in zip(cast.items(), ratios.tolist()):
        odds = odds + F.element_at(F.array(*map(F.lit, ratio)), (v + 2).cast("int"))
    return failed, 1 / (1 + F.exp(-odds))


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the main counts, ``base_failed``, ``kept``, ``quality`` (0 to 1), the other counts and each rule's vote.

    A text fails the base check with fewer than 50 words or with over half of its
    words in repeated three-word windows. Null texts have no words and fail. Rows
    are judged one by one, repeated ones alike; an empty table gives no rows.
    """
    measured = written(docs.select(F.col(id_col).alias("doc_id"), counts(F.col(text_col).cast("string")).alias("counts")),
                       "text-counts")
    failed, quality = verdict(measured)
    main = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select(
        "doc_id", *[f"counts.{c}" for c in main], failed.alias("base_failed"), (~failed & (quality >= 0.5)).alias("kept"),
        quality.alias("quality"), *[f"counts.{c}" for c in COUNTS if c not in main],
        *[v.alias(f"vote_{k}") for k, v in votes(F.col("counts")).items()])


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``score`` keeps, with all their columns.

    Texts are measured again for the filter, which is cheaper than a shuffle of whole texts.
    """
    measure = counts(F.col(text_col).cast("string"))
    failed, quality = verdict(written(docs.select(measure.alias("_counts")), "text-counts"), "_counts")
    return docs.withColumn("_counts", measure).where(~failed & (quality >= 0.5)).drop("_counts")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, votes and verdict for every document."""
    return score(spark.read.parquet(table_path(tables_dir, "documents")))
