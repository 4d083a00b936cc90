"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a sample of each
language. The language whose sample needs the fewest phrases for its size wins. A suffix
automaton of the sample recognises phrases: it has a path for every substring.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import table_path

# Labelled texts per language to learn from at most, and characters after which no further one is taken. Texts are
# taken whole; those above LONG_TEXT characters only where there are too few others.
SAMPLE_TEXTS = 100
SAMPLE_CHARS = 30_000
LONG_TEXT = 3_000
UNKNOWN = "und"
# Texts are parsed in stretches of this many characters, many at a time.
STRETCH = 128
LETTERS_AT_ONCE = 2_000_000


@cache
def letters() -> np.ndarray:
    """For every code point, the lower-case letter it counts as; 0 if it is no letter."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))], "u4")


def letter_runs(text: str) -> np.ndarray:
    """Lower-case letters of ``text`` with one 0 for each run of other characters."""
    found = letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    return found[np.concatenate([[True], (found[1:] > 0) | (found[:-1] > 0)])] if len(found) else found


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton with a path from state 0 for every substring of ``text``."""
    steps, links, lengths, last = [{}], [-1], [0], 0
    for c in text.tolist():
        state, at = len(steps), last
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        while at >= 0 and c not in steps[at]:
            steps[at][c] = state
            at = links[at]
        if at >= 0:
            target = steps[at][c]
            if lengths[target] == lengths[at] + 1:
                links[state] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                links[target] = links[state] = copy
                while at >= 0 and steps[at].get(c) == target:
                    steps[at][c] = copy
                    at = links[at]
        last = state
    return steps


class CrossParser:
    """Counts the phrases that texts need in each language."""

    def __init__(self, samples: dict[str, str]):
        runs = {name: letter_runs(text) for name, text in sorted(samples.items())}
        self.names = np.array(list(runs), object)
        # A phrase is a pointer into the sample, which takes this many bits.
        self.phrase_bits = np.log2([max(2, len(run)) for run in runs.values()])
        self.alphabet = np.unique(np.concatenate([np.zeros(1, "u4"), *runs.values()]))
        self.tables = [self.table(suffix_automaton(np.searchsorted(self.alphabet, run))) for run in runs.values()]

    def table(self, steps: list[dict[int, int]]) -> np.ndarray:
        """Next state for each state and symbol, times the number of symbols.

        Where a phrase cannot go on, it holds the state that the next phrase reaches
        with the symbol, as a negative number. The last symbol is for unseen letters,
        the last state for a phrase that has ended: every symbol starts the next one.
        """
        width = len(self.alphabet) + 1
        table = np.full((len(steps) + 1, width), -1, "i4")
        for state, step in enumerate(steps):
            table[state, list(step)] = [to * width for to in step.values()]
        first = np.where(table[0] >= 0, table[0], len(steps) * width)
        return np.where(table >= 0, table, -1 - first).astype("i4").ravel()

    def phrases(self, pieces: list[np.ndarray]) -> np.ndarray:
        """Number of phrases of each piece of text (rows, from ``letter_runs``) in each language (columns).

        All pieces are cut into stretches, which advance through the automaton together (see ``cuts``).
        """
        stretches = np.array([max(1, -(-len(p) // STRETCH)) for p in pieces])
        starts = (np.cumsum(stretches) - stretches) * STRETCH
        symbols = np.full(stretches.sum() * STRETCH, -1, "i4")
        for piece, start in zip(pieces, starts):
            found = np.minimum(np.searchsorted(self.alphabet, piece), len(self.alphabet) - 1)
            symbols[start:start + len(piece)] = np.where(self.alphabet[found] == piece, found, len(self.alphabet))
        columns = symbols.reshape(-1, STRETCH).T.copy()
        there = columns >= 0
        columns = np.maximum(columns, 0)
        owner, begins_piece = np.repeat(np.arange(len(pieces)), stretches), np.zeros(stretches.sum(), bool)
        begins_piece[starts // STRETCH] = True
        return np.stack([np.bincount(owner, self.cuts(table, columns, there, begins_piece), len(pieces))
                         for table in self.tables], axis=1)

    def cuts(self, table: np.ndarray, columns: np.ndarray, there: np.ndarray, begins_piece: np.ndarray) -> np.ndarray:
        """Number of phrases that start in each stretch (column) when whole pieces are parsed.

        First every stretch is parsed as if a phrase began with it. Then the phrase that really
        reaches into a stretch is followed until one starts where one did before; from there on both ways are
        the same. This is repeated for stretches whose predecessor turned out to end otherwise.
        """
        def step(state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            state = table[state + symbol]
            return np.maximum(state, -1 - state), state < 0

        begun = len(table) - len(self.alphabet) - 1  # where every symbol starts a phrase
        state, starts = np.full(columns.shape[1], begun, "i4"), np.zeros(columns.shape, bool)
        for row, symbol in enumerate(columns):
            state, starts[row] = step(state, symbol)
        starts &= there
        so_far = starts.cumsum(axis=0, dtype="i2")
        counts, entered, free_end, end = so_far[-1].astype("i8"), np.full(len(state), begun), state, state.copy()
        while True:
            redo = np.nonzero(~begins_piece & (entered != np.roll(end, 1)))[0]
            if not len(redo):
                return counts
            state = entered[redo] = end[redo - 1]
            counts[redo], end[redo] = 0, free_end[redo]
            for row, symbol in enumerate(columns):
                state, cut = step(state, symbol[redo])
                cut &= there[row, redo]
                counts[redo] += cut
                met = cut & starts[row, redo]
                if met.any():
                    same = redo[met]
                    counts[same] += so_far[-1, same] - so_far[row, same]
                    redo, state = redo[~met], state[~met]
                    if not len(redo):
                        break
            end[redo] = state

    def costs(self, runs: list[np.ndarray]) -> np.ndarray:
        """Bits that each text (rows) takes as phrases of each language's sample (columns)."""
        total = np.zeros((len(runs), len(self.names)))
        owners, pieces, waiting = [], [], 0
        for k, run in enumerate(runs):
            owners.append(k)
            pieces.append(run)
            waiting += len(run)
            if waiting >= LETTERS_AT_ONCE or k == len(runs) - 1:
                total[owners] = self.phrases(pieces)
                owners, pieces, waiting = [], [], 0
        return total * self.phrase_bits

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang_pred`` and ``score`` for each text."""
        runs = [letter_runs(t or "") for t in texts]
        known = np.array([bool(r.any()) for r in runs], bool)
        if not len(self.names) or not len(runs):
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(runs), "score": [0.0] * len(runs)})
        costs = np.sort(bits := self.costs(runs), axis=1)
        margin = 1 - costs[:, 0] / np.maximum(costs[:, 1], 1e-9) if len(self.names) > 1 else np.ones(len(runs))
        return pd.DataFrame({"lang_pred": np.where(known, self.names[bits.argmin(axis=1)], UNKNOWN),
                             "score": np.where(known, margin, 0.0)})


@cache
def cross_parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """One parser for all tasks of a Python worker."""
    return CrossParser(dict(samples))


def language_samples(docs: DataFrame, usable: Column, id_col: str, text_col: str, lang_col: str) -> dict[str, str]:
    """For each language, whole labelled texts of about ``SAMPLE_CHARS`` characters, at most ``SAMPLE_TEXTS``.

    Rows come in the order of a hash of their id, so the choice does not follow the order of the table.
    """
    order = Window.partitionBy("lang").orderBy(F.length("text") > LONG_TEXT, F.xxhash64("id"), "id", "text")
    rows = docs.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text"))
    chosen = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_TEXTS)
    before = Window.partitionBy("lang").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    chosen = chosen.withColumn("taken", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0))).where(
        F.col("taken") < SAMPLE_CHARS)
    samples: dict[str, str] = {}
    for row in chosen.orderBy("lang", "place").toLocalIterator():
        samples[row.lang] = samples.get(row.lang, "") + row.text + "\n"
    return {lang: text for lang, text in samples.items() if letter_runs(text).any()}


def identify(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the lead over the second language) for every row.

    Texts that are null or have no letter get ``und`` and score 0, as do all texts
    without any sample. Ties go to the first language by name. Whole texts are parsed, and
    repeated rows are judged alike.
    """
    fixed = tuple(sorted(samples.items()))
    kind = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    predict = F.pandas_udf(lambda texts: cross_parser(fixed).predict(texts), kind)
    return docs.select(F.col(id_col).alias("doc_id"), predict(F.col(text_col).cast("string")).alias("found")).select(
        "doc_id", "found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the ids is held out from learning to measure accuracy."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, language_samples(docs, ~held_out, "doc_id", "text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
