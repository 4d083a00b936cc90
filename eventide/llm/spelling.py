"""Spelling variants: rare words that are one letter away from a much more frequent one.

Words are arranged in a trie of their letter-group counts: all words with the
same number of letters in the first group share a branch, which splits by the
second group, and so on. One inserted, deleted or replaced letter adds at most
one letter to a single group and takes at most one from another, so a depth-first
search that may spend one surplus and one deficit reaches every near word.
The words of the leaves it reaches are compared letter by letter.

The upper levels of the trie deal words out to tasks: each task holds one
branch, and gets the words of neighbouring branches that are in reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.staging import written

LETTERS = "[A-Za-zÀ-ÿ]"
# A letter's group is its code point modulo this, which keeps a to z apart.
GROUPS = 32
# Counts above this are taken as this, so that one takes five bits.
MOST = 31
# Branches are split into deeper ones while one has more words, down to MAX_DEPTH levels.
BRANCH_WORDS = 1 << 16
MAX_DEPTH = 12
# Stretches of this many words are not split further inside a task.
LEAF_WORDS = 16
PAIRS_AT_ONCE = 1 << 20


def letter_runs(text: Column, least: int) -> Column:
    """Longest runs of at least ``least`` Latin letters, with A-Z in lower case; null for null."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least},}}+"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, ascii_uppercase, ascii_lowercase))


def word_counts(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and its number of occurrences ``n``, without short and very rare ones; null is no word."""
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least_count)


class Words:
    """Words of a batch as code points, and their letter-group counts."""

    def __init__(self, words: pa.Array):
        self.texts = words
        self.lengths = pc.utf8_length(words).to_numpy().astype("i8")
        self.points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        self.ends = np.cumsum(self.lengths)

    def groups(self) -> np.ndarray:
        owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        counts = np.bincount(owner * GROUPS + self.points % GROUPS, minlength=len(self.lengths) * GROUPS)
        return np.minimum(counts, MOST).reshape(-1, GROUPS).astype("i1")

    def padded(self, width: int) -> np.ndarray:
        """One row of ``width`` code points for each word, with zeros behind its end."""
        rows = np.zeros((len(self.lengths), width), "<u4")
        place = np.arange(len(self.points)) - np.repeat(self.ends - self.lengths, self.lengths)
        inside = place < width
        rows[np.repeat(np.arange(len(self.lengths)), self.lengths)[inside], place[inside]] = self.points[inside]
        return rows


def level_order(words: DataFrame) -> list[int]:
    """Letter groups from the one whose counts vary most among the words, as it splits them best."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, GROUPS))
        for batch in batches:
            counts = Words(batch.column(0)).groups().astype("f8")
            total += [np.full(GROUPS, len(counts)), counts.sum(axis=0), (counts ** 2).sum(axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(GROUPS)), *map(pa.array, total)], ["g", "n", "s", "q"])

    rows = words.select("word").mapInArrow(sums, "g long, n double, s double, q double").groupBy("g").sum(
        "n", "s", "q").collect()
    return [g for _, g in sorted((s * s / max(n, 1) - q, g) for g, n, s, q in rows)]


def branch_depth(words: DataFrame, order: list[int]) -> int:
    """The fewest levels at which no branch has more than ``BRANCH_WORDS`` words."""
    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(branch_of(Words(batch.column(0)).groups()[:, order[:MAX_DEPTH]]))],
                                             ["branch"])

    sizes = written(words.select("word").mapInArrow(branches, "branch long").groupBy("branch").count(), "branches")
    depth = 2
    while depth < MAX_DEPTH:
        above = F.shiftright("branch", 5 * (MAX_DEPTH - depth))
        if (sizes.groupBy(above).agg(F.sum("count").alias("n")).agg(F.max("n")).first()[0] or 0) <= BRANCH_WORDS:
            break
        depth += 1
    return depth


def branch_of(counts: np.ndarray) -> np.ndarray:
    """One number for the first counts of each word, five bits a level."""
    branch = np.zeros(len(counts), "i8")
    for column in counts.T:
        branch = branch << 5 | column
    return branch


def dealt(words: DataFrame, order: list[int], depth: int) -> DataFrame:
    """Every word in its own branch (``home``) and as a visitor in each later branch that it can reach.

    Of two near words in different branches, the one of the earlier branch visits the other.
    """
    ones = np.eye(depth, dtype="i8")
    steps = np.array([*ones, *(ones[a] - ones[b] for a, b in permutations(range(depth), 2)), *-ones])
    # The first level that changes must grow, or the branch is an earlier one.
    steps = np.array([s for s in steps if s[np.nonzero(s)[0][0]] > 0])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Words(batch.column(0)).groups()[:, order[:depth]].astype("i8")
            yield pa.RecordBatch.from_arrays([pa.array(branch_of(counts)), *batch.columns, pa.array(
                np.ones(len(counts), bool))], names)
            for step in steps:
                there = counts + step
                able = np.nonzero(((there >= 0) & (there <= MOST)).all(axis=1))[0]
                yield pa.RecordBatch.from_arrays([pa.array(branch_of(there[able])), *batch.take(pa.array(
                    able)).columns, pa.array(np.zeros(len(able), bool))], names)

    names = ["branch", "word", "n", "home"]
    return words.select("word", "n").mapInArrow(deal, "branch long, word string, n long, home boolean")


def near_pairs(counts: np.ndarray, home: int, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of near words of one branch, as places among its ``home`` words and among all words.

    The words of the branch come first and in the order of their counts.
    """
    parity = np.zeros(len(counts), "u8")
    owner = np.repeat(np.arange(len(counts)), words.lengths)
    np.bitwise_xor.at(parity, owner, np.uint64(1) << (words.points % 64).astype("u8"))
    width = int(min(64, words.lengths.max())) + 1
    letters = words.padded(width)
    pending, size = [], 0
    every = np.arange(len(counts))
    waiting = [(0, 0, home, every, np.ones(len(counts), bool), np.ones(len(counts), bool))]
    while waiting:
        level, low, high, of, surplus, deficit = waiting.pop()
        if high - low > LEAF_WORDS and level < GROUPS:
            values, starts = np.unique(counts[low:high, level], return_index=True)
            for value, start, end in zip(values, low + starts, low + np.append(starts[1:], high - low)):
                extra = value - counts[of, level]
                reach = (extra == 0) | ((extra == 1) & surplus) | ((extra == -1) & deficit)
                if reach.any():
                    extra = extra[reach]
                    waiting.append((level + 1, start, end, of[reach], surplus[reach] & (extra != 1),
                                    deficit[reach] & (extra != -1)))
            continue
        leaf = np.arange(low, high)
        # One changed letter turns the parity of two letters at most.
        close = np.bitwise_count(parity[leaf][:, None] ^ parity[of]) <= 2
        one, other = np.nonzero(close & (of > leaf[:, None]))
        pending.append((leaf[one], of[other]))
        size += len(one)
        if size >= PAIRS_AT_ONCE:
            yield verified(*map(np.concatenate, zip(*pending)), words, letters)
            pending, size = [], 0
    if pending:
        yield verified(*map(np.concatenate, zip(*pending)), words, letters)


def verified(one: np.ndarray, other: np.ndarray, words: Words, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs that differ by exactly one inserted, deleted or replaced letter."""
    longer = words.lengths[one] > words.lengths[other]
    short, long = np.where(longer, other, one), np.where(longer, one, other)
    gap = words.lengths[long] - words.lengths[short]
    near = gap <= 1
    fits = words.lengths[long] < letters.shape[1]
    same = np.nonzero(near & fits & (gap == 0))[0]
    near[same] = (letters[short[same]] != letters[long[same]]).sum(axis=1) == 1
    more = np.nonzero(near & fits & (gap == 1))[0]
    a, b = letters[short[more]], letters[long[more]]
    # Behind the first difference, the longer word must go on like the shorter one, a letter later.
    behind = np.logical_or.accumulate(a != b, axis=1)[:, :-1]
    near[more] = ~(behind & (a[:, :-1] != b[:, 1:])).any(axis=1)
    for i in np.nonzero(near & ~fits)[0]:
        near[i] = one_change(words.texts[int(short[i])].as_py(), words.texts[int(long[i])].as_py())
    return one[near], other[near]


def one_change(short: str, long: str) -> bool:
    """Whether two different words, the second at most a letter longer, are one change apart."""
    first = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[first + (len(short) == len(long)):] == long[first + 1:]


def near_words(counts: DataFrame) -> DataFrame:
    """For each word of ``counts`` (``word``, ``n``) with near ones: their number, and the most frequent of them.

    Columns are ``word``, ``n_near``, ``near_n`` and ``near_word``; of equally frequent near words the first in
    code-point order is taken.
    """
    order = level_order(counts)
    depth = branch_depth(counts, order)

    def compare(branch: pa.Table) -> pa.Table:
        home = np.nonzero(branch.column("home").to_numpy())[0]
        away = np.nonzero(~branch.column("home").to_numpy())[0]
        if not len(home):
            return near_schema.empty_table()
        words = branch.column("word").combine_chunks()
        groups = Words(words).groups()[:, order]
        sorted_home = home[np.lexsort(groups[home].T[::-1])]
        placed = np.concatenate([sorted_home, away])
        words, groups, n = words.take(pa.array(placed)), groups[placed], branch.column("n").to_numpy()[placed]
        rank = np.empty(len(words), "i8")
        rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        number = np.zeros(len(words), "i8")
        best = np.full(len(words), -1)
        for one, other in near_pairs(groups, len(home), Words(words)):
            word, near = np.concatenate([one, other]), np.concatenate([other, one])
            number += np.bincount(word, minlength=len(words))
            known = np.nonzero(best >= 0)[0]
            word, near = np.concatenate([word, known]), np.concatenate([near, best[known]])
            by = np.lexsort((rank[near], -n[near], word))
            first = by[np.unique(word[by], return_index=True)[1]]
            best[word[first]] = near[first]
        found = np.nonzero(number)[0]
        return pa.table([words.take(pa.array(found)), pa.array(number[found]), pa.array(n[best[found]]),
                         words.take(pa.array(best[found]))], schema=near_schema)

    near_schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()),
                             ("near_word", pa.string())])
    parts = dealt(counts, order, depth).groupBy("branch").applyInArrow(
        compare, "word string, n_near long, near_n long, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near_word"))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near_word").alias("near_word"))


def with_roots(forms: DataFrame, steps: int) -> DataFrame:
    """Add ``root``, where following ``form`` from word to word ends, for chains of at most ``steps`` forms."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    for _ in range(max(0, steps - 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(roots, "word")


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """Group the words of ``words`` (one row for each occurrence) with their more frequent spelling.

    One row for each distinct word of at least ``least_letters`` letters and ``least_count`` occurrences: ``word``,
    its ``form`` (the most frequent word one letter away, if at least ``factor`` times as frequent, else null), the
    ``root`` that forms lead to (the word itself without a form), its occurrences ``n``, the number of near words
    ``n_near`` and the form's occurrences ``form_n``. Null words are left out; no words give no rows.
    """
    counts = written(word_counts(words.select("word"), least_letters, least_count), "word-counts")
    near = written(near_words(counts), "near-words")
    joined = written(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("near_n") >= factor * F.col("n"), F.struct("near_word", "near_n")).alias("form")), "word-forms")
    steps, most = 0, (counts.agg(F.max("n")).first()[0] or 0) // least_count
    while most >= factor:  # each form is ``factor`` times as frequent as the one before
        steps, most = steps + 1, most // factor
    roots = with_roots(joined.where("form is not null").select("word", F.col("form.near_word").alias("form")), steps)
    return joined.join(roots.select("word", "root"), "word", "left").select(
        "word", F.col("form.near_word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("form.near_n").alias("form_n"))
