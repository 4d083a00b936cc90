from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(words: list[str | None], least_letters: int, factor: int = 10) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= least_letters and c >= 2}
    near = {w: [v for v in n if one_letter_apart(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= factor * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def variants(spark, words, **rules) -> list[tuple]:
    return [tuple(r) for r in spelling.spelling_variants(
        spark.createDataFrame([(w, 1) for w in words], "word string, form int"), **rules).collect()]


# Invented words: chains of forms, ties, other alphabets, words longer than any row of letters in the search.
LONG = "ab" * 40
ODD_WORDS = (["morning"] * 2000 + ["mornings"] * 150 + ["morningss"] * 12 + ["mornin"] * 3 + ["mornimg"] * 2
             + ["corning"] * 2000 + ["borning"] * 2 + ["straße"] * 30 + ["strasse"] * 3 + ["Straße"] * 2 + ["слово"] * 40
             + ["слава"] * 2 + ["слов"] * 4 + ["𝒳yz"] * 20 + ["xyz"] * 2 + [LONG] * 50 + [LONG + "a"] * 5 + [LONG[1:]] * 2
             + ["a" * 50] * 40 + ["a" * 49] * 3 + ["a" * 70] * 2 + ["once"] + [None, None, "", ""])


def test_chains_ties_and_odd_words(spark):
    got = variants(spark, ODD_WORDS, least_letters=3)
    assert len(got) == len(set(got))
    assert set(got) == expected(ODD_WORDS, 3)


@pytest.mark.parametrize("branch_words", [1, 1 << 16])
def test_dense_words_equal_comparison_of_all_pairs(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    monkeypatch.setattr(spelling, "MAX_DEPTH", 5)
    words = [f"{a}{b}{c}" * n for a in "abcd" for b in "abé" for c in "bcde" for n in (1, 2)]
    words = [w for i, w in enumerate(words) for _ in range(2 + 40 * (i % 7 == 0))]
    assert set(variants(spark, words, least_letters=2)) == expected(words, 2)


def test_no_words(spark):
    assert variants(spark, []) == []


@settings(max_examples=200, deadline=None)
@given(st.text("abc", max_size=6), st.text("abc", max_size=6))
def test_one_change(a, b):
    short, long = sorted((a, b), key=len)
    if a != b and len(long) - len(short) <= 1:
        assert spelling.one_change(short, long) == one_letter_apart(a, b)


def test_letter_runs(spark):
    texts = [("Große MORNINGS, it's ÀÉmorning×2",), (None,), ("",), ("İstanbul",)]
    rows = spark.createDataFrame(texts, "text string").select(spelling.letter_runs("text", 5)).collect()
    assert [r[0] for r in rows] == [["große", "mornings", "ÀÉmorning×"], None, [], ["stanbul"]]
