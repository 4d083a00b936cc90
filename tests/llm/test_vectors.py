"""Vector search and vector codes against plain numpy over all rows."""

import numpy as np
import pytest

from eventide.llm import codes, nearest
from eventide.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, rank string"


def vector_rows(n: int, seed: int = 1) -> list[tuple]:
    """Invented vectors in clusters, with copies, ties, zeros and rows that can't be used."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + rng.normal(size=8) / 5).tolist(), "x") for i in range(n)]
    rows += [(n + i, rows[0][1], None) for i in range(n // 3)]  # a third of the table is one vector
    return rows + [(-50, None, "x"), (-100, [1.0, None] * 4, "x"), (-150, [float("nan")] * 8, "x"),
                   (-200, [float("inf")] * 8, "x"), (-250, [0.0] * 8, "x"), (None, [1.0] * 8, "x")]


def usable(rows: list[tuple], scale: int) -> tuple[np.ndarray, np.ndarray]:
    good = [(i, v) for i, v, _ in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    return np.array([i for i, _ in good]), np.floor(scale * np.array([v for _, v in good], "f4").astype("f8"))


@pytest.mark.parametrize("leaf_rows, block_queries", [(512, 8192), (4, 7)])
def test_search_equals_comparison_with_all_rows(spark, monkeypatch, leaf_rows, block_queries):
    monkeypatch.setattr(nearest, "LEAF_ROWS", leaf_rows)
    rows = vector_rows(600)
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), "vec_id", "embedding", 256)
    got = nearest.nearest_rows(vectors, vectors.where("vec_id % 50 = 0"), 5, block_queries)
    ids, whole = usable(rows, 256)
    want = []
    for q in np.nonzero(ids % 50 == 0)[0]:
        scores, others = whole @ whole[q], ids != ids[q]
        best = np.lexsort((ids[others], -scores[others]))[:5]
        want += [(ids[q], r + 1, ids[others][b], scores[others][b]) for r, b in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_search_in_few_rows(spark):
    rows = [(0, [1.0, 2.0], ""), (50, [3.0], ""), (50, [-3.0], "")]  # lengths differ, and an id is there twice
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 1)
    got = sorted(map(tuple, nearest.nearest_rows(vectors, vectors, 5).collect()))
    assert got == [(0, 1, 50, 3), (0, 2, 50, -3), (50, 1, 0, -3), (50, 1, 0, 3)]
    assert nearest.nearest_rows(vectors.limit(0), vectors.limit(0), 5).collect() == []


def plain_codes(whole: np.ndarray, parts: int, entries: int, rounds: int):
    all_codes, errors, books = [], [], []
    for part in np.split(whole.astype("i8"), parts, axis=1):
        book = part[:entries].copy()
        for number in range(rounds + 1):
            squares = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            code = squares.argmin(axis=1)
            for e in set(code.tolist()) if number < rounds else ():
                book[e] = part[code == e].sum(axis=0) // (code == e).sum()
        all_codes.append(code)
        errors.append(squares.min(axis=1))
        books.append(book)
    return np.stack(all_codes, 1), np.stack(errors, 1), np.stack(books)


@pytest.mark.parametrize("entries, rounds", [(16, 12), (1, 3), (5000, 2)])
def test_codes_equal_plain_rounds(spark, entries, rounds):
    rows = [r for r in vector_rows(900, seed=3) if r[0] is not None]
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), "vec_id", "embedding", 1024, "rank")
    got, books = codes.vector_codes(vectors, 4, entries, rounds)
    ids, whole = usable(rows, 1024)
    order = np.argsort(ids)
    want_codes, want_errors, want_books = plain_codes(whole[order], 4, entries, rounds)
    got = got.orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == ids[order].tolist()
    assert (np.array([r.codes for r in got]) == want_codes).all()
    assert (np.array([r.errors for r in got]) == want_errors).all()
    assert (books == want_books).all()
    assert {r["rank"] for r in got} == {"x", None}


def test_codes_of_no_vectors(spark):
    table = spark.createDataFrame([(1, None, None)], SCHEMA)
    rows, books = codes.vector_codes(whole_vectors(table, "vec_id", "embedding", 1024))
    assert rows.collect() == [] and books.size == 0
