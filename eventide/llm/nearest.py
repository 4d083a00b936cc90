"""Exact search for the vectors with the largest inner products.

Vectors are searched in shards of some thousand rows, each with a ball tree of
its own. The inner product of a query with anything in a ball is at most the
one with its centre plus the query's length times the radius; nodes are visited
in the order of this bound, and left out once it is below the query's current
k-th score. That score goes along from shard to shard, and starts from
what the queries find among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.staging import written
from eventide.llm.vectors import exact_product, matrix, whole_vectors
from eventide.session import new_run_dir, table_path

LEAF_ROWS = 512
# Queries that are searched together; they and their current scores are sent to every task.
BLOCK_QUERIES = 8192
FOUND = "query int, vec_id long, score long"
NO_ID = np.iinfo("i8").max
NO_SCORE = np.iinfo("i8").min


@dataclass
class Ball:
    """Rows ``low`` to ``high`` of a shard; ``first_id`` is the smallest id among them."""

    low: int
    high: int
    centre: np.ndarray
    radius: float
    first_id: int
    parts: tuple[Ball, ...] = ()


def ball_tree(vectors: np.ndarray, ids: np.ndarray, order: np.ndarray, low: int, high: int) -> Ball:
    """The tree over ``order[low:high]``, which it rearranges so that every ball is one stretch.

    A ball is halved along the line from its centre to its farthest row. Equal vectors keep their order.
    """
    rows = vectors[order[low:high]]
    centre = rows.mean(axis=0)
    away = np.linalg.norm(rows - centre, axis=1)
    ball = Ball(low, high, centre, float(away.max()), int(ids[order[low:high]].min()))
    if high - low > LEAF_ROWS and ball.radius > 0:
        along = rows @ (rows[away.argmax()] - centre)
        order[low:high] = order[low:high][np.argsort(along, kind="stable")]
        middle = (low + high) // 2
        ball.parts = (ball_tree(vectors, ids, order, low, middle), ball_tree(vectors, ids, order, middle, high))
    return ball


class Best:
    """The ``k`` best rows of each query so far: larger scores first, then smaller ids."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: tuple[np.ndarray, np.ndarray]):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.floor_scores, self.floor_ids = floor
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.full((len(queries), k), NO_ID)

    def limits(self, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id that a row must reach to count for these queries."""
        scores, ids = self.scores[of, -1], self.ids[of, -1]
        known, known_ids = self.floor_scores[of], self.floor_ids[of]
        ahead = (known > scores) | ((known == scores) & (known_ids < ids))
        return np.where(ahead, known, scores), np.where(ahead, known_ids, ids)

    def bound(self, of: np.ndarray, ball: Ball) -> np.ndarray:
        """No row of the ball scores more than this with these queries."""
        product, length = self.queries[of] @ ball.centre, self.lengths[of]
        slack = 1e-9 * length * (np.linalg.norm(ball.centre) + ball.radius) + 1e-9
        return np.floor(product + length * ball.radius + slack)

    def promising(self, of: np.ndarray, bound: np.ndarray, ball: Ball) -> np.ndarray:
        scores, ids = self.limits(of)
        return (bound > scores) | ((bound == scores) & (ball.first_id <= ids))

    def add(self, of: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare queries with all the given rows."""
        scores = exact_product(self.queries[of], vectors)
        least, least_ids = self.limits(of)
        better = (scores > least[:, None]) | ((scores == least[:, None]) & (ids <= least_ids[:, None]))
        query, row = np.nonzero(better & (ids != self.query_ids[of][:, None]))
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, self.k)])
        scores = np.concatenate([scores[query[:len(row)], row], self.scores[of[touched]].ravel()])
        ids = np.concatenate([ids[row], self.ids[of[touched]].ravel()])
        order = np.lexsort((ids, ~scores, query))  # ~ turns the order of whole numbers round
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.scores[of[query[kept]], place[kept]] = scores[order][kept]
        self.ids[of[query[kept]], place[kept]] = ids[order][kept]


def search(best: Best, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Branch and bound of all queries over one shard."""
    order = np.argsort(ids, kind="stable")
    top = ball_tree(vectors, ids, order, 0, len(ids))
    ids, vectors = ids[order], vectors[order]
    every = np.arange(len(best.queries))
    # What is pushed last is visited first.
    waiting = [(top, every, best.bound(every, top))]
    while waiting:
        ball, of, bound = waiting.pop()
        left = best.promising(of, bound, ball)
        of = of[left]
        if not len(of):
            continue
        if not ball.parts:
            best.add(of, ids[ball.low:ball.high], vectors[ball.low:ball.high])
            continue
        one, other = ball.parts
        bounds = best.bound(of, one), best.bound(of, other)
        first = (bounds[0] > bounds[1]) | ((bounds[0] == bounds[1]) & (one.first_id <= other.first_id))
        waiting += [(part, of[chosen], bounds[i][chosen]) for i, part, chosen in (
            (0, one, ~first), (1, other, first), (1, other, ~first), (0, one, first))]


def best_rows(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int,
              floor: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``query`` (its place), ``vec_id`` and ``score`` of the ``k`` best rows of each query, ranked by ``rank``."""
    sent = vectors.sparkSession.sparkContext.broadcast((query_ids, queries, floor))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, floor = sent.value
        best = Best(query_ids, queries, k, floor)
        for batch in batches:
            if batch.num_rows:
                width = max(queries.shape[1], int(np.diff(batch.column(1).offsets.to_numpy()).max()))
                search(best, batch.column(0).to_numpy(), matrix(batch.column(1), width)[:, :queries.shape[1]])
        query, place = np.nonzero(best.ids != NO_ID)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype("i4")), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])],
            ["query", "vec_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = vectors.select("vec_id", "vector").mapInArrow(find, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_rows(vectors: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` are rows of ``vectors`` (``vec_id`` and ``vector``, whole numbers). Rows with the query's own id
    are left out, ties go to the smaller id, and fewer rows than ``k`` are all returned. Queries that
    share an id are searched one by one. Vectors of different lengths count as filled up with zeros. Rows
    with a null id take no part. Without queries there are no rows.
    """
    spark = vectors.sparkSession
    vectors, queries = vectors.where("vec_id is not null"), queries.where("vec_id is not null")
    blocks = max(1, -(-queries.count() // block_queries))
    path = new_run_dir(spark, "nearest-rows")
    dealt = written(queries.select("vec_id", "vector", F.pmod(F.xxhash64(
        F.monotonically_increasing_id()), F.lit(blocks)).alias("block")), "queries")
    for number in range(blocks):
        block = dealt.where(F.col("block") == number).select("vec_id", "vector")
        rows = block.toArrow()  # about block_queries rows
        sizes = np.diff(rows.column(1).combine_chunks().offsets.to_numpy())
        ids, values = rows.column(0).to_numpy(), matrix(rows.column(1), int(sizes.max(initial=1)))
        nothing = np.full(len(ids), NO_SCORE), np.full(len(ids), NO_ID)
        scores, last = nothing
        for row in best_rows(block, ids, values, k, nothing).where(F.col("rank") == k).collect():
            scores[row.query], last[row.query] = row.score, row.vec_id
        names = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(ids)), pa.int32()), "query_id": ids}))
        best_rows(vectors, ids, values, k, (scores, last)).join(names, "query").select(
            "query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)


def similar_vectors(spark: SparkSession, tables_dir: str, k: int = 5, scale: int = 256, every: int = 50) -> DataFrame:
    """For one in ``every`` vectors, by id, the ``k`` most similar others."""
    vectors = whole_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")), "vec_id", "embedding", scale)
    return nearest_rows(vectors, vectors.where(F.col("vec_id") % every == 0), k)
