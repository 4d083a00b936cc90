"""Vector codes: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are fitted in rounds of assigning parts to entries and moving the
entries to the mean of their parts. Every part keeps two bounds with the round
they were measured in: the distance to its own entry and to the nearest other
one. All codebooks so far are retained, so a bound is corrected by how far
entries really are from where they stood in that round (the norm of the summed
moves), which is never more than the sum of the moves' norms. Only where the corrected
bounds overlap is a part compared with the whole codebook again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.vectors import exact_product, matrix, whole_vectors
from eventide.session import new_run_dir, remove_folder, table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Per part: number of its entry, squared distance to it; then the distance to own and nearest other entry when they
# were last measured, and the rounds that was done in.
STATE = ("codes array<int>, errors array<long>, own array<double>, own_round array<int>, other array<double>, "
         "other_round array<int>")
STATE_NAMES = [field.split()[0] for field in STATE.split(", ")]
ROUNDING = 1e-9


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every entry."""
    return ((rows.astype("i8") ** 2).sum(axis=1)[:, None] - 2 * exact_product(rows, entries)
            + (entries.astype("i8") ** 2).sum(axis=1))


def displacements(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each entry now is from its place in every round, and the furthest of all entries but that one."""
    own = np.linalg.norm(history[-1] - history, axis=2)
    others = np.zeros_like(own)
    if own.shape[1] > 1:
        ranked = np.argsort(own, axis=1)
        rounds = np.arange(len(own))
        others[:] = own[rounds, ranked[:, -1]][:, None]
        others[rounds, ranked[:, -1]] = own[rounds, ranked[:, -2]]
    return own, others


def assign(rows: np.ndarray, history: np.ndarray, state: dict[str, np.ndarray] | None) -> dict[str, np.ndarray]:
    """Nearest entry of the latest codebook for every row; of equally near ones the first.

    ``history`` holds the codebook of every round so far. ``state`` is what this function returned for the same
    rows in an earlier round.
    """
    now, entries = len(history) - 1, history[-1]
    if state is None:
        state = {name: np.zeros(len(rows), "f8" if name in ("own", "other") else "i8") for name in STATE_NAMES}
        doubtful = np.arange(len(rows))
    else:
        moved, others_moved = displacements(history)
        other = (state["other"] - others_moved[state["other_round"], state["codes"]]) * (1 - ROUNDING) - ROUNDING
        own = state["own"] + moved[state["own_round"], state["codes"]]
        # A part that may have another entry is first measured against its own one.
        doubtful = np.nonzero(own * (1 + ROUNDING) >= other)[0]
        exact = ((rows[doubtful] - entries[state["codes"][doubtful]]) ** 2).sum(axis=1)
        state["own"][doubtful], state["own_round"][doubtful] = np.sqrt(exact), now
        doubtful = doubtful[state["own"][doubtful] * (1 + ROUNDING) >= other[doubtful]]
    if len(doubtful):
        squares = squared_distances(rows[doubtful], entries)
        nearest = squares.argmin(axis=1)
        each = np.arange(len(doubtful))
        state["codes"][doubtful], state["own"][doubtful] = nearest, np.sqrt(squares[each, nearest])
        squares[each, nearest] = np.iinfo("i8").max
        state["other"][doubtful] = np.sqrt(squares.min(axis=1)) if len(entries) > 1 else np.inf
        state["own_round"][doubtful] = state["other_round"][doubtful] = now
    state["errors"] = ((rows.astype("i8") - entries.astype("i8")[state["codes"]]) ** 2).sum(axis=1)
    return state


def assigned(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """``rows`` with the state of each part under the latest of the codebooks (round, part, entry, component)."""
    known = "codes" in rows.columns
    kept = rows.drop(*STATE_NAMES)
    names, at = kept.columns, kept.columns.index("vector")
    width = history.shape[1] * history.shape[3]
    sent = rows.sparkSession.sparkContext.broadcast(history)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history = sent.value
        for batch in batches:
            parts = np.split(matrix(batch.column(at), width), history.shape[1], axis=1)
            before = {name: batch.column(name).flatten().to_numpy().reshape(-1, len(parts)).copy()
                      for name in STATE_NAMES} if known else None
            states = [assign(part, history[:, p], before and {name: column[:, p].copy() for name, column in
                                                              before.items()}) for p, part in enumerate(parts)]
            ends = pa.array(np.arange(0, (batch.num_rows + 1) * len(parts), len(parts), "i4"))
            kinds = dict(codes="i4", errors="i8", own="f8", own_round="i4", other="f8", other_round="i4")
            columns = [pa.ListArray.from_arrays(ends, pa.array(np.stack(
                [state[name] for state in states], axis=1).ravel().astype(kind))) for name, kind in kinds.items()]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(names)] + columns, [*names, *STATE_NAMES])

    columns = [*names, *STATE_NAMES] if known else names
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes) + f", {STATE}"
    return rows.select(*[F.col(f"`{c}`") for c in columns]).mapInArrow(measure, schema)


def moved_entries(rows: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; entries without parts stay."""
    parts, _, size = entries.shape
    at = [F.coalesce(F.get("vector", F.col("part") * size + i), F.lit(0)) for i in range(size)]
    # One row for each codebook entry.
    sums = rows.select("vector", F.posexplode("codes").alias("part", "entry")).groupBy("part", "entry").agg(
        F.count("*").alias("n"), F.array(*[F.sum(x) for x in at]).alias("sums")).collect()
    moved = entries.copy()
    for row in sums:
        moved[row.part, row.entry] = [total // row.n for total in row.sums]
    return moved


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with the ``codes`` and squared ``errors`` of their parts, and the codebooks.

    ``vector`` holds whole numbers and is cut into ``parts`` stretches of equal length; vectors are filled up with
    zeros to the longest one's length, and that to a multiple of ``parts``. Codebooks (part, entry,
    component) start as the parts of the rows with the smallest ``vec_id``; rows that share an id are ordered by
    their vectors. Fewer rows than ``entries`` give smaller codebooks, and an empty table gives empty ones.
    Columns other than ``vec_id`` and ``vector`` stay as they are, but none may have a name of the state's columns.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    start = vectors.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()
    width = -(-width // parts) * parts
    book = matrix(start.column(1), width).reshape(-1, parts, width // parts).transpose(1, 0, 2)
    history, rows, old = book[None], vectors, None
    if not start.num_rows:
        return assigned(vectors.limit(0), np.zeros((1, parts, 1, width // parts))).select(
            *vectors.columns, "codes", "errors"), book
    for number in range(rounds + 1):
        path = new_run_dir(spark, "vector-codes")
        assigned(rows, history).write.option("compression", "zstd").parquet(path)
        if old:
            remove_folder(spark, old)
        rows, old = spark.read.parquet(path), path
        if number < rounds:
            history = np.concatenate([history, moved_entries(rows, history[-1])[None]])
    return rows.select(*vectors.columns, "codes", "errors"), history[-1]


def compressed_vectors(spark: SparkSession, tables_dir: str, scale: int = 1024) -> DataFrame:
    """Every vector's code, its error and that of all vectors with its label, and a digest of the codebooks."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    rows, books = vector_codes(whole_vectors(table, "vec_id", "embedding", scale, "label"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    coded = rows.select("vec_id", "label", code.alias("code"),
                        F.aggregate("errors", F.lit(0).cast("long"), lambda a, x: a + x).alias("error"))
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
