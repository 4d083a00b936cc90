"""Shards of bounded size by extendible hashing.

A shard is a prefix of the rows' hash bits. The directory starts with one
shard; only a shard above the byte limit splits on its next bit, so shards end
at different depths and small ones are never cut.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.staging import written
from eventide.session import new_run_dir, table_path

SHARD_BYTES = 64 << 20
HASH_BITS = 64
BITS_PER_ROUND = 8


def prefix(code: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of a 64-bit code as a number; 0 at depth 0."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    # A shift by 64 would leave the code as it is, hence two shifts.
    return F.call_function("shiftrightunsigned", F.call_function("shiftrightunsigned", code, F.lit(1)),
                           (F.lit(HASH_BITS - 1) - depth).cast("int"))


def assign_shards(rows: DataFrame, keys: list[str], n_bytes: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard``, ``shard_depth``, ``shard_rows`` and ``shard_bytes`` to every row.

    Rows go by a hash of ``keys``. The first half of the code depends on the keys
    alone, the second half also on the row, so that a key that many rows share
    still splits. Every shard holds at most ``limit`` bytes, except one that
    holds a single larger row. Null keys hash like any value, a null size counts
    as 0, an empty table gives no rows, and existing columns with the names of
    the new ones are replaced.
    """
    new = ["shard", "shard_depth", "shard_rows", "shard_bytes"]
    named = [F.col(f"`{k}`") for k in keys]
    by_key, by_row = F.xxhash64(*named), F.xxhash64(*named, F.monotonically_increasing_id())
    code = F.shiftleft(F.shiftright(by_key, 32), 32).bitwiseOR(by_row.bitwiseAND(F.lit(0xFFFFFFFF)))
    pending = written(rows.withColumns({"_size": F.coalesce(n_bytes, F.lit(0)).cast("long"), "_code": code})
                      .drop(*new), "shards")
    total = pending.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    above, depth = -1, min(HASH_BITS - 1, max(0, -(-total // limit)).bit_length() + 3)
    done = []
    while True:
        cells = written(directory(pending, above, depth, limit), "shard-directory")
        placed = pending.withColumn("_cell", prefix(F.col("_code"), depth)).join(cells, "_cell").drop("_cell")
        done.append(placed.where("shard is not null"))
        if depth == HASH_BITS - 1 or cells.where("shard is null").isEmpty():
            return reduce(DataFrame.unionByName, done).drop("_size", "_code")
        pending = written(placed.where("shard is null").drop(*new), "shards")
        above, depth = depth, min(HASH_BITS - 1, depth + BITS_PER_ROUND)


def directory(pending: DataFrame, above: int, depth: int, limit: int) -> DataFrame:
    """For each prefix of ``depth`` bits, the shard it belongs to; null where it must split further.

    A cell's shard is its shortest prefix, longer than ``above`` bits, that fits the limit.
    """
    cells = pending.groupBy(prefix(F.col("_code"), depth).alias("_cell")).agg(
        F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
    depths = F.explode(F.sequence(F.lit(above + 1), F.lit(depth))).alias("depth")
    drop_bits = F.call_function("shiftrightunsigned", F.col("_cell"), (F.lit(depth) - F.col("depth")).cast("int"))
    levels = cells.select("_cell", "bytes", "rows", depths).withColumn("start", drop_bits)
    last = F.lit(HASH_BITS - 1)
    fitting = levels.groupBy("depth", "start").agg(
        F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")).where(
        (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == last))
    bits = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("start"), F.col("depth").cast("int"), F.lit("0")))
    best = levels.join(fitting, ["depth", "start"]).groupBy("_cell").agg(F.min(F.struct(
        F.col("depth").alias("shard_depth"), F.concat(F.lit("s"), bits).alias("shard"),
        "shard_rows", "shard_bytes")).alias("best"))
    return cells.select("_cell").join(best, "_cell", "left").select("_cell", "best.*")


def write_shards(rows: DataFrame, keys: list[str], n_bytes: Column, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``rows`` as Parquet with one folder and one file for each shard."""
    assign_shards(rows, keys, n_bytes, limit).repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents in shards with at most 64 MiB of text each, and read back which shard holds which."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    docs = docs.withColumn("text_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    path = new_run_dir(spark, "document-shards")
    write_shards(docs, ["doc_id"], F.col("text_bytes"), path)
    return spark.read.parquet(path).select("doc_id", "text_bytes", "shard", "shard_depth", "shard_rows", "shard_bytes")
