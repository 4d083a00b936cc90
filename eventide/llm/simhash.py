"""Near-duplicate detection on 64-bit SimHash fingerprints.

Fingerprints that differ in at most ``distance`` bits are found by the general
pigeonhole principle: the bits are dealt into groups with thresholds that sum to
``distance`` - groups + 1, and any such pair is within the threshold in at
least one group. Correlated bits share a group, and dynamic programming gives
each group the threshold with the fewest estimated candidates. Each fingerprint
then probes the groups' values near its own, and every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.components import components
from eventide.llm.hot_keys import join_groups
from eventide.llm.staging import written
from eventide.session import table_path

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Bucket size from which fingerprints are compared in blocks inside a task
# instead of by a join that returns each pair.
CROWD = 64
BLOCK = 2048


def text_fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A bit is 1 if more than half of the shingle hashes have it.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends[:-1]]
    hashes = [xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[size - 1:] or ends[-1:])]
    ones = np.zeros(BITS, "i8")
    for at in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[at:at + (1 << 16)], ">u8")
        ones += np.unpackbits(block.view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="u4")
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a long."""
    simhash = F.pandas_udf(lambda texts: texts.map(lambda t: text_fingerprint(t, size)).astype("int64"), T.LongType())
    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.coalesce(F.col(text_col), F.lit(""))).alias("print"))


def unpacked(prints: np.ndarray) -> np.ndarray:
    """One row of 0 and 1 for each fingerprint; column k is the bit of value 2**k."""
    return np.unpackbits(np.ascontiguousarray(prints, "<i8").view("u1").reshape(-1, 8), axis=1, bitorder="little")


def bit_correlation(prints: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of fingerprints, share of ones in each bit, and absolute correlation of all pairs of bits."""
    def together(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for frame in frames:
            bits = unpacked(frame["print"].to_numpy()).astype("f4")
            total += bits.T @ bits
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel()})

    both = np.zeros((BITS, BITS))
    for i, j, n in prints.mapInPandas(together, "i int, j int, n double").groupBy("i", "j").sum("n").collect():
        both[i, j] = n
    count = max(1, prints.count())
    ones = np.diag(both) / count
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    return count, ones, np.abs(both / count - np.outer(ones, ones)) / np.outer(spread, spread)


def bit_groups(correlation: np.ndarray, n: int) -> list[list[int]]:
    """Deal the bits into ``n`` groups of equal size, each grown by the bit most correlated with it."""
    free, groups = set(range(BITS)), []
    for left in range(n, 0, -1):
        group = [min(free, key=lambda b: (-correlation[b, sorted(free - {b})].sum(), b))]
        free -= set(group)
        while len(group) < (len(free) + len(group)) // left:
            group.append(min(free, key=lambda b: (-correlation[b, group].sum(), b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def within(ones: np.ndarray, most: int) -> np.ndarray:
    """Probability that two fingerprints differ in at most 0, 1, ... ``most`` of the bits with these shares of ones."""
    exactly = np.zeros(most + 1)
    exactly[0] = 1
    for p in 2 * ones * (1 - ones):
        exactly = exactly * (1 - p) + np.concatenate([[0], exactly[:-1]]) * p
    return np.cumsum(exactly)


def thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds whose increments by one sum to ``distance`` + 1; -1 leaves a group out.

    ``costs[g][t]`` is the cost of threshold t in group g.
    """
    best = {0: (0.0, [])}
    for cost in costs:
        options = {}
        for used, (total, chosen) in best.items():
            for t in range(-1, distance + 1 - used):
                option = (total + (cost[t] if t >= 0 else 0), [*chosen, t])
                options[used + t + 1] = min(options.get(used + t + 1, option), option)
        best = options
    return best[distance + 1]


def search_plan(prints: DataFrame, distance: int) -> list[tuple[int, list[int]]]:
    """For each bit group in use: its mask, and the changes of its bits to probe, as signed longs.

    Pairs with equal values in a group are counted over all fingerprints; the bits'
    shares of ones extend the count to pairs that differ.
    """
    count, ones, correlation = bit_correlation(prints)
    layouts = [bit_groups(correlation, n) for n in range(2, distance + 2)]
    masks = [(g, signed(sum(1 << b for b in bits))) for g, bits in enumerate(b for groups in layouts for b in groups)]
    values = prints.select(F.inline(F.array(*[F.struct(
        F.lit(g).alias("g"), F.col("print").bitwiseAND(F.lit(mask)).alias("value")) for g, mask in masks])))
    equal = dict(values.groupBy("g", "value").count().groupBy("g").agg(
        F.sum(F.expr("count * (count - 1) / 2"))).collect())
    plans, g = [], 0
    for groups in layouts:
        costs = []
        for bits in groups:
            near = within(ones[bits], distance)
            pairs = np.maximum(equal.get(g, 0), near[0] * count * (count - 1) / 2) * near / max(near[0], 1e-300)
            costs.append([float(pairs[t] + count * sum(comb(len(bits), k) for k in range(t + 1)))
                          for t in range(distance + 1)])
            g += 1
        plans.append((*thresholds(costs, distance), groups))
    _, chosen, groups = min(plans, key=lambda plan: plan[0])
    return [(signed(sum(1 << b for b in bits)),
             [signed(sum(1 << b for b in flips)) for k in range(t + 1) for flips in combinations(bits, k)])
            for bits, t in zip(groups, chosen) if t >= 0]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (``print``) at most ``distance`` bits apart.

    Between sparse buckets each pair is a link. In a crowded bucket, whose pairs
    would grow with the square of its size, blocks of fingerprints are compared
    and only the links that hold them together are returned.
    """
    plan = search_plan(prints, distance)

    def near_values(g: int, mask: int, flips: list[int]) -> Column:
        own = F.col("print").bitwiseAND(F.lit(mask))
        return F.transform(F.array(*map(F.lit, flips)), lambda flip: F.struct(
            F.lit(g).alias("g"), own.bitwiseXOR(flip).alias("value")))

    def entries(of) -> DataFrame:
        lists = [near_values(g, mask, of(flips)) for g, (mask, flips) in enumerate(plan)]
        return prints.select("print", F.inline(F.flatten(F.array(*lists))))

    owners = written(entries(lambda flips: flips[:1]), "fingerprint-owners")  # the first changes nothing
    probes = entries(lambda flips: flips)
    crowds = written(owners.groupBy("g", "value").count().where(F.col("count") > CROWD).drop("count"), "crowds")
    close = F.expr(f"bit_count(a ^ b) <= {distance}")
    sparse = owners.join(crowds, ["g", "value"], "left_anti").withColumnRenamed("print", "b")
    pairs = probes.withColumnRenamed("print", "a").join(sparse, ["g", "value"]).where((F.col("a") < F.col("b")) & close)
    return pairs.select("a", "b").unionByName(
        crowd_links(owners.join(crowds, ["g", "value"]), probes.join(crowds, ["g", "value"]), distance))


def crowd_links(owners: DataFrame, probes: DataFrame, distance: int) -> DataFrame:
    """Links that connect each bucket's owners with its probes, compared block by block.

    A bucket with more than ``BLOCK`` fingerprints on either side is dealt over
    several tasks, one for each pair of blocks.
    """
    bucket = ["g", "value"]
    sizes = written(owners.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).alias("owner_blocks")).join(
        probes.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).alias("probe_blocks")), bucket), "crowd-sizes")

    def dealt(rows: DataFrame, own: str, other: str, is_owner: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("print"), F.col(f"{own}_blocks")).alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
        return rows.join(sizes, bucket).select(*bucket, "print", F.lit(is_owner).alias("is_owner"), block, every)

    def connect(frame: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(frame["print"][frame["is_owner"]].to_numpy())
        probe = np.unique(frame["print"][~frame["is_owner"]].to_numpy())
        if not len(own) or not len(probe):
            return pd.DataFrame({"a": [], "b": []}, dtype="i8")
        near = np.bitwise_count((own[:, None] ^ probe[None, :]).view("u8")) <= distance
        # The smallest number that reaches a fingerprint spreads along the links.
        owned, probed = np.arange(len(own)), np.full(len(probe), len(own))
        while True:
            probed = np.minimum(probed, np.where(near, owned[:, None], len(own)).min(axis=0))
            spread = np.minimum(owned, np.where(near, probed[None, :], len(own)).min(axis=1))
            if (spread == owned).all():
                break
            owned = spread
        linked = probed < len(own)
        return pd.DataFrame({"a": np.concatenate([own, probe[linked]]),
                             "b": np.concatenate([own[owned], own[probed[linked]]])}).query("a != b")

    rows = dealt(owners, "owner", "probe", True).unionByName(dealt(probes, "probe", "owner", False))
    return rows.groupBy(*bucket, "owner", "probe").applyInPandas(connect, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                distance: int = MAX_DISTANCE) -> DataFrame:
    """For every row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``distance`` bits reach.
    Null and empty texts have fingerprint 0 and link like any other. Rows that share
    an id count as one more copy; null ids never name a component unless it has no
    other. An empty table gives no rows.
    """
    rows = written(fingerprints(docs, id_col, text_col, size), "fingerprints")
    groups = written(rows.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")),
                     "fingerprint-groups")
    linked = written(components(near_links(groups.select("print"), distance)), "components").join(
        groups.withColumnRenamed("print", "node"), "node")
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    merged = linked.join(firsts, "root").select(F.col("node").alias("print"), "component_id")
    found = written(groups.join(merged, "print", "left").select(
        "print", "n", F.coalesce("component_id", "first_id").alias("component_id")), "near-copy-groups")
    return join_groups(rows, found, "print", "n").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                     distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component, the document with the smallest id stays.

    Ids must tell documents apart: rows that share an id stay or go together, and
    rows with a null id stay. All columns are kept as they are.
    """
    found = near_copies(docs, id_col, text_col, size, distance)
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copies(spark.read.parquet(table_path(tables_dir, "documents")))
