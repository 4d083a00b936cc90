"""Consumer-group positions from a commit history, and what a restart reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.sources.topic import RECORD_COLUMNS


def latest_commits(commits: DataFrame) -> DataFrame:
    """Current committed position of every (group_id, topic, partition).

    The commit with the latest ``committed_at`` wins, the largest offset among
    commits at the same instant; a rewind is still the answer. ``commits``
    counts distinct (committed_offset, committed_at) pairs.
    """
    latest = F.max_by(
        F.struct("committed_offset", "committed_at"),
        F.struct("committed_at", "committed_offset"),
    )
    return (
        commits.groupBy("group_id", "topic", "partition")
        .agg(
            latest.alias("latest"),
            F.count_distinct("committed_offset", "committed_at").alias("commits"),
        )
        .select(
            "group_id",
            "topic",
            "partition",
            F.col("latest.committed_offset").alias("committed_offset"),
            F.col("latest.committed_at").alias("committed_at"),
            "commits",
        )
    )


def partition_bounds(records: DataFrame) -> DataFrame:
    """log_start (smallest offset) and end_offset (largest + 1) per topic partition."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("end_offset")
    )


def consumer_lag(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Records between a group's committed position and the end of each partition.

    One row per partition present in ``records``; without a commit the lag
    counts from the log start.
    """
    latest = latest_commits(commits.where(F.col("group_id") == group_id)).select(
        "topic", "partition", "committed_offset"
    )
    return (
        partition_bounds(records)
        .join(latest, ["topic", "partition"], "left")
        .select(
            F.lit(group_id).alias("group_id"),
            "topic",
            "partition",
            "log_start",
            "end_offset",
            "committed_offset",
            (F.col("end_offset") - F.coalesce("committed_offset", "log_start")).alias("lag"),
        )
    )


def resume_from_commits(records: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records a group reads when it restarts from its committed offsets.

    Every record at or after its partition's committed offset; partitions the
    group never committed yield nothing (reset to latest).
    """
    latest = latest_commits(
        commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    ).select("partition", "committed_offset")
    # One row per committed partition: small by construction, so it is broadcast.
    return (
        records.where(F.col("topic") == topic)
        .join(F.broadcast(latest), "partition")
        .where(F.col("offset") >= F.col("committed_offset"))
        .select(*RECORD_COLUMNS)
    )


def lag_at_commits(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Where each partition ended when a commit was made, and how far the commit was behind.

    ``log_end`` is the smallest offset with a record time after the commit, else the
    partition's end. Records are reduced to one row per minute; only the
    minute of a commit itself is compared record by record.
    """
    place = ["topic", "partition"]
    recs = records.select(*place, "offset", "timestamp", F.date_trunc("minute", "timestamp").alias("minute"))
    made = commits.select("group_id", *place, "committed_at", "committed_offset").distinct().withColumn(
        "minute", F.date_trunc("minute", "committed_at"))
    minutes = recs.groupBy(*place, "minute").agg(F.min("offset").alias("first")).unionByName(
        made.select(*place, "minute"), allowMissingColumns=True)
    later = Window.partitionBy(*place).orderBy(F.col("minute").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    after = minutes.where(F.col("minute").isNotNull()).groupBy(*place, "minute").agg(F.min("first").alias("first")).select(
        *place, "minute", F.min("first").over(later).alias("after"))
    same_minute = made.join(recs, [*place, "minute"]).where(F.col("timestamp") > F.col("committed_at")).groupBy(
        *place, "committed_at").agg(F.min("offset").alias("within"))
    log_end = F.coalesce(F.least("within", "after"), F.col("end_offset"))
    return (
        made.join(after, [*place, "minute"], "left")
        .join(same_minute, [*place, "committed_at"], "left")
        .join(partition_bounds(records), place, "left")
        .select("group_id", *place, "committed_at", "committed_offset", log_end.alias("log_end"),
                (log_end - F.col("committed_offset")).alias("lag"))
    )
