"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys above this share of all rows are broadcast; there are at most 1 / FREQUENT_SHARE of them.
FREQUENT_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, n: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each ``key`` and its number of rows in ``n``.

    The few keys with more than ``share`` of the rows are joined where their rows are
    read; all others are shuffled. Both tables are read twice. Null keys match nothing.
    """
    most = share * rows.count()
    frequent = F.broadcast(groups.where(F.col(n) > most))
    others = rows.join(frequent, key, "left_anti").join(groups.where(F.col(n) <= most), key)
    return rows.join(frequent, key).unionByName(others)
