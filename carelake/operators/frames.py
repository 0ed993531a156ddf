"""Small helpers for combining DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping every row (``UNION ALL``)."""
    return reduce(DataFrame.unionByName, frames)


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to a table grouped by ``keys``, so that a key of very many rows is split over tasks.

    Spark would join in the tasks that did the grouping, with all rows of a key in one of them. A
    hash as a further key gives the join shuffles of its own, and adaptive execution splits
    their large partitions. NULL keys match nothing.
    """
    hashed = F.xxhash64(*keys)
    return rows.withColumn("_hash", hashed).join(per_key.withColumn("_hash", hashed), [*keys, "_hash"], how).drop("_hash")


def dealt_by(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with those of equal ``key`` in one task, dealt to as many tasks as the session sets for shuffles.

    For grouping by keys that hardly repeat. Grouped where they are read, nearly all rows of a
    large file would be held in memory or spilled, without getting fewer. Adaptive execution does
    not merge these tasks, so that each has few rows to hold.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
