"""Reading input tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    The plan behind ``df`` then runs once however often the result is used,
    and a lost executor costs no more than rereading files.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a (key, value) table of integers that every executor can hold in memory.
BROADCAST_ROWS = 500_000


def narrow_join(wide: DataFrame, narrow: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join texts to a stored table of a few integers a row.

    The narrow side is counted first. Up to ``BROADCAST_ROWS`` rows it is sent to the
    texts; beyond that both sides are shuffled.
    """
    if narrow.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        narrow = F.broadcast(narrow)
    return wide.join(narrow, on, how)


def computed_once(column: Column) -> Column:
    """``column``, kept by the optimizer from being copied into filters above it.

    A filter on a costly expression is otherwise moved below the projection, and every
    mention of an intermediate column in it is replaced by that column's own expression.
    Filters don't pass a row number.
    """
    return F.when(F.monotonically_increasing_id() >= 0, column)
