"""Joining rows to a table grouped by the same key, and which shuffles large tables go through."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from carelake.operators import cleansing, profiling
from carelake.operators.frames import dealt_by, join_per_key


def _rows(spark):
    """A key of 20,000 rows, 2,000 keys of one row and some without a key."""
    i = F.col("id")
    return spark.range(22_010).select(i, F.when(i < 20_000, 0).when(i < 22_000, i).alias("k"))


def test_join_per_key_equals_a_plain_join(spark):
    rows = _rows(spark)
    sizes = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    for how in ("inner", "left"):
        found, plain = join_per_key(rows, sizes, ["k"], how), rows.join(sizes, "k", how)
        assert found.columns == plain.columns
        assert sorted(found.collect(), key=str) == sorted(plain.collect(), key=str)


def test_join_per_key_splits_a_large_key(spark):
    """With small limits for skew, the rows of one key are joined in several tasks."""
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        rows = _rows(spark).repartition(8)
        joined = join_per_key(rows, rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")), ["k"])
        tasks = joined.select("id", "k", "n", F.spark_partition_id().alias("task")).collect()
        assert {r["n"] for r in tasks if r["k"] == 0} == {20_000}
        assert len({r["task"] for r in tasks if r["k"] == 0}) > 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def _grouped_where_read(df) -> bool:
    """Whether rows are grouped in the tasks that read them, which hold nearly all of them if keys hardly repeat."""
    return "HashAggregate" in _plan(df).rpartition("Exchange")[2]


def test_dealt_rows_of_a_key_share_a_task(spark):
    dealt = dealt_by(_rows(spark), "k")
    tasks = dealt.select("k", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({r["k"] for r in tasks}) == 2_002
    assert dealt.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_profile_does_not_hold_the_rows_of_a_file(spark):
    assert not _grouped_where_read(profiling.profile_counts(_rows(spark), "rows"))


def test_search_for_copies_does_not_hold_the_rows_of_a_file(spark):
    assert not _grouped_where_read(cleansing.repeated_hashes(_rows(spark)))
