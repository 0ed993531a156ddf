"""Stored tables: schema guards, appends across sessions, repeatable refreshes."""

from __future__ import annotations

import datetime as dt
import logging
import os
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from carelake.plans import refresh
from carelake.session import shared_root
from carelake.sources.datasets import AUDIT_TABLE
from carelake.sources.storage import SchemaMismatchError, Warehouse, conform_to_schema


def test_keep_schema_refuses_changes_and_replaces_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    wh.overwrite_keep_schema(a, "bronze", "t")
    wh.overwrite_keep_schema(a, "bronze", "t")
    assert wh.read("bronze", "t").count() == 2
    for other in (spark.createDataFrame([(1, "x")], "id bigint, v string"),
                  spark.createDataFrame([("x", 1)], "v string, id int"),
                  spark.createDataFrame([(1, "x")], "key int, v string")):
        with pytest.raises(SchemaMismatchError):
            wh.overwrite_keep_schema(other, "bronze", "t")
    assert wh.read("bronze", "t").count() == 2


def test_replace_schema(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite_replace_schema(spark.createDataFrame([(1,)], "a int"), "gold", "m")
    wh.overwrite_replace_schema(spark.createDataFrame([("x", 2.0)], "b string, c double"), "gold", "m")
    assert wh.read("gold", "m").columns == ["b", "c"]


def test_append_keeps_rows_across_sessions(spark, scratch):
    first = Warehouse(spark.newSession(), scratch)
    first.append(spark.createDataFrame([(1, "a")], "id int, v string"), "monitoring", "h")
    second = Warehouse(spark.newSession(), scratch)
    second.append(spark.createDataFrame([("b", 2)], "v string, id int"), "monitoring", "h")
    got = sorted(tuple(r) for r in Warehouse(spark, scratch).read("monitoring", "h").collect())
    assert got == [(1, "a"), (2, "b")]


def test_conform_to_schema(spark):
    target = spark.createDataFrame([], "a bigint, b string, c double").schema
    df = spark.createDataFrame([("x", 1)], "b string, a int")
    out = conform_to_schema(df, target)
    assert out.columns == ["a", "b", "c"] and out.schema["a"].dataType.simpleString() == "bigint"
    assert tuple(out.first()) == (1, "x", None)


def test_publish_and_verify(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.publish_and_verify(spark.range(7), "gold", "n") == (7, 7)


def test_sql_reads_the_tables_of_its_own_warehouse(spark, scratch):
    one, other = Warehouse(spark, f"{scratch}/one"), Warehouse(spark, f"{scratch}/other")
    one.overwrite_replace_schema(spark.range(3), "gold", "numbers")
    other.overwrite_replace_schema(spark.range(5), "gold", "numbers")
    statement = "SELECT count(*) AS n, '{{}}' AS braces FROM {gold.numbers} a JOIN {gold.numbers} b USING (id)"
    counts = [wh.sql(statement) for wh in (one, other, one)]
    assert [tuple(df.first()) for df in counts] == [(3, "{}"), (5, "{}"), (3, "{}")]
    for wrong in ("SELECT * FROM {gold.absent}", "SELECT nothing FROM {gold.numbers}", "SELEKT 1"):
        with pytest.raises(Exception):
            one.sql(wrong)


def test_refresh_twice_and_audit_twice(spark, small, scratch, caplog):
    wh = Warehouse(spark, scratch)
    with caplog.at_level(logging.INFO, refresh.__name__):
        first = refresh.full_refresh(spark, small, wh, "run-1", dt.datetime(2026, 1, 1, 6, 0))
    assert sum("NULL cells" in message for message in caplog.messages) == 5
    tables_once = sorted(tuple(r) for r in refresh.stored_tables(wh).collect())
    second = refresh.full_refresh(spark.newSession(), small, Warehouse(spark.newSession(), scratch),
                                  "run-2", dt.datetime(2026, 1, 2, 6, 0))
    tables_twice = sorted(tuple(r) for r in refresh.stored_tables(wh).collect())
    assert tables_once == tables_twice
    history = wh.read("monitoring", AUDIT_TABLE)
    assert history.count() == 10
    strip = [c for c in first.columns if c not in ("run_id", "run_timestamp")]
    assert sorted(tuple(r) for r in first.select(strip).collect()) == sorted(
        tuple(r) for r in second.select(strip).collect())
    assert {r["run_timestamp"] for r in history.where("run_id = 'run-1'").collect()} == {
        dt.datetime(2026, 1, 1, 6, 0)}


def test_missing_silver_table_gives_failed_row(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    refresh.bronze_ingest(spark, small, wh)
    rows = {r["table_name"]: r for r in refresh.audit_figures(spark, small, wh)}
    assert all(r["pipeline_status"] == "FAILED" and r["error_message"] for r in rows.values())
    assert rows["patients"]["landing_record_count"] > 0
    assert rows["patients"]["silver_record_count"] == 0


def test_layers_are_queryable_with_sql(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    refresh.bronze_ingest(spark, small, wh)
    refresh.silver_refresh(wh)
    refresh.gold_refresh(wh)
    names = refresh.register_layers(wh)
    assert "gold.gold_patient_summary" in names and "silver.appointments" in names
    n = spark.sql("SELECT count(*) AS n FROM gold.gold_patient_summary").first()["n"]
    assert n == spark.sql("SELECT count(*) AS n FROM silver.patients").first()["n"]
    assert "gold" in [d.name for d in spark.catalog.listDatabases()]


def test_missing_mart_counts_zero_and_does_not_fail(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    refresh.bronze_ingest(spark, small, wh)
    refresh.silver_refresh(wh)
    rows = {r["table_name"]: r for r in refresh.audit_figures(spark, small, wh)}
    assert all(r["gold_record_count"] == 0 for r in rows.values())
    assert rows["patients"]["pipeline_status"] == "SUCCESS"
    assert rows["patients"]["silver_record_count"] > 0


def test_working_folder_outside_local_mode():
    """Without a shared folder a cluster session is refused; one set on the context is used."""
    spark = MagicMock()
    context = spark.sparkContext
    spark.conf.get.return_value = context.getConf().get.return_value = context.getCheckpointDir.return_value = None
    context.master = "yarn"
    with pytest.raises(ValueError):
        shared_root(spark)
    context.getCheckpointDir.return_value = "hdfs://store/work"
    assert shared_root(spark) == "hdfs://store/work"


def test_several_tasks_can_read_a_stored_file(spark, scratch):
    """A task reads whole row groups, so a file of 24 MB has more than one."""
    wh = Warehouse(spark, scratch)
    wh.overwrite_keep_schema(spark.range(3_000_000).selectExpr("xxhash64(id) AS v").coalesce(1), "bronze", "t")
    file, = (f for f in os.listdir(wh.files("bronze", "t")) if f.endswith(".parquet"))
    assert pq.ParquetFile(f"{wh.files('bronze', 't')}/{file}").num_row_groups > 1
