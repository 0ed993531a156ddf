"""Stored tables survive failed writes, and streams read tables of any layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.functions import parse_iso_date
from carelake.operators import models
from carelake.plans import jobs
from carelake.sources.storage import SchemaMismatchError, Warehouse


def test_failed_overwrite_keeps_the_old_rows(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.overwrite_replace_schema(spark.range(10), "bronze", "t")
    failing = spark.range(10).select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.overwrite_replace_schema(failing, "bronze", "t")
    assert warehouse.read("bronze", "t").count() == 10
    warehouse.overwrite_replace_schema(warehouse.read("bronze", "t").where("id < 3"), "bronze", "t")
    assert warehouse.read("bronze", "t").count() == 3


def test_append_refuses_columns_the_table_lacks(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.append(spark.range(2), "monitoring", "h")
    with pytest.raises(SchemaMismatchError):
        warehouse.append(spark.range(2).withColumn("extra", F.lit(1)), "monitoring", "h")


@pytest.mark.parametrize("job", [jobs.landing_stream_ingest, jobs.appointment_dashboard_stream,
                                 jobs.hospital_revenue_stream, jobs.audit_status_stream])
def test_streams_read_tables_of_several_files(spark, small, scratch, job):
    for name in ("appointments", "doctors", "billing", "audit_log"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    one, several = job(spark, small), job(spark, scratch)
    assert one.count() == several.count() > 0
    assert one.drop(*_doubles(one)).exceptAll(several.drop(*_doubles(one))).count() == 0


def _doubles(df):
    return [name for name, kind in df.dtypes if kind == "double"]


def test_date_with_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",)], "d string")
    assert [r[0] is None for r in rows.select(parse_iso_date("d")).collect()] == [True, False]


def test_forecast_uses_the_whole_history(spark):
    def forecast(first_amount):
        bills = spark.createDataFrame(
            [("t1", "2020-01-15", first_amount), ("t1", "2024-12-15", 100.0), ("t2", "2020-02-01", 50.0)],
            "treatment_id string, bill_date string, amount double").withColumn("bill_date", F.to_date("bill_date"))
        treatments = spark.createDataFrame([("t1", "a1"), ("t2", "a2")], "treatment_id string, appointment_id string")
        visits = spark.createDataFrame([("a1", "d1"), ("a2", "d2")], "appointment_id string, doctor_id string")
        doctors = spark.createDataFrame([("d1", "North"), ("d2", "South")], "doctor_id string, hospital_branch string")
        rows = models.revenue_forecast(bills, treatments, visits, doctors).collect()
        return {(r["department"], r["forecast_month"].month): r["forecast_billed_amount"] for r in rows}

    low, high = forecast(10.0), forecast(5000.0)
    assert {branch for branch, _ in low} == {"North", "South"}
    assert low["North", 1] != high["North", 1]
