"""The whole chain on a tiny hospital with hand-computed answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators import marts, reports
from carelake.plans.layers import Layers
from carelake.sources.landing import read_csv
from tests.golden import AUDIT_SCHEMA_DDL, write_audit, write_landing


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory):
    folder = write_landing(str(tmp_path_factory.mktemp("landing")))
    return Layers(spark, folder, fmt="csv")


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_patient_summary(layers):
    s = layers.silver
    got = rows(marts.patient_summary(s["patients"], s["appointments"], s["treatments"], s["billing"]),
               "patient_id")
    assert got == [
        ("P1", "Ana Ruiz", "F", "NorthCare", 2, 2, 2, 150.5, 150.5, 110.5, 40.0),
        ("P2", "Ben Okafor", "M", "Unknown", 2, 0, 2, 425.25, 425.25, 0.0, 425.25),
        ("P3", "Chen Unknown", "F", "SouthCare", 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_doctor_performance(layers):
    s = layers.silver
    got = rows(marts.doctor_performance(s["doctors"], s["appointments"], s["treatments"]), "doctor_id")
    assert got == [
        ("D1", "Dana Weiss", "Cardiology", "Central", 3, 2, 0, 3, 160.5),
        ("D2", "Eli Stone", "Oncology", "Unknown", 1, 0, 1, 1, 400.0),
        ("D3", "Fay Lund", "Pediatrics", "East", 0, 0, 0, 0, 0.0),
    ]


def test_appointment_dashboard(layers):
    s = layers.silver
    got = marts.appointment_dashboard(s["appointments"], s["doctors"]).collect()
    got = sorted((str(r[0]), r[1], r[2], r[3], r[4], r[5]) for r in got)
    assert got == sorted([
        ("2024-01-01", "Completed", "Central", 1, 1, 0),
        ("2024-01-01", "completed", "Central", 1, 1, 0),
        ("2024-01-02", "Cancelled", "Unknown", 1, 0, 1),
        ("2024-01-03", "Canceled", None, 1, 0, 0),
        ("None", "Unknown", "Central", 1, 0, 0),
    ])


def test_treatment_analysis(layers):
    got = rows(marts.treatment_analysis(layers.silver["treatments"]), "treatment_type")
    assert got == [
        ("MRI", 3, 100.0, 0.0, 200.0, 300.0),
        ("Unknown", 1, 25.25, 25.25, 25.25, 25.25),
        ("X-Ray", 2, 30.25, 10.0, 50.5, 60.5),
    ]


def test_hospital_revenue(layers):
    got = marts.hospital_revenue(layers.silver["billing"]).collect()
    got = sorted((str(r[0]), *r[1:]) for r in got)
    assert got == sorted([
        ("2024-01-05", "PAID", "Card", 1, 50.5, 50.5, 0.0),
        ("2024-01-05", "Paid", "Card", 1, 60.0, 60.0, 0.0),
        ("2024-01-05", "Pending", "Card", 1, 40.0, 0.0, 40.0),
        ("2024-01-06", "Failed", "Insurance", 1, 200.0, 0.0, 200.0),
        ("2024-01-06", "Unknown", "Cash", 1, 25.25, 0.0, 25.25),
        ("2024-01-07", "Paid", "Cash", 2, 75.0, 75.0, 0.0),
    ])


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    path = write_audit(str(tmp_path_factory.mktemp("audit")))
    return spark.read.option("header", True).schema(AUDIT_SCHEMA_DDL).csv(path)


def test_run_history(history):
    got = [(r["run_id"], r["status"], r["bronze_records"], r["silver_records"], r["records_removed"],
            None if r["dq_pct"] is None else round(float(r["dq_pct"]), 6))
           for r in reports.run_history(history).collect()]
    assert got == [("r3", "FAILED", 30, 20, 10, 66.666667), ("r2", "FAILED", 0, 0, 0, None),
                   ("r1", "HEALTHY", 40, 37, 3, 92.5)]


def test_latest_run_reports(history):
    assert [tuple(r) for r in reports.latest_run(history).select("run_id").collect()] == [("r3",)]
    assert [tuple(r) for r in reports.dq_breakdown(history).collect()] == [
        ("Valid Records", 20), ("Rejected Records", 10), ("Duplicate Records", 5), ("Null Records", 8)]
    assert [r["value"] for r in reports.run_flow(history).collect()] == [
        "2", "30", "20", "10", "5", "66.67", "FAILED"]
    kpis = reports.latest_run_kpis(history).first()
    assert kpis["files_received"] == 2 and kpis["pipeline_status"] == "FAILED"
    assert str(reports.latest_run_kpis(history).schema["dq_pct"].dataType) == "DecimalType(38,14)"


def test_empty_history_is_healthy(history):
    empty = history.where(F.lit(False))
    k = reports.latest_run_kpis(empty).first()
    assert (k["files_received"], k["bronze_records"], k["dq_pct"], k["pipeline_status"]) == (
        0, None, None, "HEALTHY")
    assert reports.latest_run(empty).count() == 0
    assert [r["value"] for r in reports.dq_breakdown(empty).collect()] == [0, 0, 0, 0]


def test_seven_runs_of_eight(spark, history):
    eight = history.withColumn("run_id", F.concat("run_id", F.lit("-"), F.col("table_name")))
    eight = eight.unionByName(eight.withColumn("run_id", F.concat("run_id", F.lit("b"))))
    runs = eight.select("run_id").distinct().count()
    assert runs >= 8
    assert reports.run_history(eight).count() == 7
    assert reports.dq_trend(eight).count() == runs


def test_csv_inference_and_declared_schema(spark, tmp_path):
    path = tmp_path / "ids.csv"
    path.write_text("id,name\n007,a\n", encoding="utf-8")
    assert read_csv(spark, str(path)).first()["id"] == 7
    assert read_csv(spark, str(path), schema=spark.createDataFrame([], "id string, name string").schema
                    ).first()["id"] == "007"


def test_rows_of_a_named_run_and_history_order(history):
    got = [(r["run_id"], r["table_name"]) for r in reports.run_rows(history, "r1").collect()]
    assert got == [("r1", "appointments"), ("r1", "patients")]
    order = [(r["run_id"], r["table_name"]) for r in reports.audit_history(history).collect()]
    assert order == [("r3", "appointments"), ("r3", "patients"), ("r2", "appointments"),
                     ("r2", "patients"), ("r1", "appointments"), ("r1", "patients")]


def test_failure_rate_counts_each_run_once(history):
    doubled = history.unionByName(history.where("run_id = 'r1'"))
    got = {r["table_name"]: r for r in reports.dataset_failure_rate(doubled).collect()}
    appointments = got["appointments"]
    assert (appointments["runs"], appointments["failed_runs"]) == (3, 2)
    assert round(appointments["failure_rate"], 6) == round(2 / 3, 6)
    assert round(appointments["avg_dq_pct"], 6) == round((90.0 + 0.0 + 55.0) / 3, 6)
    assert got["patients"]["failed_runs"] == 1


def test_quality_changes_between_runs(history):
    got = {(r["table_name"], r["run_id"]): r for r in reports.dataset_quality_changes(history).collect()}
    assert got[("patients", "r1")]["previous_quality_percentage"] is None
    assert got[("patients", "r2")]["quality_change"] == -100.0
    assert got[("patients", "r3")]["quality_change"] == 90.0
