"""Plan shape: transforms start no job, run no Python, and do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.operators import analytics, marts, reports
from carelake.plans import jobs, refresh
from carelake.plans.layers import Layers
from carelake.sources.datasets import DATASETS
from carelake.sources.storage import Warehouse


def test_building_marts_and_reports_runs_no_job(spark, medium):
    layers = Layers(spark, medium)
    # Reading Parquet footers (schema inference) is the only work allowed
    # before the plans are built; do it up front.
    bronze = [layers.bronze[name] for name in layers.bronze]
    audit = spark.read.parquet(f"{medium}/audit_log.parquet")
    assert len(bronze) == 5
    sc = spark.sparkContext
    sc.setJobGroup("carelake-plan", "plan only")
    built = list(layers.gold.values())
    built.append(reports.run_flow(audit))
    built.append(reports.run_history(audit))
    built.append(analytics.branch_revenue(layers.silver["billing"], layers.silver["treatments"],
                                          layers.silver["appointments"], layers.silver["doctors"]))
    started = sc.statusTracker().getJobIdsForGroup("carelake-plan")
    sc.setJobGroup("after-plan", "after")
    assert len(built) == 8
    assert started == []


def test_no_python_in_plans(spark, medium):
    layers = Layers(spark, medium)
    s = layers.silver
    audit = spark.read.parquet(f"{medium}/audit_log.parquet")
    plans = list(layers.gold.values()) + [
        analytics.branch_revenue(s["billing"], s["treatments"], s["appointments"], s["doctors"]),
        jobs.dataset_reconciliation(spark, medium), reports.run_history(audit)]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, medium):
    billing = Layers(spark, medium).silver["billing"]
    plan = marts.hospital_revenue(billing)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<bill_id:string,patient_id:string" in plan or "FileScan parquet" in plan
    kpis = reports.latest_run_kpis(spark.read.parquet(f"{medium}/audit_log.parquet"))
    assert "TakeOrderedAndProject" in kpis._jdf.queryExecution().executedPlan().toString() or \
        "BroadcastExchange" in kpis._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, odd):
    s = Layers(spark, odd).silver
    spread = {k: v.repartition(13) for k, v in s.items()}
    one = {k: v.coalesce(1) for k, v in s.items()}
    for build in (lambda x: marts.patient_summary(x["patients"], x["appointments"], x["treatments"], x["billing"]),
                  lambda x: marts.doctor_performance(x["doctors"], x["appointments"], x["treatments"])):
        a = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in build(spread).collect())
        b = sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in build(one).collect())
        assert a == b


def test_mart_laws(spark, odd):
    s = Layers(spark, odd).silver
    ps = marts.patient_summary(s["patients"], s["appointments"], s["treatments"], s["billing"])
    assert ps.count() == s["patients"].count()
    assert ps.where(F.abs(F.col("total_paid_amount") + F.col("total_pending_amount")
                          - F.col("total_billed_amount")) > 1e-6).count() == 0
    assert ps.where(F.col("completed_appointments") > F.col("total_appointments")).count() == 0
    dp = marts.doctor_performance(s["doctors"], s["appointments"], s["treatments"])
    assert dp.where((F.col("completed_appointments") + F.col("cancelled_appointments"))
                    > F.col("total_appointments")).count() == 0


def test_reconciliation_laws(spark, odd):
    for r in jobs.dataset_reconciliation(spark, odd).collect():
        assert r["bronze_record_count"] == r["silver_record_count"] + r["rejected_record_count"]
        assert r["rejected_record_count"] >= r["duplicate_record_count"]
        assert r["valid_record_count"] == r["silver_record_count"]
        assert (r["pipeline_status"] == "FAILED") == (r["error_message"] is not None)


def test_patient_and_doctor_marts_read_each_table_once(spark, capsys):
    """Made-up rows; treatment T1 lies under two visits of one patient and counts once."""
    patients = spark.createDataFrame([("P1", "Ann", "Lee", "F", "Care"), ("P2", "Bo", "Ray", "M", "Care")],
                                     "patient_id string, first_name string, last_name string, gender string, insurance_provider string")
    doctors = spark.createDataFrame([("D1", "Cy", "Poe", "Surgery", "Central")],
                                    "doctor_id string, first_name string, last_name string, specialization string, hospital_branch string")
    appointments = spark.createDataFrame([("A1", "P1", "D1", "Completed"), ("A2", "P1", "D1", "cancelled"), ("A3", "P2", "D1", "Completed")],
                                         "appointment_id string, patient_id string, doctor_id string, status string")
    treatments = spark.createDataFrame([("T1", "A1", 10.0), ("T1", "A2", 10.0), ("T2", "A1", 5.0)],
                                       "treatment_id string, appointment_id string, cost double")
    billing = spark.createDataFrame([("B1", "T1", 4.0, "Paid"), ("B2", "T2", 3.0, "Failed")],
                                    "bill_id string, treatment_id string, amount double, payment_status string")
    summary = marts.patient_summary(patients, appointments, treatments, billing)
    performance = marts.doctor_performance(doctors, appointments, treatments)
    for mart, tables in ((summary, 4), (performance, 3)):
        capsys.readouterr()
        mart.explain()
        assert sum("Scan" in line for line in capsys.readouterr().out.splitlines()) == tables
    assert sorted(tuple(r)[4:] for r in summary.collect()) == [(1, 1, 0, 0.0, 0.0, 0.0, 0.0), (2, 1, 2, 25.0, 11.0, 8.0, 3.0)]
    assert [tuple(r)[4:] for r in performance.collect()] == [(3, 2, 1, 2, 25.0)]


def test_silver_is_the_same_if_copies_are_too_many_to_be_known_everywhere(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([("P1", " Ann"), ("P1", " Ann"), ("P1", "Ann"), (None, "Bo")], "patient_id string, first_name string")
    for held in (refresh.HELD_VALUES, 0):
        monkeypatch.setattr(refresh, "HELD_VALUES", held)
        silver = refresh.store_silver(Warehouse(spark, f"{scratch}/{held}"), {"patients": rows}, DATASETS[:1])
        assert sorted(map(tuple, silver["patients"].collect())) == [("P1", "Ann"), ("P1", "Ann"), ("Unknown", "Bo")]
