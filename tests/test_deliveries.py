"""Pathways, billing star, guarded deliveries and patient history, with values worked out by hand.

All ids and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest
from pyspark.sql import functions as F

from carelake.operators import pathways, star
from carelake.plans import history, refresh
from carelake.plans.layers import Layers
from carelake.sources.storage import Warehouse


def _follows(days, path):
    at = 0
    for types in days:
        at += at < len(path) and path[at] in types
    return at == len(path)


def test_care_pathways(spark, odd):
    silver = Layers(spark, odd).silver
    for share in (0.02, 0.3):
        found = {tuple(r["pathway"]): r["patients"] for r in pathways.care_pathways(silver["appointments"], silver["treatments"], share).collect()}
        days = [r["days"] for r in pathways.treatment_days(silver["appointments"], silver["treatments"]).collect()]
        types = sorted({t for d in days for day in d for t in day})
        expected, level = {}, [()]
        while level:  # a pathway can only be frequent if its beginning is
            counts = {path: sum(_follows(d, path) for d in days) for path in ((*start, t) for start, t in product(level, types))}
            level = [path for path, n in counts.items() if n and n >= share * len(days) - 1e-6]
            expected |= {path: counts[path] for path in level if len(path) > 1}
            if len(level[0] if level else ()) == 3:
                break
        assert {p: n for p, n in found.items() if len(p) <= 3} == expected
    assert pathways.care_pathways(silver["appointments"].limit(0), silver["treatments"]).count() == 0


def test_a_pathway_takes_different_days(spark):
    visits = spark.createDataFrame([("a1", "p1"), ("a2", "p1"), ("a3", "p2"), ("Unknown", "p3"), ("a2", "")], "appointment_id string, patient_id string")
    given = [("a1", "Scan", 1), ("a1", "X-Ray", 1), ("a2", "scan", 2), ("a3", "scan", 1), ("a3", "x-ray", 2), ("Unknown", "scan", 1), ("a3", "unknown", 3)]
    treatments = spark.createDataFrame([(a, t, dt.date(2024, 1, d)) for a, t, d in given], "appointment_id string, treatment_type string, treatment_date date")
    found = {tuple(r["pathway"]): r["patients"] for r in pathways.care_pathways(visits, treatments, 0.5).collect()}
    assert found == {("scan", "scan"): 1, ("x-ray", "scan"): 1, ("scan", "x-ray"): 1}


def test_star_schema(spark):
    silver = {
        "patients": spark.createDataFrame([("p1", "Unknown"), ("p1", "b"), ("p1", "a"), ("", "x"), ("p2", "")], "patient_id string, address string"),
        "doctors": spark.createDataFrame([("d1", 4), ("d1", 3)], "doctor_id string, years_experience int"),
        "appointments": spark.createDataFrame([("a1", "p9", "d1"), ("a2", "p1", "Unknown"), ("a2", "p2", "d1")], "appointment_id string, patient_id string, doctor_id string"),
        "treatments": spark.createDataFrame([("t1", "a1", "scan"), ("t2", "a2", ""), ("t2", "a3", "cast"), ("Unknown", "a1", "scan")],
                                            "treatment_id string, appointment_id string, treatment_type string"),
        "billing": spark.createDataFrame([("b1", "t1", 1.0), ("b2", "t2", 2.0), ("b2", "t2", 2.0), ("b3", "Unknown", 3.0)], "bill_id string, treatment_id string, amount double")
        .withColumns({"bill_date": F.lit(None).cast("date"), "payment_method": F.lit("Cash"), "payment_status": F.lit("Paid")})}
    tables = star.star_schema(silver)
    facts = sorted((r["bill_id"], r["patient_id"], r["doctor_id"], r["treatment_type"], r["amount"]) for r in tables[star.FACT_BILLING].collect())
    assert facts == [("b1", "Unknown", "d1", "scan", 1.0), *[("b2", "p1", "d1", "cast", 2.0)] * 2, ("b3", "Unknown", "Unknown", "Unknown", 3.0)]
    assert sorted(map(tuple, tables[star.DIM_PATIENT].collect())) == [("Unknown", "Unknown"), ("p1", "a"), ("p2", "Unknown")]
    assert sorted(map(tuple, tables[star.DIM_DOCTOR].collect())) == [("Unknown", None), ("d1", 3)]


def test_stored_star_adds_up(spark, odd, scratch):
    warehouse = Warehouse(spark, scratch)
    refresh.bronze_ingest(spark, odd, warehouse)
    refresh.silver_refresh(warehouse)
    refresh.star_refresh(warehouse)
    facts, bills = warehouse.read("gold", star.FACT_BILLING), warehouse.read("silver", "billing")
    columns = ["bill_id", "bill_date", "payment_method", "payment_status", "amount"]
    assert facts.select(columns).exceptAll(bills.select(columns)).count() == 0 and facts.count() == bills.count()


def test_guarded_refresh_keeps_all_layers_after_a_refusal(spark, small, scratch):
    tables = Layers(spark, small).bronze
    for name, df in tables.items():
        (df.limit(5) if name == "billing" else df).write.parquet(f"{scratch}/poor/{name}.parquet")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    assert all(r["published"] and r["delivered_rows"] == r["stored_rows"] for r in refresh.guarded_refresh(spark, small, warehouse).collect())
    before = sorted(map(tuple, refresh.stored_tables(warehouse).collect()))
    rows = {r["table_name"]: r for r in refresh.guarded_refresh(spark, f"{scratch}/poor", warehouse).collect()}
    assert not any(r["published"] for r in rows.values()) and [n for n, r in rows.items() if r["too_few"]] == ["billing"]
    assert rows["billing"]["delivered_rows"] == 5 and rows["billing"]["stored_rows"] == tables["billing"].count()
    assert sorted(map(tuple, refresh.stored_tables(warehouse).collect())) == before


def test_patient_history(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    days = [dt.date(2024, 1, 1), dt.date(2024, 6, 1), dt.date(2025, 1, 1)]
    deliveries = [[("p1", "a"), ("p2", None), ("p2", None)], [("p1", "b"), ("p2", None), ("p1", "")], [("p1", "a"), ("p1", "")]]
    for day, rows in zip([*days, days[-1]], [*deliveries, deliveries[-1]]):
        history.record_versions(warehouse, spark.createDataFrame(rows, "patient_id string, insurance_provider string"), day)
    found = sorted((tuple(r) for r in warehouse.read("silver", history.HISTORY_TABLE).collect()), key=str)
    assert found == sorted([("p1", "a", days[0], days[1]), ("p2", None, days[0], days[2]), ("p1", "b", days[1], days[2]),
                            ("p1", "", days[1], None), ("p1", "a", days[2], None)], key=str)
    with pytest.raises(ValueError, match="later"):
        history.record_versions(warehouse, spark.createDataFrame(deliveries[0], "patient_id string, insurance_provider string"), days[0])


def test_an_overwrite_that_stops_before_the_switch_changes_nothing(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    for n in (3, 4, 5, 6):
        warehouse.overwrite_keep_schema(spark.range(n), "gold", "t")
    current = warehouse.files("gold", "t")
    other = current[:-1] + ("b" if current.endswith("a") else "a")
    spark.range(99).write.mode("overwrite").parquet(other)  # all rows written, but the write is not numbered yet
    assert warehouse.read("gold", "t").count() == 6 and warehouse.files("gold", "t") == current
    warehouse.overwrite_keep_schema(spark.range(7), "gold", "t")
    assert warehouse.read("gold", "t").count() == 7 and warehouse.files("gold", "t") == other
