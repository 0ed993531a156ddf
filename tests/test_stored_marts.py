"""Marts over stored tables, where ids are looked up first. All ids and names are made up for the tests."""

from __future__ import annotations

import datetime as dt

from carelake.operators import marts
from carelake.operators.reach import ALONE, mark_alone
from carelake.plans import refresh

DAY = dt.date(2024, 1, 1)


def _silver(spark):
    return {
        "patients": spark.createDataFrame([("p1", "A", "B", "F", "x"), ("p2", "C", "D", "M", "y")],
                                          "patient_id string, first_name string, last_name string, gender string, insurance_provider string"),
        "doctors": spark.createDataFrame([("d1", "E", "F", "s", "North"), ("d1", "E ", "F", "s", "North"), ("d1", "E", "F", "s", "South"), ("d2", "G", "H", "s", "North")],
                                         "doctor_id string, first_name string, last_name string, specialization string, hospital_branch string"),
        "appointments": spark.createDataFrame(
            [("a1", "p1", "d1", DAY, "Completed"), ("a2", "p1", "d2", DAY, "Completed"), ("a2", "p2", "d2", DAY, "cancelled"), ("a3", "p2", "d9", None, "Completed"),
             ("Unknown", "p1", "d1", DAY, "Completed"), ("Unknown", "p1", "d1", DAY, "Completed"), (None, "p1", "d1", DAY, "Completed")],
            "appointment_id string, patient_id string, doctor_id string, appointment_date date, status string"),
        "treatments": spark.createDataFrame(
            [("t1", "a1", "scan", 1.0), ("t2", "a2", "scan", 2.0), ("t2", "a1", "scan", 4.0), ("t3", "a3", "cast", None), ("t4", "Unknown", "cast", 8.0),
             ("t5", None, "cast", 16.0), (None, "a1", "scan", 32.0), ("t6", "a1", "scan", 64.0), ("t6", "a1", "scan", 64.0)],
            "treatment_id string, appointment_id string, treatment_type string, cost double"),
        "billing": spark.createDataFrame(
            [("b1", "t1", DAY, 1.0, "Card", "Paid"), ("b2", "t2", DAY, 2.0, "Card", "Paid"), ("b2", "t2", DAY, 4.0, "Card", "Paid"), ("b3", "t3", None, None, "Cash", "Pending"),
             (None, "t1", DAY, 8.0, "Card", "Paid")],
            "bill_id string, treatment_id string, bill_date date, amount double, payment_method string, payment_status string"),
    }


def _rows(df):
    return sorted(map(str, df.collect()))


def test_marts_are_the_same_when_ids_are_looked_up_first(spark, monkeypatch):
    silver = _silver(spark)
    plain = {name: _rows(mart) for name, mart in marts.build_marts(silver).items()}
    assert {name: _rows(mart) for name, mart in refresh.stored_marts(silver).items()} == plain
    monkeypatch.setattr(refresh, "HELD_VALUES", 0)  # too many to be known everywhere
    assert {name: _rows(mart) for name, mart in refresh.stored_marts(silver).items()} == plain


def test_only_ids_of_several_rows_are_shuffled_to_count_them(spark):
    treatments = spark.range(1000).selectExpr("concat('t', id % 998) AS treatment_id", "'scan' AS treatment_type", "1D AS cost").repartition(2)
    repeated = refresh.cleansing.repeated_hashes(treatments.select("treatment_id"))
    marked = mark_alone(treatments, "treatment_id", repeated)
    assert marked.where(f"NOT {ALONE}").count() == 4
    grouped = marts.grouped_by_id(marked, ["treatment_type"], "treatment_id").collect()
    assert len(grouped) == 3 and sum(r["_ids"] for r in grouped) == 998


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_bills_are_not_grouped_where_they_are_read(spark, capsys):
    """Hardly any treatment has two bills, so a task would hold nearly all bills of a large file."""
    silver = _silver(spark)
    plan = _plan(marts.patient_summary(silver["patients"], silver["appointments"], silver["treatments"], silver["billing"]), capsys)
    assert "HashAggregate" not in plan.rpartition("Exchange")[2]  # bills are read last


def test_visits_and_treatments_are_grouped_in_small_tasks(spark, capsys):
    """Adaptive execution merges the tasks of a shuffle by column alone, until they hold too many rows."""
    silver = _silver(spark)
    for mart in (marts.patient_summary(silver["patients"], silver["appointments"], silver["treatments"], silver["billing"]),
                 marts.doctor_performance(silver["doctors"], silver["appointments"], silver["treatments"])):
        assert "REPARTITION_BY_COL" not in _plan(mart, capsys)
