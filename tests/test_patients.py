"""People, visit gaps, research data and source corrections, with values worked out by hand.

All names, contacts and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelake.operators import corrections, identity, marts, patients
from carelake.operators.reach import treatment_branch_reach
from carelake.plans import jobs
from tests.compare import assert_same_rows

PATIENTS = ("patient_id string, last_name string, gender string, date_of_birth date, contact_number string, email string, "
            "address string, registration_date date, insurance_provider string")
VISITS = "appointment_id string, patient_id string, doctor_id string, appointment_date date, status string"


def _day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame([
        ("p3", "Ash", "F", _day("1980-05-01"), "1", "a@x", "Old Road", _day("2020-01-01"), "Unknown"),
        ("p1", "Ash", "F", _day("1981-05-01"), "", "A@X", "", _day("2022-01-01"), "Keystone"),
        ("p1", "Ash", "M", None, "Unknown", "b@x", "New Road", None, "Medivault"),
        ("p2", "Oak", "M", None, "22", "b@x", "Hill B", _day("2022-01-01"), "Unknown"),
        ("p4", "Elm", "U", None, "", "", "", None, ""),
        ("p5", "Elm", "U", None, "", "", "", None, "Unknown"),
        ("Unknown", "Elm", "U", None, "9", "a@x", "Nowhere", _day("2024-01-01"), "Other")], PATIENTS)


@pytest.fixture(scope="module")
def visits(spark):
    return spark.createDataFrame([
        ("a1", "p1", "d1", _day("2024-01-10"), "Completed"), ("a1", "p1", "d1", _day("2024-01-10"), " completed "),
        ("a2", "p1", "d1", _day("2024-01-10"), "COMPLETED"), ("a3", "p1", "d1", _day("2024-03-01"), "completed"),
        ("a4", "p1", "d1", _day("2024-03-11"), "completed"), ("a5", "p1", "d1", _day("2024-02-01"), "Cancelled"),
        ("a6", "p2", "d1", None, "Completed"), ("a7", "p3", "d1", _day("2025-01-01"), "Scheduled"),
        ("a7", "p2", "d1", _day("2023-01-01"), "completed"), ("Unknown", "p2", "d1", None, "")], VISITS)


def test_blank_emails_link_nobody(people):
    clusters = {r["patient_id"]: r["cluster_id"] for r in identity.patient_identity_clusters(people.where("patient_id <> 'Unknown'")).collect()}
    assert clusters == {"p1": "p1", "p2": "p1", "p3": "p1", "p4": "p4", "p5": "p5"}


def test_master_patient_index(people, visits):
    rows = {r["person_id"]: tuple(r)[1:] for r in patients.master_patient_index(people, visits).collect()}
    assert rows == {
        "p1": (3, _day("2020-01-01"), "22", "A@X", "Hill B", "Keystone", 8, _day("2025-01-01")),
        "p4": (1, None, "Unknown", "Unknown", "Unknown", "Unknown", 0, None),
        "p5": (1, None, "Unknown", "Unknown", "Unknown", "Unknown", 0, None)}


def test_patient_visit_gaps(visits):
    rows = sorted(tuple(r) for r in patients.patient_visit_gaps(visits).collect())
    assert rows == [
        ("p1", _day("2024-01-10"), None, None, 51), ("p1", _day("2024-03-01"), _day("2024-01-10"), 51, 51),
        ("p1", _day("2024-03-11"), _day("2024-03-01"), 10, 51), ("p2", _day("2023-01-01"), None, None, None)]


def test_research_extract(spark, people, visits):
    treatments = spark.createDataFrame(
        [("t1", "a7", "p9", "scan", "a note", 5.0, _day("2025-01-01")), ("t1", "a7", "p9", "scan", "a note", 5.0, _day("2025-01-01")),
         ("t2", "a1", "p9", "x-ray", "", 7.0, None), ("t3", "Unknown", "p1", "scan", "", 1.0, None), ("t4", "gone", "p1", "scan", "", 1.0, None)],
        "treatment_id string, appointment_id string, patient_id string, treatment_type string, description string, cost double, treatment_date date")
    found = patients.research_extract(people, visits, treatments, "first secret")
    rows = found.collect()
    assert found.columns == ["patient_code", "gender", "birth_year", "treatment_type", "treatment_year", "cost"]
    assert sorted((tuple(r)[1:] for r in rows), key=str) == [
        ("F", 1980, "scan", 2025, 5.0), ("F", 1981, "x-ray", None, 7.0), ("M", None, "scan", 2025, 5.0)]
    codes = {r["patient_code"] for r in rows}
    assert len(codes) == 3 and all(len(c) == 64 for c in codes)
    others = {r["patient_code"] for r in patients.research_extract(people, visits, treatments, "other secret").collect()}
    assert not codes & others
    with pytest.raises(ValueError, match="secret"):
        patients.research_extract(people, visits, treatments, "")


def test_source_corrections(spark):
    tables = {
        "patients": spark.createDataFrame([(" p1", "2024-01-01"), ("p2", " 01/02/2024 "), (None, " ")], "patient_id string, registration_date string"),
        "doctors": spark.createDataFrame([("d1", 3)], "doctor_id string, years_experience int"),
        "appointments": spark.createDataFrame(
            [("a1", "p1 ", "d1", "2024-02-30"), ("a1 ", "p1", "d1", "2024-02-30"), ("a2", "P1", " ", None), (None, None, "d1", "2024-1-2")],
            "appointment_id string, patient_id string, doctor_id string, appointment_date string"),
        "treatments": spark.createDataFrame([("t1", "a1")], "treatment_id string, appointment_id string"),
        "billing": spark.createDataFrame([("b1", "t1 "), ("b2", "t9"), ("b2", "t9")], "bill_id string, treatment_id string")}
    assert sorted((tuple(r) for r in corrections.source_corrections(tables).collect()), key=str) == sorted([
        ("patients", "p2", "registration_date", "01/02/2024", "unreadable date"),
        ("appointments", "a1", "appointment_date", "2024-02-30", "unreadable date"),
        ("appointments", "a2", "patient_id", "P1", "unknown"), ("appointments", "a2", "doctor_id", "", "missing"),
        ("appointments", None, "patient_id", None, "missing"), ("billing", "b2", "treatment_id", "t9", "unknown")], key=str)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (jobs.patient_visit_gaps, patients.PATIENT_VISIT_GAPS_SQL), (jobs.source_corrections, corrections.SOURCE_CORRECTIONS_SQL),
    (jobs.layer_sql, jobs.PAYMENT_METHODS_SQL), (jobs.patient_identity_clusters, identity.PATIENT_IDENTITY_CLUSTERS_SQL)])
def test_jobs_match_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same_rows(job(spark, folder), folder, sql)


def _most_joined_rows(df) -> int:
    """The largest number of rows that a join of the executed plan gave."""
    df.collect()
    waiting, most = [df._jdf.queryExecution().executedPlan()], 0
    while waiting:
        node = waiting.pop()
        kind = node.getClass().getSimpleName()
        if kind.endswith("JoinExec"):
            most = max(most, node.metrics().apply("numOutputRows").value())
        if kind == "AdaptiveSparkPlanExec":
            waiting.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            waiting.append(node.plan())
        else:
            children = node.children()
            waiting += [children.apply(i) for i in range(children.size())]
    return most


def test_rows_without_an_id_do_not_multiply(spark):
    """Treatments, appointments and bills whose ids are all missing join one row per patient or doctor."""
    n = 1500
    visits = spark.range(n).selectExpr("'Unknown' AS appointment_id", "concat('p', id) AS patient_id", "concat('d', id % 900) AS doctor_id",
                                       "date'2024-01-01' AS appointment_date", "'Completed' AS status")
    treatments = spark.range(n).selectExpr("concat('t', id) AS treatment_id", "'Unknown' AS appointment_id", "1D AS cost")
    bills = spark.range(n).selectExpr("concat('b', id) AS bill_id", "concat('t', id % 7) AS treatment_id", "2D AS amount", "'Paid' AS payment_status")
    registered = spark.range(n).selectExpr("concat('p', id) AS patient_id", "'A' AS first_name", "'B' AS last_name", "'U' AS gender", "'' AS insurance_provider")
    doctors = spark.range(900).selectExpr("concat('d', id) AS doctor_id", "'A' AS first_name", "'B' AS last_name", "'' AS specialization",
                                          "concat('branch ', id % 4) AS hospital_branch")
    summary = marts.patient_summary(registered, visits, treatments, bills)
    assert _most_joined_rows(summary) <= n
    row = summary.first()
    assert (row["total_treatments"], row["total_treatment_cost"], row["total_billed_amount"]) == (n, n, 2 * n)
    assert _most_joined_rows(marts.doctor_performance(doctors, visits, treatments)) <= n
    assert _most_joined_rows(treatment_branch_reach(treatments, visits, doctors)) <= 4 * n
