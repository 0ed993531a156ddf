"""Patients over time and across registrations: one record per person, visit gaps, research data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import matches_label
from carelake.operators.cleansing import SILVER_CTES, UNKNOWN
from carelake.operators.identity import patient_identity_clusters
from carelake.operators.marts import COMPLETED


def _known(c: str) -> Column:
    """True for a Silver value that says something: neither blank nor the default for missing text."""
    return ~F.col(c).isin("", UNKNOWN)


DETAILS = ["contact_number", "email", "address", "insurance_provider"]


def master_patient_index(patients: DataFrame, appointments: DataFrame) -> DataFrame:
    """One row per person, out of Silver patients rows that identity clustering puts together.

    Each of ``DETAILS`` is chosen on its own: the known value of the latest registration, the
    smallest of several on that date, 'Unknown' if no registration has one. Registrations
    without a date count as the earliest. Visits are those under any of the person's ids.
    """
    registered = patients.where(_known("patient_id"))
    clusters = patient_identity_clusters(registered).select("patient_id", F.col("cluster_id").alias("person_id")).checkpoint()
    # Smaller is later, so that a minimum takes the latest date and then the smallest value.
    age = F.coalesce(-F.unix_date("registration_date"), F.lit((1 << 31) - 1))
    latest = [F.min(F.when(_known(c), F.struct(age.alias("age"), F.col(c).alias("value")))).alias(c) for c in DETAILS]
    people = (registered.join(clusters, "patient_id").groupBy("person_id", "patient_id")
              .agg(F.min("registration_date").alias("first"), *latest).groupBy("person_id")
              .agg(F.count(F.lit(1)).alias("registrations"), F.min("first").alias("first_registered"),
                   *[F.min(c).alias(c) for c in DETAILS]))
    visits = (appointments.join(clusters, "patient_id").groupBy("person_id", "appointment_id")
              .agg(F.max("appointment_date").alias("last")).groupBy("person_id")
              .agg(F.count("appointment_id").alias("total_appointments"), F.max("last").alias("last_appointment")))
    return people.join(visits, "person_id", "left").select(
        "person_id", "registrations", "first_registered", *[F.coalesce(F.col(c)["value"], F.lit(UNKNOWN)).alias(c) for c in DETAILS],
        F.coalesce("total_appointments", F.lit(0).cast("bigint")).alias("total_appointments"), "last_appointment")


def patient_visit_gaps(appointments: DataFrame) -> DataFrame:
    """Per patient and visit date, the days since the visit before and the patient's longest gap.

    A visit date has at least one completed appointment. Appointments are reduced to distinct
    dates first, so a patient has no more rows to sort than there are days.
    """
    dates = (appointments.where(matches_label("status", COMPLETED) & F.col("appointment_date").isNotNull())
             .select("patient_id", F.col("appointment_date").alias("visit_date")).distinct())
    patient = Window.partitionBy("patient_id")
    previous = F.lag("visit_date").over(patient.orderBy("visit_date"))
    return (dates.withColumn("previous_visit_date", previous)
            .withColumn("gap_days", F.date_diff("visit_date", "previous_visit_date"))
            .withColumn("longest_gap_days", F.max("gap_days").over(patient)))


def _code(value: Column, secret: str) -> Column:
    """A keyed hash: hashing twice with the secret keeps a code from being extended or guessed without it."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def research_extract(patients: DataFrame, appointments: DataFrame, treatments: DataFrame, secret: str) -> DataFrame:
    """Treatments with a code in place of the patient, and no names, contacts, ids, exact dates or free text.

    One row per distinct treatment and patient of its appointment. The code of a patient is the
    same in every extract made with the same ``secret``, and can't be computed without it. Keep
    the secret out of logs and query plans that others can read.
    """
    if not secret:
        raise ValueError("without a secret, patients could be recognised by hashing their ids")
    people = patients.where(_known("patient_id")).groupBy("patient_id").agg(
        F.min("gender").alias("gender"), F.min(F.year("date_of_birth")).alias("birth_year"))
    visits = (appointments.where(_known("appointment_id") & _known("patient_id"))
              .select("appointment_id", "patient_id").distinct())
    return (treatments.distinct().drop("patient_id").join(visits, "appointment_id").join(people, "patient_id")
            .select(_code(F.col("patient_id"), secret).alias("patient_code"), "gender", "birth_year", "treatment_type",
                    F.year("treatment_date").alias("treatment_year"), "cost"))


# -- equivalent SQL ---------------------------------------------------------------

PATIENT_VISIT_GAPS_SQL = SILVER_CTES + """, dates AS (
  SELECT DISTINCT patient_id, appointment_date AS visit_date FROM silver_appointments
  WHERE lower(trim(status, ' ')) = 'completed' AND appointment_date IS NOT NULL),
gaps AS (
  SELECT a.patient_id, a.visit_date, max(b.visit_date) AS previous_visit_date FROM dates a
  LEFT JOIN dates b ON a.patient_id = b.patient_id AND b.visit_date < a.visit_date GROUP BY ALL)
SELECT *, CAST(visit_date - previous_visit_date AS INTEGER) AS gap_days,
       CAST(max(visit_date - previous_visit_date) OVER (PARTITION BY patient_id) AS INTEGER) AS longest_gap_days FROM gaps"""
