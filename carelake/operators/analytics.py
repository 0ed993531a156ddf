"""Business analyses on top of the Silver tables and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import matches_label
from carelake.operators.attribution import TREATMENT_ATTRIBUTION_ROWS
from carelake.operators.cleansing import SILVER_CTES
from carelake.operators.frames import union_all
from carelake.operators.marts import (
    APPOINTMENT_DASHBOARD_SQL,
    CANCELLED,
    COMPLETED,
    DOCTOR_PERFORMANCE_SQL,
    HOSPITAL_REVENUE_SQL,
    PATIENT_SUMMARY_SQL,
    TREATMENT_ANALYSIS_SQL,
)
from carelake.operators.reach import (
    distinct_id_counts,
    paid_amount,
    pending_amount,
    treatment_branch_reach,
)
from carelake.operators.reports import with_rank


def branch_revenue(billing: DataFrame, treatments: DataFrame, appointments: DataFrame,
                   doctors: DataFrame) -> DataFrame:
    """Billed, paid and pending amounts per hospital branch.

    Each bill follows its treatment, that treatment's appointment and the
    appointment's doctor; a missing link gives a NULL department (a group of
    its own). Bills are collapsed per (treatment, bill) and treatments per
    (treatment, department) before they meet, so a hot key such as the
    'Unknown' treatment id joins one row per department, not every pair.
    """
    per_bill = billing.groupBy("treatment_id", "bill_id").agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("billed"),
        F.sum(paid_amount()).alias("paid"),
        F.sum(pending_amount()).alias("pending"))
    reach = treatment_branch_reach(treatments, appointments, doctors)
    one = F.lit(1).cast("bigint")
    rows = F.coalesce(F.col("rows"), one)
    per_branch_bill = (per_bill.join(reach, "treatment_id", "left")
                       .groupBy("department", "bill_id")
                       .agg(F.sum(rows * F.col("billed")).alias("billed"),
                            F.sum(rows * F.col("paid")).alias("paid"),
                            F.sum(rows * F.col("pending")).alias("pending")))
    return per_branch_bill.groupBy("department").agg(
        F.count("bill_id").alias("total_bills"),
        F.sum("billed").alias("total_billed_amount"),
        F.sum("paid").alias("total_paid_amount"),
        F.sum("pending").alias("total_pending_amount"))


def specialization_outcomes(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Completion and cancellation rates of appointments per doctor specialization.

    A NULL specialization collects appointments whose doctor is unknown.
    """
    specs = doctors.select("doctor_id", "specialization")
    joined = appointments.select("appointment_id", "doctor_id", "status").join(specs, "doctor_id", "left")
    counts = distinct_id_counts(
        joined, ["specialization"], "appointment_id",
        {"completed": matches_label("status", COMPLETED),
         "cancelled": matches_label("status", CANCELLED)},
        total_name="total_appointments")
    total = F.col("total_appointments")
    return counts.select(
        "specialization", "total_appointments", "completed", "cancelled",
        (F.col("completed") / total).alias("completion_rate"),
        (F.col("cancelled") / total).alias("cancellation_rate"))


def doctor_daily_load(appointments: DataFrame) -> DataFrame:
    """Visits per doctor and day, with the share that were completed.

    Distinct appointments per (doctor, date), counted in two phases so the
    triage roster's many visits spread over tasks before the final count.
    """
    counts = distinct_id_counts(appointments, ["doctor_id", "appointment_date"], "appointment_id",
                                {"completed": matches_label("status", COMPLETED)},
                                total_name="appointments")
    return counts.select("doctor_id", "appointment_date", "appointments", "completed",
                         (F.col("completed") / F.col("appointments")).alias("completed_share"))


def monthly_revenue(hospital_revenue: DataFrame) -> DataFrame:
    """Bills and amounts per calendar month of the bill date (from the revenue mart)."""
    return (hospital_revenue
            .groupBy(F.trunc("bill_date", "month").alias("bill_month"))
            .agg(F.sum("total_bills").cast("bigint").alias("total_bills"),
                 F.sum("total_billed_amount").alias("total_billed_amount"),
                 F.sum("total_paid_amount").alias("total_paid_amount"),
                 F.sum("total_pending_amount").alias("total_pending_amount")))


def insurer_revenue(patient_summary: DataFrame) -> DataFrame:
    """Patients and amounts per insurance provider (from the patient mart).

    Bills with no path to a patient are not included.
    """
    return patient_summary.groupBy("insurance_provider").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("total_billed_amount").alias("total_billed_amount"),
        F.sum("total_paid_amount").alias("total_paid_amount"),
        F.sum("total_pending_amount").alias("total_pending_amount"))


# Money sums are whole cents; floating-point summation order adds noise far
# below a cent, so rankings compare amounts rounded to this many places and
# equal amounts fall through to the id tie-breaker.
RANK_DECIMALS = 6


def outstanding_balance_top(patient_summary: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` patients with the largest pending amounts, ranked 1..n."""
    order = [F.round("total_pending_amount", RANK_DECIMALS).desc(), F.col("patient_id").asc(),
             F.col("patient_name").asc(), F.col("insurance_provider").asc(),
             F.col("total_billed_amount").desc()]
    return with_rank(patient_summary, order, n).select(
        F.col("rank").cast("int").alias("rank"), "patient_id", "patient_name", "insurance_provider",
        "total_billed_amount", "total_paid_amount", "total_pending_amount")


def top_doctors_by_revenue(doctor_performance: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` doctors with the highest treatment revenue, ranked 1..n."""
    order = [F.round("total_treatment_revenue", RANK_DECIMALS).desc(), F.col("doctor_id").asc(),
             F.col("doctor_name").asc(), F.col("department").asc(),
             F.col("total_treatments").desc()]
    return with_rank(doctor_performance, order, n).select(
        F.col("rank").cast("int").alias("rank"), "doctor_id", "doctor_name", "department",
        "total_treatments", "total_treatment_revenue")


def unbilled_treatments(treatments: DataFrame, billing: DataFrame) -> DataFrame:
    """Silver treatment rows whose id no Silver bill refers to (revenue leakage)."""
    billed_ids = billing.select("treatment_id").distinct()
    return (treatments.join(billed_ids, "treatment_id", "left_anti")
            .select("treatment_id", "appointment_id", "treatment_type", "cost", "treatment_date"))


def _orphans(relation: str, facts: DataFrame, column: str, referred: DataFrame,
             referred_column: str) -> DataFrame:
    keys = referred.select(F.col(referred_column).alias("_ref")).distinct().withColumn("_hit", F.lit(True))
    return (facts.select(column)
            .join(keys, F.col(column) == F.col("_ref"), "left")
            .agg(F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
                 F.count_if(F.col("_hit").isNull()).cast("bigint").alias("orphan_rows"))
            .select(F.lit(relation).alias("relation"), "fact_rows", "orphan_rows"))


def orphan_references(patients: DataFrame, doctors: DataFrame, appointments: DataFrame,
                      treatments: DataFrame, billing: DataFrame) -> DataFrame:
    """Silver fact rows whose reference matches no Silver row, per relationship.

    Comparison is exact after cleansing ('Unknown' matches only 'Unknown').
    The referred side is reduced to its distinct keys first, so the join is
    many-to-one and never multiplies fact rows.
    """
    parts = [
        _orphans("appointments.patient_id", appointments, "patient_id", patients, "patient_id"),
        _orphans("appointments.doctor_id", appointments, "doctor_id", doctors, "doctor_id"),
        _orphans("treatments.appointment_id", treatments, "appointment_id", appointments, "appointment_id"),
        _orphans("billing.treatment_id", billing, "treatment_id", treatments, "treatment_id"),
    ]
    return union_all(parts)


def mart_reconciliation(patient_summary: DataFrame, doctor_performance: DataFrame,
                        hospital_revenue: DataFrame, treatments: DataFrame,
                        billing: DataFrame) -> DataFrame:
    """Mart totals against Silver totals, exposing facts lost or multiplied.

    Four checks: billed and treatment cost in the patient mart, treatment
    revenue in the doctor mart, and billed in the revenue mart.
    """
    def total(df: DataFrame, column: str, check: str, side: str) -> DataFrame:
        return df.agg(F.sum(column).cast("double").alias("v")).select(
            F.lit(check).alias("check_name"), F.lit(side).alias("side"), "v")

    parts = [
        total(patient_summary, "total_billed_amount", "billed", "mart"),
        total(billing, "amount", "billed", "source"),
        total(patient_summary, "total_treatment_cost", "treatment_cost", "mart"),
        total(treatments, "cost", "treatment_cost", "source"),
        total(doctor_performance, "total_treatment_revenue", "doctor_revenue", "mart"),
        total(treatments, "cost", "doctor_revenue", "source"),
        total(hospital_revenue, "total_billed_amount", "revenue_mart", "mart"),
        total(billing, "amount", "revenue_mart", "source"),
    ]
    return union_all(parts).groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "mart", F.col("v"))).alias("mart_total"),
        F.max(F.when(F.col("side") == "source", F.col("v"))).alias("source_total"))


# -- equivalent SQL ---------------------------------------------------------------
# Naive row-level forms over the Silver tables and marts.

_PAID = "CASE WHEN lower(trim(payment_status, ' ')) = 'paid' THEN coalesce(amount, 0) ELSE 0 END"
_PENDING = "CASE WHEN lower(trim(payment_status, ' ')) <> 'paid' THEN coalesce(amount, 0) ELSE 0 END"

BRANCH_REVENUE_SQL = SILVER_CTES + f""", ta AS ({TREATMENT_ATTRIBUTION_ROWS})
SELECT d.hospital_branch AS department, CAST(count(DISTINCT b.bill_id) AS BIGINT) AS total_bills,
  sum(coalesce(b.amount, 0)) AS total_billed_amount, sum({_PAID}) AS total_paid_amount,
  sum({_PENDING}) AS total_pending_amount
FROM silver_billing b LEFT JOIN ta ON b.treatment_id = ta.treatment_id
LEFT JOIN silver_doctors d ON ta.doctor_id = d.doctor_id
GROUP BY d.hospital_branch"""

SPECIALIZATION_OUTCOMES_SQL = SILVER_CTES + """, c AS (
  SELECT d.specialization, count(DISTINCT a.appointment_id) AS total,
    count(DISTINCT CASE WHEN lower(trim(a.status, ' ')) = 'completed' THEN a.appointment_id END) AS done,
    count(DISTINCT CASE WHEN lower(trim(a.status, ' ')) = 'cancelled' THEN a.appointment_id END) AS cancelled
  FROM silver_appointments a LEFT JOIN silver_doctors d ON a.doctor_id = d.doctor_id
  GROUP BY d.specialization)
SELECT specialization, CAST(total AS BIGINT) AS total_appointments, CAST(done AS BIGINT) AS completed,
  CAST(cancelled AS BIGINT) AS cancelled, done / total AS completion_rate,
  cancelled / total AS cancellation_rate FROM c"""

DOCTOR_DAILY_LOAD_SQL = SILVER_CTES + """
SELECT doctor_id, appointment_date, CAST(count(DISTINCT appointment_id) AS BIGINT) AS appointments,
  CAST(count(DISTINCT CASE WHEN lower(trim(status, ' ')) = 'completed' THEN appointment_id END) AS BIGINT)
    AS completed,
  count(DISTINCT CASE WHEN lower(trim(status, ' ')) = 'completed' THEN appointment_id END)
    / count(DISTINCT appointment_id) AS completed_share
FROM silver_appointments GROUP BY doctor_id, appointment_date"""

MONTHLY_REVENUE_SQL = f"""SELECT CAST(date_trunc('month', bill_date) AS DATE) AS bill_month,
  CAST(sum(total_bills) AS BIGINT) AS total_bills, sum(total_billed_amount) AS total_billed_amount,
  sum(total_paid_amount) AS total_paid_amount, sum(total_pending_amount) AS total_pending_amount
FROM ({HOSPITAL_REVENUE_SQL}) GROUP BY 1"""

INSURER_REVENUE_SQL = f"""SELECT insurance_provider, CAST(count(*) AS BIGINT) AS patients,
  sum(total_billed_amount) AS total_billed_amount, sum(total_paid_amount) AS total_paid_amount,
  sum(total_pending_amount) AS total_pending_amount
FROM ({PATIENT_SUMMARY_SQL}) GROUP BY insurance_provider"""

OUTSTANDING_BALANCE_TOP_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY round(total_pending_amount, 6) DESC,
    patient_id, patient_name, insurance_provider, total_billed_amount DESC) AS INTEGER) AS rank,
  patient_id, patient_name, insurance_provider, total_billed_amount, total_paid_amount,
  total_pending_amount
FROM ({PATIENT_SUMMARY_SQL}) ORDER BY rank LIMIT 100"""

TOP_DOCTORS_BY_REVENUE_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY round(total_treatment_revenue, 6) DESC,
    doctor_id, doctor_name, department, total_treatments DESC) AS INTEGER) AS rank,
  doctor_id, doctor_name, department, total_treatments, total_treatment_revenue
FROM ({DOCTOR_PERFORMANCE_SQL}) ORDER BY rank LIMIT 10"""

UNBILLED_TREATMENTS_SQL = SILVER_CTES + """
SELECT treatment_id, appointment_id, treatment_type, cost, treatment_date FROM silver_treatments t
WHERE NOT EXISTS (SELECT 1 FROM silver_billing b WHERE b.treatment_id = t.treatment_id)"""

ORPHAN_REFERENCES_SQL = SILVER_CTES + """
SELECT 'appointments.patient_id' AS relation, CAST(count(*) AS BIGINT) AS fact_rows,
  CAST(count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM silver_patients)) AS BIGINT)
  AS orphan_rows FROM silver_appointments
UNION ALL SELECT 'appointments.doctor_id', count(*),
  count(*) FILTER (WHERE doctor_id NOT IN (SELECT doctor_id FROM silver_doctors)) FROM silver_appointments
UNION ALL SELECT 'treatments.appointment_id', count(*),
  count(*) FILTER (WHERE appointment_id NOT IN (SELECT appointment_id FROM silver_appointments))
  FROM silver_treatments
UNION ALL SELECT 'billing.treatment_id', count(*),
  count(*) FILTER (WHERE treatment_id NOT IN (SELECT treatment_id FROM silver_treatments))
  FROM silver_billing"""

MART_RECONCILIATION_SQL = f"""
SELECT 'billed' AS check_name,
  (SELECT sum(total_billed_amount) FROM ({PATIENT_SUMMARY_SQL})) AS mart_total,
  (SELECT sum(amount) FROM ({SILVER_CTES} SELECT * FROM silver_billing)) AS source_total
UNION ALL SELECT 'treatment_cost',
  (SELECT sum(total_treatment_cost) FROM ({PATIENT_SUMMARY_SQL})),
  (SELECT sum(cost) FROM ({SILVER_CTES} SELECT * FROM silver_treatments))
UNION ALL SELECT 'doctor_revenue',
  (SELECT sum(total_treatment_revenue) FROM ({DOCTOR_PERFORMANCE_SQL})),
  (SELECT sum(cost) FROM ({SILVER_CTES} SELECT * FROM silver_treatments))
UNION ALL SELECT 'revenue_mart',
  (SELECT sum(total_billed_amount) FROM ({HOSPITAL_REVENUE_SQL})),
  (SELECT sum(amount) FROM ({SILVER_CTES} SELECT * FROM silver_billing))"""

MART_SIZES_SQL = f"""
SELECT 'gold_patient_summary' AS gold_table, CAST(count(*) AS BIGINT) AS row_count
  FROM ({PATIENT_SUMMARY_SQL})
UNION ALL SELECT 'gold_doctor_performance', count(*) FROM ({DOCTOR_PERFORMANCE_SQL})
UNION ALL SELECT 'gold_appointment_dashboard', count(*) FROM ({APPOINTMENT_DASHBOARD_SQL})
UNION ALL SELECT 'gold_treatment_analysis', count(*) FROM ({TREATMENT_ANALYSIS_SQL})
UNION ALL SELECT 'gold_hospital_revenue', count(*) FROM ({HOSPITAL_REVENUE_SQL})"""
