"""The five Gold marts, built from Silver DataFrames.

Every fact is aggregated *before* it meets a dimension, so a dimension row is
never multiplied by the facts of another fact table, and every measure is
zero-filled for entities with no activity. Counts are distinct ids (bigint).

Facts with no path to a patient or doctor drop out of the patient and doctor
marts but stay in the treatment and revenue marts, so totals across marts
need not agree (see :func:`carelake.operators.analytics.mart_reconciliation`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import matches_label
from carelake.operators.attribution import (
    APPOINTMENT_DEPARTMENT_ROWS,
    BILLING_ATTRIBUTION_ROWS,
    TREATMENT_ATTRIBUTION_ROWS,
    appointment_department,
)
from carelake.operators.cleansing import SILVER_CTES
from carelake.operators.reach import activity_totals, distinct_id_counts, grouped_by_id, paid_amount, pending_amount
from carelake.sources.datasets import (
    MART_APPOINTMENT_DASHBOARD,
    MART_DOCTOR_PERFORMANCE,
    MART_HOSPITAL_REVENUE,
    MART_PATIENT_SUMMARY,
    MART_TREATMENT_ANALYSIS,
)
from carelake.sources.landing import LazyTables

COMPLETED = "completed"
CANCELLED = "cancelled"


def _full_name(first: str, last: str) -> F.Column:
    return F.concat_ws(" ", F.col(first), F.col(last))


def patient_summary(patients: DataFrame, appointments: DataFrame,
                    treatments: DataFrame, billing: DataFrame) -> DataFrame:
    """One row per Silver patient row: visits, treatments and money.

    Visits come from the patient's appointments; treatments and their cost
    from the treatments of those appointments; billed, paid and pending
    amounts from the bills of those treatments. Paid + pending = billed.
    """
    activity = activity_totals(appointments, "patient_id", {"completed_appointments": matches_label("status", COMPLETED)},
                               treatments, billing).select(
        "patient_id", F.col("visits").alias("total_appointments"), "completed_appointments",
        F.col("treatments").alias("total_treatments"), F.col("cost").alias("total_treatment_cost"),
        F.col("billed").alias("total_billed_amount"), F.col("paid").alias("total_paid_amount"),
        F.col("pending").alias("total_pending_amount"))
    measures = ["total_appointments", "completed_appointments", "total_treatments",
                "total_treatment_cost", "total_billed_amount", "total_paid_amount",
                "total_pending_amount"]
    return (patients.select("patient_id",
                            _full_name("first_name", "last_name").alias("patient_name"),
                            "gender", "insurance_provider")
            .join(activity, "patient_id", "left")
            .fillna(0, subset=measures)
            .select("patient_id", "patient_name", "gender", "insurance_provider", *measures))


def doctor_performance(doctors: DataFrame, appointments: DataFrame,
                       treatments: DataFrame) -> DataFrame:
    """One row per Silver doctor row: visits by outcome, treatments and their cost.

    Revenue is the cost of the treatments given in the doctor's
    appointments (treatment cost, not billing).
    """
    flags = {"completed_appointments": matches_label("status", COMPLETED),
             "cancelled_appointments": matches_label("status", CANCELLED)}
    activity = activity_totals(appointments, "doctor_id", flags, treatments).select(
        "doctor_id", F.col("visits").alias("total_appointments"), *flags,
        F.col("treatments").alias("total_treatments"), F.col("cost").alias("total_treatment_revenue"))
    measures = ["total_appointments", "completed_appointments", "cancelled_appointments",
                "total_treatments", "total_treatment_revenue"]
    return (doctors.select("doctor_id",
                           _full_name("first_name", "last_name").alias("doctor_name"),
                           "specialization",
                           F.col("hospital_branch").alias("department"))
            .join(activity, "doctor_id", "left")
            .fillna(0, subset=measures)
            .select("doctor_id", "doctor_name", "specialization", "department", *measures))


def appointment_dashboard(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Appointment counts by date, status label (as stored) and department.

    Status groups case-sensitively ('Completed' and 'completed' are separate
    rows) while the completed and cancelled counts match labels
    case-insensitively. An unknown doctor gives a NULL department.
    """
    keys = ["appointment_date", "status", "department"]
    branches = doctors.select("doctor_id", "hospital_branch").distinct()  # so that a visit meets a department once
    return distinct_id_counts(
        appointment_department(appointments, branches), keys, "appointment_id",
        {"completed_appointments": matches_label("status", COMPLETED),
         "cancelled_appointments": matches_label("status", CANCELLED)},
        total_name="total_appointments"
    ).select(*keys, "total_appointments", "completed_appointments", "cancelled_appointments")


def treatment_analysis(treatments: DataFrame) -> DataFrame:
    """Per treatment type: distinct treatments and cost statistics over all rows.

    Missing costs count as 0, lowering the mean and the minimum; negative
    adjustments count as they are. Costs are first collapsed per
    (type, treatment) so a hot type is spread over many tasks.
    """
    cost = F.coalesce(F.col("cost"), F.lit(0.0))
    per_treatment = grouped_by_id(
        treatments, ["treatment_type"], "treatment_id", F.count(F.lit(1)).alias("n"), F.sum(cost).alias("s"),
        F.min(cost).alias("lo"), F.max(cost).alias("hi"))
    return per_treatment.groupBy("treatment_type").agg(
        F.sum("_ids").alias("total_treatments"),
        (F.sum("s") / F.sum("n")).alias("average_treatment_cost"),
        F.min("lo").alias("minimum_treatment_cost"),
        F.max("hi").alias("maximum_treatment_cost"),
        F.sum("s").alias("total_treatment_cost"))


def hospital_revenue(billing: DataFrame) -> DataFrame:
    """Billed, paid and pending amounts by bill date, payment status and method.

    Groups are exact (case kept; a NULL date is its own group); 'paid' is
    matched case-insensitively, everything else is pending.
    """
    keys = ["bill_date", "payment_status", "payment_method"]
    per_bill = grouped_by_id(
        billing, keys, "bill_id",
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("billed"),
        F.sum(paid_amount()).alias("paid"),
        F.sum(pending_amount()).alias("pending"))
    return per_bill.groupBy(*keys).agg(
        F.sum("_ids").alias("total_bills"),
        F.sum("billed").alias("total_billed_amount"),
        F.sum("paid").alias("total_paid_amount"),
        F.sum("pending").alias("total_pending_amount"))


def mart_grain_counts(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Row count of each grouped mart from its grain alone, as one-row frames.

    A grouped mart has one row per distinct key. Counting the keys gives its row count
    without computing any measure (no fact joins, no distinct counts), which is what
    reconciliation needs. The patient and doctor marts are left out: they have one row
    for each Silver row.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("gold_record_count"))

    s = silver
    return {
        MART_APPOINTMENT_DASHBOARD: rows(appointment_department(s["appointments"], s["doctors"])
                                         .select("appointment_date", "status", "department").distinct()),
        MART_TREATMENT_ANALYSIS: rows(s["treatments"].select("treatment_type").distinct()),
        MART_HOSPITAL_REVENUE: rows(s["billing"].select("bill_date", "payment_status",
                                                        "payment_method").distinct()),
    }


def build_marts(silver: Mapping[str, DataFrame], marked: Mapping[str, DataFrame] | None = None) -> Mapping[str, DataFrame]:
    """All five marts from the Silver tables, keyed by mart table name.

    Each mart's plan is built on first access, reading only its own inputs. ``marked`` are the same
    tables with the column that :func:`carelake.operators.reach.mark_alone` adds, for marts that gain by it.
    """
    s, m = silver, marked or silver
    builders = {
        MART_PATIENT_SUMMARY: lambda: patient_summary(s["patients"], s["appointments"],
                                                      s["treatments"], s["billing"]),
        MART_DOCTOR_PERFORMANCE: lambda: doctor_performance(s["doctors"], s["appointments"],
                                                            m["treatments"]),
        MART_APPOINTMENT_DASHBOARD: lambda: appointment_dashboard(m["appointments"], s["doctors"]),
        MART_TREATMENT_ANALYSIS: lambda: treatment_analysis(m["treatments"]),
        MART_HOSPITAL_REVENUE: lambda: hospital_revenue(m["billing"]),
    }
    return LazyTables(list(builders), lambda name: builders[name]())


# -- equivalent SQL ---------------------------------------------------------------
# Each mart written naively over the row-level attribution joins, with the
# Silver tables as common table expressions; the tests compare the
# DataFrame marts with these.

_IS_COMPLETED = "lower(trim(status, ' ')) = 'completed'"
_IS_CANCELLED = "lower(trim(status, ' ')) = 'cancelled'"
_IS_PAID = "lower(trim(payment_status, ' ')) = 'paid'"
_IS_NOT_PAID = "lower(trim(payment_status, ' ')) <> 'paid'"

PATIENT_SUMMARY_SQL = SILVER_CTES + f""",
ta AS ({TREATMENT_ATTRIBUTION_ROWS}),
ba AS ({BILLING_ATTRIBUTION_ROWS}),
ap AS (SELECT patient_id, count(DISTINCT appointment_id) AS n,
              count(DISTINCT CASE WHEN {_IS_COMPLETED} THEN appointment_id END) AS done
       FROM silver_appointments GROUP BY patient_id),
tp AS (SELECT patient_id, count(DISTINCT treatment_id) AS n, sum(coalesce(cost, 0)) AS c
       FROM ta GROUP BY patient_id),
bp AS (SELECT patient_id, sum(coalesce(amount, 0)) AS billed,
              sum(CASE WHEN {_IS_PAID} THEN coalesce(amount, 0) ELSE 0 END) AS paid,
              sum(CASE WHEN {_IS_NOT_PAID} THEN coalesce(amount, 0) ELSE 0 END) AS pending
       FROM ba GROUP BY patient_id)
SELECT p.patient_id, concat_ws(' ', p.first_name, p.last_name) AS patient_name, p.gender,
       p.insurance_provider,
       CAST(coalesce(ap.n, 0) AS BIGINT) AS total_appointments,
       CAST(coalesce(ap.done, 0) AS BIGINT) AS completed_appointments,
       CAST(coalesce(tp.n, 0) AS BIGINT) AS total_treatments,
       CAST(coalesce(tp.c, 0) AS DOUBLE) AS total_treatment_cost,
       CAST(coalesce(bp.billed, 0) AS DOUBLE) AS total_billed_amount,
       CAST(coalesce(bp.paid, 0) AS DOUBLE) AS total_paid_amount,
       CAST(coalesce(bp.pending, 0) AS DOUBLE) AS total_pending_amount
FROM silver_patients p
LEFT JOIN ap ON p.patient_id = ap.patient_id
LEFT JOIN tp ON p.patient_id = tp.patient_id
LEFT JOIN bp ON p.patient_id = bp.patient_id"""

DOCTOR_PERFORMANCE_SQL = SILVER_CTES + f""",
ta AS ({TREATMENT_ATTRIBUTION_ROWS}),
ad AS (SELECT doctor_id, count(DISTINCT appointment_id) AS n,
              count(DISTINCT CASE WHEN {_IS_COMPLETED} THEN appointment_id END) AS done,
              count(DISTINCT CASE WHEN {_IS_CANCELLED} THEN appointment_id END) AS cancelled
       FROM silver_appointments GROUP BY doctor_id),
td AS (SELECT doctor_id, count(DISTINCT treatment_id) AS n, sum(coalesce(cost, 0)) AS c
       FROM ta GROUP BY doctor_id)
SELECT d.doctor_id, concat_ws(' ', d.first_name, d.last_name) AS doctor_name, d.specialization,
       d.hospital_branch AS department,
       CAST(coalesce(ad.n, 0) AS BIGINT) AS total_appointments,
       CAST(coalesce(ad.done, 0) AS BIGINT) AS completed_appointments,
       CAST(coalesce(ad.cancelled, 0) AS BIGINT) AS cancelled_appointments,
       CAST(coalesce(td.n, 0) AS BIGINT) AS total_treatments,
       CAST(coalesce(td.c, 0) AS DOUBLE) AS total_treatment_revenue
FROM silver_doctors d
LEFT JOIN ad ON d.doctor_id = ad.doctor_id
LEFT JOIN td ON d.doctor_id = td.doctor_id"""

APPOINTMENT_DASHBOARD_SQL = SILVER_CTES + f"""
SELECT appointment_date, status, department,
       CAST(count(DISTINCT appointment_id) AS BIGINT) AS total_appointments,
       CAST(count(DISTINCT CASE WHEN {_IS_COMPLETED} THEN appointment_id END) AS BIGINT)
           AS completed_appointments,
       CAST(count(DISTINCT CASE WHEN {_IS_CANCELLED} THEN appointment_id END) AS BIGINT)
           AS cancelled_appointments
FROM ({APPOINTMENT_DEPARTMENT_ROWS}) GROUP BY appointment_date, status, department"""

TREATMENT_ANALYSIS_SQL = SILVER_CTES + """
SELECT treatment_type, CAST(count(DISTINCT treatment_id) AS BIGINT) AS total_treatments,
       avg(coalesce(cost, 0)) AS average_treatment_cost,
       min(coalesce(cost, 0)) AS minimum_treatment_cost,
       max(coalesce(cost, 0)) AS maximum_treatment_cost,
       sum(coalesce(cost, 0)) AS total_treatment_cost
FROM silver_treatments GROUP BY treatment_type"""

HOSPITAL_REVENUE_SQL = SILVER_CTES + f"""
SELECT bill_date, payment_status, payment_method,
       CAST(count(DISTINCT bill_id) AS BIGINT) AS total_bills,
       sum(coalesce(amount, 0)) AS total_billed_amount,
       sum(CASE WHEN {_IS_PAID} THEN coalesce(amount, 0) ELSE 0 END) AS total_paid_amount,
       sum(CASE WHEN {_IS_NOT_PAID} THEN coalesce(amount, 0) ELSE 0 END) AS total_pending_amount
FROM silver_billing GROUP BY bill_date, payment_status, payment_method"""
