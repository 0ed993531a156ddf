"""Row-level attribution joins between the Silver facts and dimensions.

These are the joins as a reader states them, one output row per matching
pair. The marts do not aggregate over these rows directly: they use the
pre-aggregated forms in :mod:`carelake.operators.reach`, which give the same
sums and counts without materialising fact x fact pairs on repeated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.reach import ALONE


def treatment_attribution(treatments: DataFrame, appointments: DataFrame) -> DataFrame:
    """Each Silver treatment with the patient and doctor of its appointment.

    One row per treatment row and matching appointment row; a treatment with
    no match keeps one row with NULL patient_id and doctor_id. The treatment's
    own patient and doctor copies are ignored.
    """
    appts = appointments.select("appointment_id", "patient_id", "doctor_id")
    return (treatments.select("treatment_id", "appointment_id", "treatment_type", "cost")
            .join(appts, "appointment_id", "left")
            .select("treatment_id", "appointment_id", "patient_id", "doctor_id",
                    "treatment_type", "cost"))


def billing_attribution(billing: DataFrame, treatments: DataFrame, appointments: DataFrame) -> DataFrame:
    """Each Silver bill with the patient reached through treatment and appointment.

    One row per bill row and matching attribution row; a bill with no match
    keeps one row with NULL patient_id. The bill's own patient copy is ignored.
    """
    reach = treatment_attribution(treatments, appointments).select("treatment_id", "patient_id")
    return (billing.select("bill_id", "treatment_id", "amount", "payment_status")
            .join(reach, "treatment_id", "left")
            .select("bill_id", "treatment_id", "patient_id", "amount", "payment_status"))


def appointment_department(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Each Silver appointment with its doctor's branch as ``department``.

    One row per appointment row and matching doctor row, or one row with a
    NULL department when no doctor matches. The roster is small and bounded,
    so adaptive execution broadcasts it once its real size is known; the
    triage roster's hot doctor id then costs no skewed shuffle.
    """
    branches = doctors.select("doctor_id", F.col("hospital_branch").alias("department"))
    columns = ["appointment_id", "doctor_id", "appointment_date", "status", *[c for c in appointments.columns if c == ALONE]]
    return appointments.select(columns).join(branches, "doctor_id", "left").select(*columns[:4], "department", *columns[4:])


# -- equivalent SQL ---------------------------------------------------------------
# Row-level definitions over the Silver tables (see cleansing.SILVER_CTES).

TREATMENT_ATTRIBUTION_ROWS = (
    "SELECT t.treatment_id, t.appointment_id, a.patient_id, a.doctor_id, t.treatment_type, t.cost "
    "FROM silver_treatments t LEFT JOIN silver_appointments a ON t.appointment_id = a.appointment_id")
BILLING_ATTRIBUTION_ROWS = (
    "SELECT b.bill_id, b.treatment_id, ta.patient_id, b.amount, b.payment_status "
    "FROM silver_billing b LEFT JOIN (" + TREATMENT_ATTRIBUTION_ROWS + ") ta "
    "ON b.treatment_id = ta.treatment_id")
APPOINTMENT_DEPARTMENT_ROWS = (
    "SELECT a.appointment_id, a.doctor_id, a.appointment_date, a.status, d.hospital_branch AS department "
    "FROM silver_appointments a LEFT JOIN silver_doctors d ON a.doctor_id = d.doctor_id")
