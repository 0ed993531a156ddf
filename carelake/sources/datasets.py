"""The five hospital datasets, the marts built from them and the audit schema.

Cleansing, profiling and the audit are generic; they only need the small
description of each dataset held here. Only the marts know the columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Dataset:
    """What the generic jobs need to know about one landing dataset."""

    name: str
    #: Keys that must be present (not NULL, not blank) for a row to reach Silver.
    required_keys: tuple[str, ...] = ()
    #: The Gold mart whose row count the audit reports for this dataset.
    mart: str = ""
    #: Explicit date columns; None means "every text column named like *date*".
    date_columns: tuple[str, ...] | None = None
    #: Further date patterns tried, in order, for text that is not an ISO date.
    date_formats: tuple[str, ...] = ()
    #: Columns of text landing files (CSV), in order; None infers them.
    schema: T.StructType | None = field(default=None, compare=False)

    @property
    def source_file(self) -> str:
        return f"{self.name}.csv"


MART_PATIENT_SUMMARY = "gold_patient_summary"
MART_DOCTOR_PERFORMANCE = "gold_doctor_performance"
MART_APPOINTMENT_DASHBOARD = "gold_appointment_dashboard"
MART_TREATMENT_ANALYSIS = "gold_treatment_analysis"
MART_HOSPITAL_REVENUE = "gold_hospital_revenue"

# Mart names in publication order.
MART_NAMES = (
    MART_PATIENT_SUMMARY,
    MART_DOCTOR_PERFORMANCE,
    MART_APPOINTMENT_DASHBOARD,
    MART_TREATMENT_ANALYSIS,
    MART_HOSPITAL_REVENUE,
)


def _columns(names: str, **numbers: T.DataType) -> T.StructType:
    """Text columns, but for those with a number type of their own."""
    return T.StructType([T.StructField(n, numbers.get(n, T.StringType())) for n in names.split()])


PATIENTS = Dataset("patients", mart=MART_PATIENT_SUMMARY, schema=_columns(
    "patient_id first_name last_name gender date_of_birth contact_number email address registration_date insurance_provider"))
DOCTORS = Dataset("doctors", mart=MART_DOCTOR_PERFORMANCE, schema=_columns(
    "doctor_id first_name last_name specialization hospital_branch years_experience email", years_experience=T.IntegerType()))
APPOINTMENTS = Dataset("appointments", required_keys=("patient_id",), mart=MART_APPOINTMENT_DASHBOARD, schema=_columns(
    "appointment_id patient_id doctor_id appointment_date appointment_time reason_for_visit status"))
TREATMENTS = Dataset("treatments", mart=MART_TREATMENT_ANALYSIS, schema=_columns(
    "treatment_id appointment_id patient_id doctor_id treatment_type description cost treatment_date", cost=T.DoubleType()))
BILLING = Dataset("billing", mart=MART_HOSPITAL_REVENUE, schema=_columns(
    "bill_id patient_id appointment_id treatment_id bill_date amount payment_method payment_status", amount=T.DoubleType()))

# Datasets in load order.
DATASETS = (PATIENTS, DOCTORS, APPOINTMENTS, TREATMENTS, BILLING)
DATASET_BY_NAME = {d.name: d for d in DATASETS}

# The dataset whose missing patient keys fail the audit (the critical rule).
CRITICAL_KEY_DATASET = "appointments"
CRITICAL_KEY_COLUMN = "patient_id"

AUDIT_TABLE = "pipeline_audit"

# The audit history: one row per run and dataset, in stored column order.
AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_timestamp", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("layer_name", T.StringType()),
    T.StructField("landing_record_count", T.LongType()),
    T.StructField("bronze_record_count", T.LongType()),
    T.StructField("silver_record_count", T.LongType()),
    T.StructField("gold_record_count", T.LongType()),
    T.StructField("duplicate_record_count", T.LongType()),
    T.StructField("rejected_record_count", T.LongType()),
    T.StructField("null_record_count", T.LongType()),
    T.StructField("valid_record_count", T.LongType()),
    T.StructField("data_quality_percentage", T.DoubleType()),
    T.StructField("pipeline_status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])
AUDIT_COLUMNS = tuple(f.name for f in AUDIT_SCHEMA.fields)
