"""One job per query: read the landing tables of a folder, return the result.

Each job takes ``(spark, folder)``, where ``folder`` holds the landing tables
as ``<name>.parquet``, and returns a lazy DataFrame (jobs that store tables
run their writes first and return what they read back).
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import (
    analytics,
    attribution,
    audit,
    cleansing,
    corrections,
    identity,
    marts,
    models,
    pathways,
    patients,
    profiling,
    reports,
    sketches,
    star,
)
from carelake.plans import refresh
from carelake.plans.layers import Layers
from carelake.session import new_work_dir
from carelake.streaming import queries as streaming
from carelake.sources.datasets import (
    DATASETS,
    MART_APPOINTMENT_DASHBOARD,
    MART_DOCTOR_PERFORMANCE,
    MART_HOSPITAL_REVENUE,
    MART_PATIENT_SUMMARY,
    MART_TREATMENT_ANALYSIS,
)
from carelake.sources.landing import read_table
from carelake.sources.storage import Warehouse, stored_path

log = logging.getLogger(__name__)


# -- Silver ------------------------------------------------------------------

def silver_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients after the five-step Silver rule chain."""
    return Layers(spark, folder).silver["patients"]


def silver_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors after the five-step Silver rule chain."""
    return Layers(spark, folder).silver["doctors"]


def silver_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Appointments after the rule chain, dropping rows with no patient key."""
    return Layers(spark, folder).silver["appointments"]


def silver_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Treatments after the five-step Silver rule chain."""
    return Layers(spark, folder).silver["treatments"]


def silver_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Billing after the five-step Silver rule chain."""
    return Layers(spark, folder).silver["billing"]


# -- single cleansing steps -----------------------------------------------------

def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw appointments with exact repeats removed."""
    return cleansing.drop_exact_duplicates(Layers(spark, folder).bronze["appointments"])


def trim_string_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw patients with every text value stripped of surrounding spaces."""
    return cleansing.trim_string_columns(Layers(spark, folder).bronze["patients"])


def require_patient_key(spark: SparkSession, folder: str) -> DataFrame:
    """Raw appointments that carry a usable patient key, values unchanged."""
    return cleansing.require_keys(Layers(spark, folder).bronze["appointments"], ["patient_id"])


def fill_null_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Raw treatments with NULLs replaced by type defaults."""
    return cleansing.fill_null_defaults(Layers(spark, folder).bronze["treatments"])


def standardize_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw billing with its text date columns parsed into dates."""
    return cleansing.standardize_date_columns(Layers(spark, folder).bronze["billing"])


def dedupe_after_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Silver appointments with rows that became equal after trimming removed."""
    return cleansing.dedupe_after_trim(Layers(spark, folder).silver["appointments"])


# -- attribution joins -------------------------------------------------------------

def treatment_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Silver treatments with their appointment's patient and doctor."""
    s = Layers(spark, folder).silver
    return attribution.treatment_attribution(s["treatments"], s["appointments"])


def billing_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Silver bills with the patient reached through treatment and appointment."""
    s = Layers(spark, folder).silver
    return attribution.billing_attribution(s["billing"], s["treatments"], s["appointments"])


def appointment_department(spark: SparkSession, folder: str) -> DataFrame:
    """Silver appointments with their doctor's branch."""
    s = Layers(spark, folder).silver
    return attribution.appointment_department(s["appointments"], s["doctors"])


# -- marts ---------------------------------------------------------------------------
# Each mart job builds the mart lazily, stores it as its Gold table and returns
# the stored rows.

def _patient_summary_plan(spark: SparkSession, folder: str) -> DataFrame:
    s = Layers(spark, folder).silver
    return marts.patient_summary(s["patients"], s["appointments"], s["treatments"], s["billing"])


def _doctor_performance_plan(spark: SparkSession, folder: str) -> DataFrame:
    s = Layers(spark, folder).silver
    return marts.doctor_performance(s["doctors"], s["appointments"], s["treatments"])


def _hospital_revenue_plan(spark: SparkSession, folder: str) -> DataFrame:
    return marts.hospital_revenue(Layers(spark, folder).silver["billing"])


def _store_mart(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    """Write the mart once (rows and schema replaced) and return the stored table.

    Count verification is the refresh's job (:func:`refresh.gold_refresh`).
    """
    warehouse = Warehouse(spark, new_work_dir(spark, "gold"))
    warehouse.ensure_namespace("gold", "Business-ready marts")
    warehouse.overwrite_replace_schema(mart, "gold", name)
    return warehouse.read("gold", name)


def patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient: visits, treatments, treatment cost and billed/paid/pending; stored."""
    return _store_mart(spark, MART_PATIENT_SUMMARY, _patient_summary_plan(spark, folder))


def doctor_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per doctor: visits by outcome, treatments and treatment revenue; stored."""
    return _store_mart(spark, MART_DOCTOR_PERFORMANCE, _doctor_performance_plan(spark, folder))


def appointment_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Appointment counts by date, status label and department; stored."""
    s = Layers(spark, folder).silver
    return _store_mart(spark, MART_APPOINTMENT_DASHBOARD,
                       marts.appointment_dashboard(s["appointments"], s["doctors"]))


def treatment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Treatment counts and cost statistics per treatment type; stored."""
    return _store_mart(spark, MART_TREATMENT_ANALYSIS,
                       marts.treatment_analysis(Layers(spark, folder).silver["treatments"]))


def hospital_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Billed, paid and pending amounts by bill date, status and method; stored."""
    return _store_mart(spark, MART_HOSPITAL_REVENUE, _hospital_revenue_plan(spark, folder))


# -- analyses on the marts -------------------------------------------------------

def branch_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Billed, paid and pending amounts per hospital branch."""
    s = Layers(spark, folder).silver
    return analytics.branch_revenue(s["billing"], s["treatments"], s["appointments"], s["doctors"])


def specialization_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Completion and cancellation rates per doctor specialization."""
    s = Layers(spark, folder).silver
    return analytics.specialization_outcomes(s["appointments"], s["doctors"])


def doctor_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per doctor and day with the completed share."""
    return analytics.doctor_daily_load(Layers(spark, folder).silver["appointments"])


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Billed, paid and pending amounts per calendar month."""
    return analytics.monthly_revenue(_hospital_revenue_plan(spark, folder))


def insurer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Patients and amounts per insurance provider."""
    return analytics.insurer_revenue(_patient_summary_plan(spark, folder))


def outstanding_balance_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 patients with the largest pending amounts."""
    return analytics.outstanding_balance_top(_patient_summary_plan(spark, folder), 100)


def top_doctors_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten doctors with the highest treatment revenue."""
    return analytics.top_doctors_by_revenue(_doctor_performance_plan(spark, folder), 10)


def unbilled_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Treatments that no bill refers to."""
    s = Layers(spark, folder).silver
    return analytics.unbilled_treatments(s["treatments"], s["billing"])


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Silver facts whose reference points to no Silver row, per relationship."""
    s = Layers(spark, folder).silver
    return analytics.orphan_references(s["patients"], s["doctors"], s["appointments"],
                                       s["treatments"], s["billing"])


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Mart totals against Silver totals."""
    layers = Layers(spark, folder)
    s, g = layers.silver, layers.gold
    return analytics.mart_reconciliation(g[MART_PATIENT_SUMMARY], g[MART_DOCTOR_PERFORMANCE],
                                         g[MART_HOSPITAL_REVENUE], s["treatments"], s["billing"])


def mart_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the five stored marts; fails when one is missing."""
    wh = _warehouse(spark, "mart-sizes")
    for name, mart in refresh.stored_marts(refresh.store_silver(wh, Layers(spark, folder).bronze)).items():
        wh.overwrite_replace_schema(mart, "gold", name)
    return refresh.mart_counts(wh, tolerant=False)


# -- profiling ---------------------------------------------------------------------

def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing table: columns, rows, distinct and repeated rows, NULL cells.

    Prints each table's schema and five sample rows, as a profile should show.
    """
    bronze = Layers(spark, folder).bronze
    for name, df in bronze.items():
        print(f"{name}\n{profiling.describe_schema(df)}")
        profiling.preview(df, 5).show(truncate=40)
    return profiling.table_profile(bronze)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of each landing table: position, type and NULL count."""
    return profiling.column_null_profile(Layers(spark, folder).bronze)


def missing_patient_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw appointments whose patient key is NULL or blank."""
    return profiling.missing_key_count(Layers(spark, folder).bronze["appointments"])


def cleansing_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by each cleansing step, per dataset."""
    return profiling.cleansing_attrition(
        Layers(spark, folder).bronze, {d.name: d.required_keys for d in DATASETS})


def dataset_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Landing, Bronze, Silver and Gold counts with quality figures, per dataset."""
    layers = Layers(spark, folder)
    return audit.reconcile(layers.bronze, gold_counts=marts.mart_grain_counts(layers.silver))


# -- reports over the audit history ----------------------------------------------------

def _audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_log")


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent audit run."""
    return reports.latest_run(_audit_log(spark, folder))


def latest_run_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the latest run."""
    return reports.latest_run_kpis(_audit_log(spark, folder))


def run_flow(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's record flow as seven labelled values."""
    return reports.run_flow(_audit_log(spark, folder))


def dataset_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Per-dataset figures of the latest run."""
    return reports.dataset_tracking(_audit_log(spark, folder))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Roll-up of the seven most recent runs."""
    return reports.run_history(_audit_log(spark, folder), 7)


def dq_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Quality percentage of every run, oldest first."""
    return reports.dq_trend(_audit_log(spark, folder))


def dq_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's valid, rejected, duplicate and NULL figures."""
    return reports.dq_breakdown(_audit_log(spark, folder))


def records_by_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's Bronze and Silver counts per dataset."""
    return reports.records_by_layer(_audit_log(spark, folder))


def quality_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's quality figures per dataset."""
    return reports.quality_by_dataset(_audit_log(spark, folder))


def dataset_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset over all runs: failure rate and mean quality."""
    return reports.dataset_failure_rate(_audit_log(spark, folder))


def dataset_quality_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's quality per run and its change from the previous run."""
    return reports.dataset_quality_changes(_audit_log(spark, folder))


def audit_run_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows of the latest run, by dataset."""
    return reports.audit_run_rows(_audit_log(spark, folder))


def audit_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole audit history, newest run first."""
    return reports.audit_history(_audit_log(spark, folder))


# -- storage and the refresh -------------------------------------------------------------

def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, purpose))


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Store the five landing datasets as Bronze tables; profile of each."""
    return refresh.bronze_ingest(spark, folder, _warehouse(spark, "bronze-ingest"))


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest to Bronze, then cleanse every Bronze table into Silver."""
    wh = _warehouse(spark, "silver-refresh")
    refresh.bronze_ingest(spark, folder, wh)
    return refresh.silver_refresh(wh)


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and cleanse, then publish and verify the five marts."""
    wh = _warehouse(spark, "gold-refresh")
    refresh.bronze_ingest(spark, folder, wh)
    refresh.silver_refresh(wh)
    return refresh.gold_refresh(wh)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Landing to Gold, then one appended audit run; returns the audit rows."""
    return refresh.full_refresh(spark, folder, _warehouse(spark, "full-refresh"))


def audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the layers, then reconcile and append one stamped audit run."""
    wh = _warehouse(spark, "audit-run")
    refresh.bronze_ingest(spark, folder, wh)
    refresh.silver_refresh(wh)
    refresh.gold_refresh(wh)
    return refresh.audit_run(spark, folder, wh)


# Billed money per payment method, as each layer holds it.
PAYMENT_METHODS_BY_LAYER = """
SELECT payment_method, coalesce(bronze_amount, 0D) AS bronze_amount, silver_amount, coalesce(gold_amount, 0D) AS gold_amount
FROM (SELECT payment_method, sum(coalesce(amount, 0D)) AS silver_amount FROM {silver.billing} GROUP BY payment_method)
LEFT JOIN (SELECT coalesce(trim(payment_method), 'Unknown') AS payment_method, sum(coalesce(amount, 0D)) AS bronze_amount
           FROM {bronze.billing} GROUP BY 1) USING (payment_method)
LEFT JOIN (SELECT payment_method, sum(total_billed_amount) AS gold_amount
           FROM {gold.gold_hospital_revenue} GROUP BY payment_method) USING (payment_method)
"""


# The same figures from the landing table alone, since marts and Silver rows follow from it.
PAYMENT_METHODS_SQL = cleansing.SILVER_CTES + """
SELECT s.payment_method, b.amount AS bronze_amount, s.amount AS silver_amount, s.amount AS gold_amount
FROM (SELECT payment_method, sum(amount) AS amount FROM silver_billing GROUP BY payment_method) s
JOIN (SELECT coalesce(trim(payment_method, ' '), 'Unknown') AS payment_method, sum(coalesce(amount, 0)) AS amount
      FROM billing GROUP BY 1) b USING (payment_method)"""


def layer_sql(spark: SparkSession, folder: str, statement: str = PAYMENT_METHODS_BY_LAYER) -> DataFrame:
    """Refresh the layers, then answer an SQL query over them."""
    wh = _warehouse(spark, "layer-sql")
    refresh.bronze_ingest(spark, folder, wh)
    refresh.silver_refresh(wh)
    refresh.gold_refresh(wh)
    return wh.sql(statement)


def publish_and_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Store the patient mart, read it back and compare the counts."""
    wh = _warehouse(spark, "publish")
    built, stored = wh.publish_and_verify(_patient_summary_plan(spark, folder), "gold", MART_PATIENT_SUMMARY)
    return spark.createDataFrame([(MART_PATIENT_SUMMARY, built, stored)],
                                 "table_name string, built_rows bigint, stored_rows bigint")


def overwrite_keep_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write patients twice to a schema-keeping table; read the table back."""
    wh = _warehouse(spark, "keep-schema")
    patients = Layers(spark, folder).bronze["patients"]
    wh.overwrite_keep_schema(patients, "bronze", "patients")
    wh.overwrite_keep_schema(patients, "bronze", "patients")
    return wh.read("bronze", "patients")


# What the storage jobs read back, in plain SQL over the landing tables.
PUBLISH_AND_VERIFY_SQL = ("SELECT 'gold_patient_summary' AS table_name, CAST(count(*) AS BIGINT) AS built_rows, "
                          "CAST(count(*) AS BIGINT) AS stored_rows FROM (" + marts.PATIENT_SUMMARY_SQL + ")")
OVERWRITE_KEEP_SCHEMA_SQL = "SELECT * FROM patients"


# -- streaming -----------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = new_work_dir(spark, purpose)
    return f"{root}/output", f"{root}/checkpoint"


def _landing_file_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landing table as a stream of its files, whether it is one file or a folder of them."""
    schema = read_table(spark, folder, name).schema
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    files = table.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(table).isDirectory():
        return streaming.read_landing_stream(spark, f"{folder}/{name}.parquet", schema)
    return streaming.read_landing_stream(spark, folder, schema, glob=f"{name}.parquet")


def landing_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Appointment landing files streamed into Bronze, each file once."""
    out, checkpoint = _stream_paths(spark, "landing-stream")
    streaming.ingest_stream_to_bronze(_landing_file_stream(spark, folder, "appointments"), out, checkpoint)
    return spark.read.parquet(out)


def appointment_dashboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The appointment dashboard kept current from a stream of appointment rows."""
    out, checkpoint = _stream_paths(spark, "dashboard-stream")
    doctors = Layers(spark, folder).silver["doctors"]
    streaming.maintain(streaming.appointment_dashboard_updates(
        _landing_file_stream(spark, folder, "appointments"), doctors), out, checkpoint)
    return spark.read.parquet(stored_path(spark, out))


def hospital_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by date, status and method kept current from a stream of bills."""
    out, checkpoint = _stream_paths(spark, "revenue-stream")
    streaming.maintain(streaming.hospital_revenue_updates(
        _landing_file_stream(spark, folder, "billing")), out, checkpoint)
    return spark.read.parquet(stored_path(spark, out))


def audit_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run health and totals kept current from a stream of audit rows."""
    out, checkpoint = _stream_paths(spark, "audit-stream")
    streaming.maintain(streaming.run_status_updates(
        _landing_file_stream(spark, folder, "audit_log")), out, checkpoint)
    return spark.read.parquet(stored_path(spark, out))


# -- sketches, identity and models ---------------------------------------------------------

def approx_daily_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients per appointment date."""
    return sketches.approx_daily_distinct_patients(Layers(spark, folder).silver["appointments"])


def approx_distinct_patients_per_doctor(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients per doctor."""
    return sketches.approx_distinct_patients_per_doctor(Layers(spark, folder).silver["appointments"])


def approx_treatment_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of cost per treatment type."""
    return sketches.approx_treatment_cost_quantiles(Layers(spark, folder).silver["treatments"])


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Patient registrations grouped into people by shared contact details."""
    return identity.patient_identity_clusters(Layers(spark, folder).silver["patients"])


def master_patient_index(spark: SparkSession, folder: str) -> DataFrame:
    """One record per person with the latest known details."""
    s = Layers(spark, folder).silver
    return patients.master_patient_index(s["patients"], s["appointments"])


def patient_visit_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days between consecutive visits of each patient."""
    return patients.patient_visit_gaps(Layers(spark, folder).silver["appointments"])


def care_pathways(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of treatments that at least 2% of treated patients follow."""
    s = Layers(spark, folder).silver
    return pathways.care_pathways(s["appointments"], s["treatments"])


def star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the layers, publish the billing star; its facts as stored."""
    wh = _warehouse(spark, "star-schema")
    refresh.bronze_ingest(spark, folder, wh)
    refresh.silver_refresh(wh)
    refresh.star_refresh(wh)
    return wh.read("gold", star.FACT_BILLING)


def research_extract(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """De-identified treatments. Without a secret a new one is drawn, and codes match in this extract only."""
    s = Layers(spark, folder).silver
    return patients.research_extract(s["patients"], s["appointments"], s["treatments"], secret or secrets.token_hex(32))


def source_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Faulty links and dates of the landing tables."""
    return corrections.source_corrections(Layers(spark, folder).bronze)


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation risk of 2025 appointments, learned from earlier years."""
    s = Layers(spark, folder).silver
    return models.cancellation_risk_model(s["appointments"], s["doctors"])


def payment_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Payment probability of 2025 bills, learned from earlier years."""
    s = Layers(spark, folder).silver
    return models.payment_risk_model(s["billing"], s["treatments"])


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Billed revenue per branch for the next three months."""
    s = Layers(spark, folder).silver
    return models.revenue_forecast(s["billing"], s["treatments"], s["appointments"], s["doctors"])
