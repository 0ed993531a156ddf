"""Generated hospitals (made-up rows) checked against the naive SQL forms.

Keys are drawn from tiny pools so repeats, padded twins, NULL and blank keys,
case variants and dangling references all occur, which is where pre-aggregated
joins could go wrong.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelake.operators import analytics, marts
from carelake.plans import jobs
from tests.compare import assert_same_rows

KEY = st.sampled_from([None, "", " ", "K1", "K1 ", "K2", "k2", "K3"])
STATUS = st.sampled_from([None, "Completed", "completed", " Completed", "Cancelled", "Canceled",
                          "Paid", "PAID", "Pending", "Failed"])
DATE = st.sampled_from([None, "2024-01-01", "2024-1-2", "2024-02-30", "02/01/2024", "2025-03-04 "])
MONEY = st.one_of(st.none(), st.sampled_from([0.0, 10.5, -3.25, 100.0, 7.75]))


def _table(draw, columns, n):
    rows = []
    for _ in range(n):
        rows.append({c: draw(gen) for c, gen in columns.items()})
    if rows and draw(st.booleans()):
        rows.append(dict(rows[0]))
    return rows


@st.composite
def hospitals(draw):
    tables = {
        "patients": _table(draw, {"patient_id": KEY, "first_name": st.sampled_from(["Ana", None]),
                                  "last_name": st.sampled_from(["Ruiz", None, " Lee"]),
                                  "gender": st.sampled_from(["F", "M", None]),
                                  "insurance_provider": st.sampled_from(["NorthCare", " northcare", None])}, 4),
        "doctors": _table(draw, {"doctor_id": KEY, "first_name": st.just("Dana"), "last_name": st.just("Weiss"),
                                 "specialization": st.sampled_from(["Cardiology", None]),
                                 "hospital_branch": st.sampled_from(["Central", "East ", None])}, 3),
        "appointments": _table(draw, {"appointment_id": KEY, "patient_id": KEY, "doctor_id": KEY,
                                      "appointment_date": DATE, "status": STATUS}, 8),
        "treatments": _table(draw, {"treatment_id": KEY, "appointment_id": KEY,
                                    "treatment_type": st.sampled_from(["MRI", "mri", None]),
                                    "cost": MONEY}, 7),
        "billing": _table(draw, {"bill_id": KEY, "treatment_id": KEY, "bill_date": DATE, "amount": MONEY,
                                 "payment_method": st.sampled_from(["Card", None]),
                                 "payment_status": STATUS}, 7),
    }
    return tables


SCHEMAS = {
    "patients": [("patient_id", pa.string()), ("first_name", pa.string()), ("last_name", pa.string()),
                 ("gender", pa.string()), ("insurance_provider", pa.string())],
    "doctors": [("doctor_id", pa.string()), ("first_name", pa.string()), ("last_name", pa.string()),
                ("specialization", pa.string()), ("hospital_branch", pa.string())],
    "appointments": [("appointment_id", pa.string()), ("patient_id", pa.string()), ("doctor_id", pa.string()),
                     ("appointment_date", pa.string()), ("status", pa.string())],
    "treatments": [("treatment_id", pa.string()), ("appointment_id", pa.string()),
                   ("treatment_type", pa.string()), ("cost", pa.float64())],
    "billing": [("bill_id", pa.string()), ("treatment_id", pa.string()), ("bill_date", pa.string()),
                ("amount", pa.float64()), ("payment_method", pa.string()), ("payment_status", pa.string())],
}

# The naive SQL forms expect the full landing column lists; generated tables
# carry only the columns the marts read, so their Silver SQL is built here.


def _silver(table: str, required: tuple[str, ...] = ()) -> str:
    cols = SCHEMAS[table]
    trimmed = ", ".join(f"trim({c}, ' ') AS {c}" if t == pa.string() else c for c, t in cols)
    final = []
    for c, t in cols:
        if t == pa.string():
            filled = f"coalesce({c}, 'Unknown')"
            if "date" in c:
                final.append(f"TRY_CAST(NULLIF(regexp_extract({filled}, "
                             f"'(?s)^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})(?:[ T].*)?$', 1), '') AS DATE) AS {c}")
            else:
                final.append(f"{filled} AS {c}")
        else:
            final.append(f"coalesce({c}, 0) AS {c}")
    where = " AND ".join(f"{k} IS NOT NULL AND {k} <> ''" for k in required) or "TRUE"
    return f"SELECT {', '.join(final)} FROM (SELECT {trimmed} FROM (SELECT DISTINCT * FROM {table})) WHERE {where}"


def _with_small_silver(sql: str) -> str:
    from carelake.operators.cleansing import SILVER_CTES
    small = ("WITH silver_patients AS (" + _silver("patients") + "), silver_doctors AS (" + _silver("doctors")
             + "), silver_appointments AS (" + _silver("appointments", ("patient_id",))
             + "), silver_treatments AS (" + _silver("treatments") + "), silver_billing AS ("
             + _silver("billing") + ")")
    return sql.replace(SILVER_CTES, small)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(hospitals())
def test_marts_equal_naive_sql(spark, tmp_path_factory, tables):
    folder = str(tmp_path_factory.mktemp("hospital"))
    for name, rows in tables.items():
        schema = pa.schema(SCHEMAS[name])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))
    for job, sql in ((jobs.patient_summary, marts.PATIENT_SUMMARY_SQL),
                     (jobs.doctor_performance, marts.DOCTOR_PERFORMANCE_SQL),
                     (jobs.appointment_dashboard, marts.APPOINTMENT_DASHBOARD_SQL),
                     (jobs.treatment_analysis, marts.TREATMENT_ANALYSIS_SQL),
                     (jobs.hospital_revenue, marts.HOSPITAL_REVENUE_SQL),
                     (jobs.branch_revenue, analytics.BRANCH_REVENUE_SQL)):
        assert_same_rows(job(spark, folder), folder, _with_small_silver(sql))
