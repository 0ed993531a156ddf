"""Facts and dimensions of billing, for tools that cut reports by patient, doctor and treatment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.cleansing import UNKNOWN

DIM_PATIENT, DIM_DOCTOR, FACT_BILLING = "dim_patient", "dim_doctor", "fact_billing"


def _smallest_known(df: DataFrame, column: str) -> Column:
    """The smallest value that says something; rows that share an id may disagree."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return F.min(F.when(~F.col(column).isin("", UNKNOWN), F.col(column))).alias(column)
    return F.min(column).alias(column)


def one_row_per_id(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key`` and for each column its smallest known value, NULL if none; blank and default ids are left out."""
    return df.where(~F.col(key).isin("", UNKNOWN)).groupBy(key).agg(*[_smallest_known(df, c) for c in columns])


def dimension(df: DataFrame, key: str) -> DataFrame:
    """One row per id with all columns, and a row 'Unknown' for facts that lead to no id."""
    rows = one_row_per_id(df, key, [c for c in df.columns if c != key])
    none = df.sparkSession.range(1).select(*[
        F.lit(UNKNOWN if c == key else None).cast(df.schema[c].dataType).alias(c) for c in rows.columns])
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.unionByName(none).fillna(UNKNOWN, subset=text).select(df.columns)


def star_schema(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions of patients and doctors and one fact per Silver bill row, keyed by table name.

    A bill leads to its treatment and on to the appointment, which names patient and doctor.
    What isn't found, or is missing in its dimension, is 'Unknown'. Every step has one row per
    id, so that no bill is lost or counted twice.
    """
    treatments = one_row_per_id(silver["treatments"], "treatment_id", ["appointment_id", "treatment_type"])
    visits = one_row_per_id(silver["appointments"], "appointment_id", ["patient_id", "doctor_id"])
    for key, table in (("patient_id", "patients"), ("doctor_id", "doctors")):
        ids = silver[table].select(key).distinct().withColumn("present", F.lit(True))
        visits = visits.join(ids, key, "left").withColumn(key, F.when(F.col("present"), F.col(key))).drop("present")
    reached = treatments.join(visits, "appointment_id", "left").drop("appointment_id")
    bills = silver["billing"].select("bill_id", "bill_date", "treatment_id", "payment_method", "payment_status", "amount")
    facts = (bills.join(reached, "treatment_id", "left").fillna(UNKNOWN, subset=["patient_id", "doctor_id", "treatment_type"])
             .select("bill_id", "bill_date", "patient_id", "doctor_id", "treatment_type", "payment_method", "payment_status", "amount"))
    return {DIM_PATIENT: dimension(silver["patients"], "patient_id"), DIM_DOCTOR: dimension(silver["doctors"], "doctor_id"),
            FACT_BILLING: facts}
