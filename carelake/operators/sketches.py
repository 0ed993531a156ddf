"""Distinct-patient estimates and approximate cost quantiles per group.

Distinct patients per group must be within 5 % of the exact count for
*every* group, including groups of a dozen patients. A HyperLogLog sketch
cannot promise that: Spark's HLL++ has no sparse mode, so a single register
collision in a group of 12 already errs by 8 %. The counts are therefore
computed exactly, as a two-phase aggregation: first per (group, patient),
which spreads even a hot group (the triage roster holds about a tenth of
all visits) across tasks and combines map-side, then per group over the
collapsed pairs. Per map task this shuffles at most one row per distinct
pair, whereas a sketch of the required precision would shuffle a 16 KB
register array per group and task.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``): a
fixed-size, mergeable summary per group whose rank error is bounded by
rows / accuracy, so hot treatment types cost one bounded buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.cleansing import SILVER_CTES

#: Quantile sketch accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_count_by(df: DataFrame, key: str, value: str,
                      alias: str = "distinct_patients") -> DataFrame:
    """Distinct non-NULL ``value`` per ``key`` (NULL keys form one group), as double."""
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy(key).agg(F.count(value).cast("double").alias(alias))


def approx_daily_distinct_patients(appointments: DataFrame) -> DataFrame:
    """Estimated distinct patients seen per appointment date (Silver appointments)."""
    return distinct_count_by(appointments, "appointment_date", "patient_id")


def approx_distinct_patients_per_doctor(appointments: DataFrame) -> DataFrame:
    """Estimated distinct patients per doctor, to size patient panels."""
    return distinct_count_by(appointments, "doctor_id", "patient_id")


def approx_treatment_cost_quantiles(treatments: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of cost per treatment type.

    Each returned value is a cost of the group whose rank is within
    rows / accuracy of the target rank.
    """
    q = F.percentile_approx("cost", [0.5, 0.9], accuracy)
    return treatments.groupBy("treatment_type").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "treatment_type", "rows", F.col("q")[0].cast("double").alias("median_cost"),
        F.col("q")[1].cast("double").alias("p90_cost"))


# -- equivalent SQL ---------------------------------------------------------------
# The exact counts the estimates must stay within 5 % of.

DAILY_DISTINCT_PATIENTS_SQL = SILVER_CTES + """
SELECT appointment_date, CAST(count(DISTINCT patient_id) AS DOUBLE) AS distinct_patients
FROM silver_appointments GROUP BY appointment_date"""
DISTINCT_PATIENTS_PER_DOCTOR_SQL = SILVER_CTES + """
SELECT doctor_id, CAST(count(DISTINCT patient_id) AS DOUBLE) AS distinct_patients
FROM silver_appointments GROUP BY doctor_id"""

# Nearest-rank quantiles: the value at rank ceil(q x rows). The sketch returns
# exactly this value while a group has fewer rows than QUANTILE_ACCURACY, and a
# value within rows / QUANTILE_ACCURACY ranks of it beyond that.
TREATMENT_COST_QUANTILES_SQL = SILVER_CTES + """,
ranked AS (SELECT treatment_type, cost,
                  row_number() OVER (PARTITION BY treatment_type ORDER BY cost) AS r,
                  count(*) OVER (PARTITION BY treatment_type) AS n
           FROM silver_treatments)
SELECT treatment_type, CAST(max(n) AS BIGINT) AS rows,
  max(CASE WHEN r = CAST(ceil(0.5 * n) AS BIGINT) THEN cost END) AS median_cost,
  max(CASE WHEN r = CAST(ceil(0.9 * n) AS BIGINT) THEN cost END) AS p90_cost
FROM ranked GROUP BY treatment_type"""
