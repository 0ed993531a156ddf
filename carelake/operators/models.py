"""Predictive jobs: cancellation risk, payment likelihood and revenue forecast.

The two risk models are Spark ML pipelines (indexing, one-hot encoding and a
logistic regression), so features are built, fitted and scored in parallel
over partitions; only model coefficients ever reach the driver. The forecast
fits one least-squares trend per branch from aggregated monthly sums.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import matches_label
from carelake.operators.reach import treatment_branch_reach

# Status words that label an appointment as kept (0) or as cancelled or missed (1).
KEPT_LABELS = ("completed", "complete")
MISSED_LABELS = ("cancelled", "canceled", "no-show", "no show")

TRAIN_BEFORE = "2025-01-01"
SCORE_YEAR = 2025


def _classifier(categorical: list[str], numeric: list[str]) -> Pipeline:
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    stages = [StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
              OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
              VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)]
    return Pipeline(stages=stages)


def _positive_probability() -> F.Column:
    return vector_to_array(F.col("probability"))[1]


# Free-text visit reasons are told apart by hash, so that the model's size stays fixed.
REASON_BUCKETS = 64


def appointment_features(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Labelled appointments with their features (status is not a feature).

    A doctor counts by specialization and branch; doctors are reduced to one row per
    id first, so the join never multiplies appointments.
    """
    roster = doctors.groupBy("doctor_id").agg(F.min(F.lower("specialization")).alias("specialization"),
                                              F.min(F.lower("hospital_branch")).alias("branch"))
    status = F.lower(F.trim(F.col("status")))
    label = (F.when(status.isin(*KEPT_LABELS), F.lit(0.0))
             .when(status.isin(*MISSED_LABELS), F.lit(1.0)))
    hour = F.regexp_extract(F.col("appointment_time"), r"^\s*([0-9]{1,2}):", 1)
    return (appointments
            .withColumn("label", label)
            .where(F.col("label").isNotNull() & F.col("appointment_date").isNotNull())
            .withColumn("hour", F.when(hour == "", F.lit("none")).otherwise(hour.cast("int").cast("string")))
            .withColumn("weekday", F.dayofweek("appointment_date").cast("string"))
            .withColumn("month", F.month("appointment_date").cast("string"))
            .withColumn("reason", F.pmod(F.xxhash64(F.lower("reason_for_visit")), F.lit(REASON_BUCKETS)).cast("string"))
            .join(roster, "doctor_id", "left")
            .withColumns({c: F.coalesce(c, F.lit("none")) for c in ("specialization", "branch")}))


def cancellation_risk_model(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Risk that an appointment of 2025 is cancelled or missed, in [0, 1].

    Trained on labelled Silver appointments dated before 2025 (hour of day,
    weekday, month, specialization, branch and reason as features); every labelled 2025 row
    is scored, repeats included.
    """
    rows = appointment_features(appointments, doctors)
    train = rows.where(F.col("appointment_date") < F.lit(TRAIN_BEFORE).cast("date"))
    score = rows.where(F.year("appointment_date") == SCORE_YEAR)
    model = _classifier(["hour", "weekday", "month", "specialization", "branch", "reason"], []).fit(train)
    scored = model.transform(score)
    return scored.select("appointment_id", "appointment_date",
                         _positive_probability().alias("risk"))


def bill_features(billing: DataFrame, treatments: DataFrame) -> DataFrame:
    """Labelled bills with their features (payment status is not a feature).

    Includes how many bills share the bill's treatment (instalments) and the
    treatment's type; treatments are reduced to one row per id first, so the
    join never multiplies bills.
    """
    label = F.when(matches_label("payment_status", "paid"), F.lit(1.0)).otherwise(F.lit(0.0))
    instalments = billing.groupBy("treatment_id").agg(F.count(F.lit(1)).alias("instalments"))
    types = treatments.groupBy("treatment_id").agg(F.min("treatment_type").alias("treatment_type"))
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    return (billing
            .where(F.col("bill_date").isNotNull() & (F.col("payment_status") != F.lit("Unknown")))
            .withColumn("label", label)
            .join(instalments, "treatment_id", "left")
            .join(types, "treatment_id", "left")
            .withColumn("method", F.lower(F.col("payment_method")))
            .withColumn("refund", (amount < 0).cast("double"))
            .withColumn("log_amount", F.log1p(F.abs(amount)))
            .withColumn("log_instalments", F.log(F.coalesce(F.col("instalments"), F.lit(1)).cast("double")))
            .withColumn("treatment_type", F.coalesce(F.lower(F.col("treatment_type")), F.lit("none"))))


def payment_risk_model(billing: DataFrame, treatments: DataFrame) -> DataFrame:
    """Probability that a bill of 2025 gets paid, in [0, 1].

    Trained on labelled Silver bills dated before 2025; every labelled 2025
    bill is scored, repeats included.
    """
    rows = bill_features(billing, treatments)
    train = rows.where(F.col("bill_date") < F.lit(TRAIN_BEFORE).cast("date"))
    score = rows.where(F.year("bill_date") == SCORE_YEAR)
    model = _classifier(["method", "treatment_type"], ["refund", "log_amount", "log_instalments"]).fit(train)
    scored = model.transform(score)
    return scored.select("bill_id", "bill_date", _positive_probability().alias("paid_probability"))


def monthly_branch_revenue(billing: DataFrame, treatments: DataFrame, appointments: DataFrame,
                           doctors: DataFrame) -> DataFrame:
    """Billed amount per (department, month), following bills to their doctor's branch."""
    per_bill = (billing.where(F.col("bill_date").isNotNull())
                .groupBy("treatment_id", F.trunc("bill_date", "month").alias("month"))
                .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("billed")))
    reach = treatment_branch_reach(treatments, appointments, doctors)
    rows = F.coalesce(F.col("rows"), F.lit(1).cast("bigint"))
    return (per_bill.join(reach, "treatment_id", "left")
            .groupBy("department", "month")
            .agg(F.sum(rows * F.col("billed")).alias("billed")))


def revenue_forecast(billing: DataFrame, treatments: DataFrame, appointments: DataFrame,
                     doctors: DataFrame, horizon: int = 3) -> DataFrame:
    """Billed revenue forecast per branch for the ``horizon`` months after the data.

    For each department, a least-squares line through its monthly totals, from
    its first month to the last month of the data (months without bills count
    as 0), is extended forward; forecasts are floored at 0. The sums that define
    each line are aggregated in Spark, so any number of branches and months fit.
    """
    monthly = monthly_branch_revenue(billing, treatments, appointments, doctors)
    last_month = monthly.agg(F.max("month")).scalar()
    past = (monthly.withColumn("last_month", last_month)
            .withColumn("t", F.months_between(F.col("month"), F.col("last_month"))))
    fit = past.groupBy("department", "last_month").agg(
        F.sum("billed").alias("sy"), F.sum(F.col("t") * F.col("billed")).alias("sty"),
        (1 - F.min("t")).alias("n"))
    n = F.col("n")
    st, stt = -n * (n - 1) / 2, n * (n - 1) * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("sty") - st * F.col("sy")) / F.nullif(n * stt - st * st, F.lit(0.0))).otherwise(0.0)
    intercept = (F.col("sy") - slope * st) / n
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    return (fit.select("department", "last_month", slope.alias("slope"), intercept.alias("intercept"), steps)
            .select("department",
                    F.add_months("last_month", F.col("step")).alias("forecast_month"),
                    F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("step"))
                    .alias("forecast_billed_amount")))
