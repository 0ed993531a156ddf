"""Approximate aggregates, identity clusters and models, each against an exact check."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carelake.operators import cleansing, identity, models, sketches
from carelake.plans.layers import Layers


def test_distinct_estimates_within_five_percent(spark, medium):
    a = Layers(spark, medium).silver["appointments"]
    for key, est in (("appointment_date", sketches.approx_daily_distinct_patients(a)),
                     ("doctor_id", sketches.approx_distinct_patients_per_doctor(a))):
        exact = a.groupBy(key).agg(F.count_distinct("patient_id").alias("exact"))
        joined = est.join(exact, est[key].eqNullSafe(exact[key]))
        assert joined.count() == exact.count()
        worst = joined.agg(F.max(F.abs(F.col("distinct_patients") - F.col("exact")) / F.col("exact"))).first()[0]
        assert worst <= 0.05


def test_quantiles_are_group_values_near_target_rank(spark, medium):
    t = Layers(spark, medium).silver["treatments"]
    got = {r["treatment_type"]: r for r in sketches.approx_treatment_cost_quantiles(t).collect()}
    costs = {}
    for r in t.select("treatment_type", "cost").collect():
        costs.setdefault(r[0], []).append(r[1])
    for kind, values in costs.items():
        values.sort()
        n = len(values)
        assert got[kind]["rows"] == n
        for q, col in ((0.5, "median_cost"), (0.9, "p90_cost")):
            target = math.ceil(q * n)
            value = got[kind][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (kind, col)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def _brute_force_clusters(rows):
    """Union-find over every pair of rows (fine for a few thousand rows)."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for pid, email, phone, last in rows:
        find(pid)
        if email is not None and email.lower() != "unknown":
            by_key.setdefault(("e", email.lower()), []).append(pid)
        digits = "".join(ch for ch in (phone or "") if ch.isdigit())
        if digits and last is not None and last != "Unknown":
            by_key.setdefault(("p", digits, last.lower()), []).append(pid)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), set()).add(pid)
    return {pid: (min(g), len(g)) for g in groups.values() for pid in g}


def test_identity_clusters_match_brute_force(spark, odd):
    patients = Layers(spark, odd).silver["patients"]
    got = {r[0]: (r[1], r[2]) for r in identity.patient_identity_clusters(patients).collect()}
    rows = [tuple(r) for r in patients.select("patient_id", "email", "contact_number", "last_name").collect()]
    assert got == _brute_force_clusters(rows)
    assert any(size > 1 for _, size in got.values())


def test_identity_chain_needs_several_steps(spark):
    # Made-up registrations: P5-P4 share an e-mail, P4-P3 a phone and surname, and so on.
    rows = [("P1", "a@x", "1", "Lee"), ("P2", "a@x", "2", "Kim"), ("P3", "b@x", "2", "kim"),
            ("P4", "c@x", "3", "Ray"), ("P5", "c@x", "3", "Unknown"), ("P6", "Unknown", "3", "Ray"),
            ("P7", "unknown", None, "Unknown"), ("P8", "UNKNOWN", "", "Ray")]
    df = spark.createDataFrame(rows, "patient_id string, email string, contact_number string, last_name string")
    got = {r[0]: (r[1], r[2]) for r in identity.patient_identity_clusters(df).collect()}
    assert got == _brute_force_clusters(rows)
    assert got["P3"] == ("P1", 3) and got["P6"] == ("P4", 3) and got["P7"] == ("P7", 1)


def test_models_rank_held_out_year(spark, data_root):
    folder = f"{data_root}/sf0.1"
    s = Layers(spark, folder).silver
    scored = models.cancellation_risk_model(s["appointments"], s["doctors"])
    assert scored.count() >= 5000
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    labels = models.appointment_features(s["appointments"], s["doctors"]).where(F.year("appointment_date") == 2025)
    truth = labels.groupBy("appointment_id").agg(F.max("label").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(
        scored.join(truth, "appointment_id"))
    assert auc >= 0.62
    paid = models.payment_risk_model(s["billing"], s["treatments"])
    bills = models.bill_features(s["billing"], s["treatments"]).groupBy("bill_id").agg(
        F.max("label").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="paid_probability", labelCol="label").evaluate(
        paid.join(bills, "bill_id"))
    assert paid.count() >= 5000 and auc >= 0.68


def test_forecast_beats_repeating_last_month(spark, medium):
    s = Layers(spark, medium).silver
    cut = F.lit("2025-07-01").cast("date")
    history = s["billing"].where(F.col("bill_date") < cut)
    fc = models.revenue_forecast(history, s["treatments"], s["appointments"], s["doctors"], horizon=3)
    assert fc.select("forecast_month").distinct().count() == 3
    assert fc.where(F.col("forecast_billed_amount") < 0).count() == 0
    monthly = models.monthly_branch_revenue(s["billing"], s["treatments"], s["appointments"], s["doctors"])
    actual = monthly.where(F.col("month") >= cut).withColumnRenamed("billed", "actual")
    last = (monthly.where(F.col("month") == F.lit("2025-06-01").cast("date"))
            .select("department", F.col("billed").alias("naive")))
    scored = (fc.join(actual, fc["department"].eqNullSafe(actual["department"])
                      & (fc["forecast_month"] == actual["month"]))
              .drop(actual["department"])
              .join(last, "department", "left"))
    err = scored.agg(F.sum(F.abs(F.col("forecast_billed_amount") - F.col("actual"))).alias("model"),
                     F.sum(F.abs(F.coalesce("naive", F.lit(0.0)) - F.col("actual"))).alias("naive")).first()
    assert err["model"] <= err["naive"]


def test_silver_input_is_whole(spark, odd):
    # Every job above reads the whole Silver table, never a sample.
    raw = spark.read.parquet(f"{odd}/appointments.parquet")
    assert cleansing.cleanse(raw, "appointments").count() == raw.dropDuplicates().where(
        F.col("patient_id").isNotNull() & (F.trim("patient_id") != "")).count()
