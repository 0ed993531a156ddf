"""Sequences of treatments that many patients go through."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.cleansing import UNKNOWN


def treatment_days(appointments: DataFrame, treatments: DataFrame) -> DataFrame:
    """(patient_id, days): for each patient the treatment types of each day, days in order.

    A treatment belongs to the patients of its appointment. Treatments without a date or type
    play no part, and neither do blank or default ids.
    """
    missing = ["", UNKNOWN]
    visits = (appointments.where(~F.col("appointment_id").isin(missing) & ~F.col("patient_id").isin(missing))
              .select("appointment_id", "patient_id").distinct())
    given = (treatments.select("appointment_id", F.lower("treatment_type").alias("type"), F.col("treatment_date").alias("day"))
             .where(F.col("day").isNotNull() & ~F.col("type").isin("", UNKNOWN.lower())).distinct())
    days = given.join(visits, "appointment_id").groupBy("patient_id", "day").agg(F.collect_set("type").alias("types"))
    return days.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.struct("day", "types"))).alias("days")).select(
        "patient_id", F.transform("days", lambda d: d["types"]).alias("days"))


def care_pathways(appointments: DataFrame, treatments: DataFrame, min_share: float = 0.02) -> DataFrame:
    """(pathway, patients): lists of two or more types that at least ``min_share`` of all patients follow.

    A patient follows a pathway if they had its treatments in this order, each on a later day
    than the one before, whatever else came between. Pathways may have any length.
    """
    days = treatment_days(appointments, treatments).persist()
    try:
        total = days.count()
        if not total:
            return days.sparkSession.createDataFrame([], "pathway array<string>, patients bigint")
        # The share is applied exactly below; here it must not be rounded up to one patient more.
        search = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=1000, sequenceCol="days")
        found = search.findFrequentSequentialPatterns(days)
        single = F.forall("sequence", lambda types: F.size(types) == 1) & (F.size("sequence") > 1)
        return (found.where(single & (F.col("freq") >= min_share * total - 1e-6))
                .select(F.flatten("sequence").alias("pathway"), F.col("freq").alias("patients")))
    finally:
        days.unpersist()
