"""Pre-aggregated fact paths used by the marts.

Following a bill to its treatment and on to the appointment multiplies rows
whenever a key repeats (padded twins that trimming made equal, or the
'Unknown' default shared by every missing key). Joining the row-level facts
would emit every pair inside such a key group, which is quadratic in the
size of a hot key. Here each side is first collapsed to one row per
(key, partner) with its multiplicity and partial sums, so a join emits at
most one row per distinct pair of ids, and sums are scaled by multiplicity
instead of repeated. Results equal the row-level definitions exactly (up to
floating-point summation order).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import matches_label
from carelake.operators.frames import dealt_by

# Column of a table that tells whether a row is the only one with its id, where that is known.
ALONE = "_alone"


def mark_alone(df: DataFrame, id_col: str, repeated: DataFrame) -> DataFrame:
    """``df`` with the column ``ALONE``.

    ``repeated`` has the hashes (column ``_hash``) of all ids that several rows share, which every executor then holds.
    """
    several = F.broadcast(repeated.withColumn("_several", F.lit(True)))
    return (df.withColumn("_hash", F.xxhash64(id_col)).join(several, "_hash", "left")
            .withColumn(ALONE, F.col("_several").isNull() & F.col(id_col).isNotNull()).drop("_hash", "_several"))


def grouped_by_id(df: DataFrame, keys: list[str], id_col: str, *measures: Column) -> DataFrame:
    """``measures`` per (keys, id), and in ``_ids`` how many ids a row stands for.

    With the column ``ALONE``, rows that are alone with their id are grouped by ``keys`` only, under a
    NULL id. Then few rows are shuffled, as hardly any id occurs twice.
    """
    listed = F.col(id_col).isNotNull().cast("bigint")
    if ALONE not in df.columns:
        return df.groupBy(*keys, id_col).agg(*measures).withColumn("_ids", listed)
    return (df.withColumn(id_col, F.when(~F.col(ALONE), F.col(id_col))).groupBy(*keys, id_col)
            .agg(*measures, F.count_if(ALONE).alias("_ids")).withColumn("_ids", F.col("_ids") + listed))


def distinct_id_counts(df: DataFrame, keys: list[str], id_col: str,
                       flags: Mapping[str, Column] | None = None,
                       total_name: str = "total") -> DataFrame:
    """Per group: distinct ``id_col`` values, and distinct values having each flag.

    Equivalent to ``count(DISTINCT id)`` and ``count(DISTINCT CASE WHEN flag
    THEN id END)``, computed as two ordinary aggregations: first per
    (keys, id), which spreads a hot group over many tasks, then per group on
    already-collapsed rows. This avoids the row-multiplying Expand that
    several distinct aggregates would need. See :func:`grouped_by_id` for ids known to be alone.
    """
    flags = dict(flags or {})
    alone = {f"_{name}": F.col(ALONE) & expr for name, expr in flags.items()} if ALONE in df.columns else {}
    per_id = grouped_by_id(df, keys, id_col, F.count(F.lit(1)).alias("_rows"), *[F.bool_or(expr).alias(name) for name, expr in flags.items()],
                           *[F.count_if(expr).alias(name) for name, expr in alone.items()])
    present = F.col(id_col).isNotNull()

    def having(flag: str) -> Column:
        listed = F.count_if(present & F.coalesce(F.col(flag), F.lit(False)))
        return listed + F.sum(f"_{flag}") if alone else listed

    return per_id.groupBy(*keys).agg(F.sum("_ids").alias(total_name), *[having(name).alias(name) for name in flags])


def paid_amount(status: str = "payment_status", amount: str = "amount") -> Column:
    """Amount when the status reads 'paid', else 0 (missing amounts are 0)."""
    return F.when(matches_label(status, "paid"), F.coalesce(F.col(amount), F.lit(0.0))).otherwise(F.lit(0.0))


def pending_amount(status: str = "payment_status", amount: str = "amount") -> Column:
    """Amount when the status does not read 'paid', else 0.

    'Failed', 'Partially Paid', 'Refunded' and 'Unknown' are all pending; a
    NULL status falls in neither bucket.
    """
    return F.when(~matches_label(status, "paid"), F.coalesce(F.col(amount), F.lit(0.0))).otherwise(F.lit(0.0))


def bill_sums_by(billing: DataFrame, keys: list[str]) -> DataFrame:
    """Billed, paid and pending sums per group of ``keys`` (partial sums)."""
    return billing.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("billed"),
        F.sum(paid_amount()).alias("paid"),
        F.sum(pending_amount()).alias("pending"))


def _treated(treatments: DataFrame, billing: DataFrame | None) -> DataFrame:
    """What was done and billed under each appointment; see :func:`activity_totals`.

    One row for the sums of each appointment, whose ``treatment_id`` is NULL, and one for each of
    its treatments that lies under other appointments too. Without ``billing``, treatments known
    to be alone with their id need not be grouped by it.
    """
    none = F.lit(None).cast(treatments.schema["treatment_id"].dataType)
    by_id = Window.partitionBy("treatment_id")
    linked = treatments.where(F.col("treatment_id").isNotNull() & F.col("appointment_id").isNotNull())
    apart = billing is None and ALONE in treatments.columns
    costs = (linked.where(~F.col(ALONE)) if apart else linked).select(
        "treatment_id", "appointment_id", F.coalesce("cost", F.lit(0.0)).alias("cost"))
    known = (dealt_by(costs, "treatment_id").groupBy("treatment_id", "appointment_id").agg(F.count(F.lit(1)).alias("t_rows"), F.sum("cost").alias("cost"))
             .withColumn("several", F.min("appointment_id").over(by_id) != F.max("appointment_id").over(by_id)))
    amounts = {"cost": F.col("cost")}
    if billing is not None:
        bills = dealt_by(billing.select("treatment_id", "payment_status", "amount"), "treatment_id")
        known = known.join(bill_sums_by(bills, ["treatment_id"]), "treatment_id", "left")
        amounts |= {c: F.col("t_rows") * F.coalesce(c, F.lit(0.0)) for c in ("billed", "paid", "pending")}
    listed = F.when(F.col("several"), F.array(none, "treatment_id")).otherwise(F.array(none))
    of_sums = F.col("treatment_id").isNull()
    given = known.select("appointment_id", F.explode(listed).alias("treatment_id"), F.when(F.col("several"), 0).otherwise(1).alias("treatments"),
                         *[value.alias(c) for c, value in amounts.items()])
    if apart:
        given = given.union(linked.where(ALONE).select("appointment_id", none, F.lit(1), F.coalesce("cost", F.lit(0.0))))
    return (dealt_by(given, "appointment_id").groupBy("appointment_id", "treatment_id")
            .agg(*[F.sum(F.when(of_sums, F.col(c))).alias(c) for c in ("treatments", *amounts)]))


def activity_totals(appointments: DataFrame, key: str, flags: Mapping[str, Column], treatments: DataFrame,
                    billing: DataFrame | None = None) -> DataFrame:
    """Per patient or doctor (``key``): visits, visits having each flag, treatments and their cost.

    With ``billing`` also the amounts billed, paid and pending. Visits and treatments are distinct
    ids; treatments whose appointment is unknown reach no key.

    Each table is shuffled once by the id that it is joined on, and grouped where it then lies.
    Costs, bills and numbers of treatments are summed up per appointment before appointments
    meet their keys. So an appointment id shared by very many rows, as the default for missing
    ids is, joins one row per key. Only a treatment that lies under several appointments could
    be counted twice for a key; just these are followed one by one.
    """
    flagged = appointments.select("appointment_id", key, *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()])
    visits = (dealt_by(flagged, "appointment_id").groupBy("appointment_id", key)
              .agg(F.count(F.lit(1)).alias("a_rows"), *[F.bool_or(name).alias(name) for name in flags]))
    amounts = ["cost"] if billing is None else ["cost", "billed", "paid", "pending"]
    visit = F.col("appointment_id").isNotNull() & F.col("treatment_id").isNull()
    per_treatment = visits.join(_treated(treatments, billing), "appointment_id", "left").groupBy(key, "treatment_id").agg(
        F.count_if(visit).alias("visits"), *[F.count_if(visit & F.col(name)).alias(name) for name in flags],
        F.sum("treatments").alias("treatments"), *[F.sum(F.col("a_rows") * F.col(c)).alias(c) for c in amounts])
    return per_treatment.groupBy(key).agg(
        *[F.sum(c).alias(c) for c in ("visits", *flags, *amounts)],
        (F.coalesce(F.sum("treatments"), F.lit(0)) + F.count("treatment_id")).alias("treatments"))


def treatment_branch_reach(treatments: DataFrame, appointments: DataFrame,
                           doctors: DataFrame) -> DataFrame:
    """(treatment_id, department) pairs through appointment and doctor, collapsed.

    Missing links give a NULL department, kept as its own pair, so every
    Silver treatment reaches at least one row. Appointments are reduced to their
    departments, of which there are few, before treatments join them.
    """
    one = F.lit(1).cast("bigint")
    per_treatment = treatments.groupBy("treatment_id", "appointment_id").agg(
        F.count(F.lit(1)).alias("t_rows"))
    per_doctor = doctors.groupBy("doctor_id", F.col("hospital_branch").alias("department")).agg(
        F.count(F.lit(1)).alias("d_rows"))
    per_appointment = (appointments.groupBy("appointment_id", "doctor_id").agg(F.count(F.lit(1)).alias("a_rows"))
                       .join(per_doctor, "doctor_id", "left").groupBy("appointment_id", "department")
                       .agg(F.sum(F.col("a_rows") * F.coalesce(F.col("d_rows"), one)).alias("a_rows")))
    return (per_treatment.join(per_appointment, "appointment_id", "left")
            .groupBy("treatment_id", "department")
            .agg(F.sum(F.col("t_rows") * F.coalesce(F.col("a_rows"), one)).alias("rows")))
