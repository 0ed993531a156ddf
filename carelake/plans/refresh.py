"""The refresh: landing -> Bronze -> Silver -> Gold, then the audit run.

Each stage rewrites whole tables from the stage before, in a fixed order,
and stops at the first failing dataset or mart (tables already replaced stay
replaced). Because every write is a full replacement, rerunning the refresh
after a stop ends with exactly the tables of one uninterrupted run.

Transforms stay lazy; the only jobs are the writes themselves, the
read-back counts that verify them and the one small job that gathers the
audit figures.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.frames import union_all
from carelake.operators import audit, cleansing, profiling, star
from carelake.operators.analytics import MART_SIZES_SQL
from carelake.operators.cleansing import (
    LANDING_COLUMNS,
    SILVER_APPOINTMENTS_SQL,
    SILVER_BILLING_SQL,
    SILVER_DOCTORS_SQL,
    SILVER_PATIENTS_SQL,
    SILVER_TREATMENTS_SQL,
)
from carelake.operators.erasure import mark_erased
from carelake.operators.marts import build_marts
from carelake.operators.reach import mark_alone
from carelake.session import shared_root
from carelake.sources.datasets import (
    AUDIT_SCHEMA,
    AUDIT_TABLE,
    DATASETS,
    MART_NAMES,
    Dataset,
)
from carelake.sources.landing import LazyTables, read_landing
from carelake.sources.storage import BRONZE, ERASED_TABLE, GOLD, MONITORING, ROW_KEY, SILVER, PublishError, Warehouse

log = logging.getLogger(__name__)


def without_erased(warehouse: Warehouse, landing: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """Landing tables without the rows of patients that were erased from the warehouse."""
    if not warehouse.exists(MONITORING, ERASED_TABLE):
        return landing
    return {name: rows for name, (rows, _) in mark_erased(landing, warehouse.read(MONITORING, ERASED_TABLE)).items()}


def bronze_ingest(spark: SparkSession, landing_folder: str, warehouse: Warehouse,
                  datasets: tuple[Dataset, ...] = DATASETS, fmt: str = "parquet") -> DataFrame:
    """Store each landing dataset unchanged as a Bronze table, in order.

    A Bronze table whose stored columns differ is refused, and the first
    failure stops the ingest. Returns each stored table's profile
    (table_name, row_count, duplicate_rows, null_cells), computed from the
    stored rows by one grouped scan per table.
    """
    warehouse.ensure_namespace(BRONZE, "Landing extracts stored unchanged")
    landing = without_erased(warehouse, LazyTables([ds.name for ds in datasets], lambda name: read_landing(spark, landing_folder, name, fmt)))
    for ds in datasets:
        df = landing[ds.name]
        log.info("bronze %s schema:\n%s", ds.name, profiling.describe_schema(df))
        warehouse.overwrite_keep_schema(df, BRONZE, ds.name)
    return union_all([profiling.profile_counts(warehouse.read(BRONZE, ds.name), ds.name)
                   .select("table_name", "row_count", "duplicate_rows", "null_cells")
                   for ds in datasets])


# Values of 64 bits that every executor can hold for a join, in about 200 MB.
HELD_VALUES = 4_000_000


def few_enough(values: DataFrame) -> bool:
    """Whether stored ``values``, a few short columns, can be sent to every executor."""
    return values.limit(HELD_VALUES + 1).count() <= HELD_VALUES


def clean_copy(rows: DataFrame, dataset: Dataset, row_key: str | None = None) -> DataFrame:
    """The Silver form of ``rows``, of which only rows that may have copies are shuffled.

    Runs a job that finds them by their hashes. If they are too many to be known everywhere, all
    rows are shuffled.
    """
    shared_root(rows.sparkSession)
    repeated = cleansing.repeated_hashes(rows).checkpoint()
    return cleansing.cleanse(rows, dataset, row_key, repeated if few_enough(repeated) else None)


def store_silver(warehouse: Warehouse, tables: Mapping[str, DataFrame], datasets: tuple[Dataset, ...] = DATASETS,
                 row_key: str | None = None) -> dict[str, DataFrame]:
    """Cleanse ``tables`` into the warehouse's Silver tables, in order, and return those."""
    warehouse.ensure_namespace(SILVER, "Cleansed tables")
    for ds in datasets:
        warehouse.overwrite_keep_schema(clean_copy(tables[ds.name], ds, row_key), SILVER, ds.name)
    return {ds.name: warehouse.read(SILVER, ds.name) for ds in datasets}


def silver_refresh(warehouse: Warehouse, datasets: tuple[Dataset, ...] = DATASETS) -> DataFrame:
    """Cleanse every Bronze table into its Silver table, in order.

    Returns (table_name, bronze_rows, silver_rows, removed_rows) from the
    stored tables.
    """
    store_silver(warehouse, LazyTables([ds.name for ds in datasets], lambda name: warehouse.read(BRONZE, name)), datasets, ROW_KEY)
    frames = []
    for ds in datasets:
        b = warehouse.read(BRONZE, ds.name).agg(F.count(F.lit(1)).alias("bronze_rows"))
        s = warehouse.read(SILVER, ds.name).agg(F.count(F.lit(1)).alias("silver_rows"))
        frames.append(audit.merge_one_row_frames(ds.name, [b, s]).select(
            "table_name", F.col("bronze_rows").cast("bigint"), F.col("silver_rows").cast("bigint"),
            (F.col("bronze_rows") - F.col("silver_rows")).cast("bigint").alias("removed_rows")))
    return union_all(frames)


# The id column of each table whose ids are counted by marts.
COUNTED_IDS = {"appointments": "appointment_id", "treatments": "treatment_id", "billing": "bill_id"}


def stored_marts(silver: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """:func:`build_marts` over stored tables, of which only rows that share their id are shuffled to count ids.

    These are found by a job for each table when a mart first needs it. If they are too many to be
    known everywhere, all rows are shuffled.
    """
    def marked(name: str) -> DataFrame:
        shared_root(silver[name].sparkSession)
        repeated = cleansing.repeated_hashes(silver[name].select(COUNTED_IDS[name])).checkpoint()
        return mark_alone(silver[name], COUNTED_IDS[name], repeated) if few_enough(repeated) else silver[name]

    return build_marts(silver, LazyTables(list(COUNTED_IDS), marked))


def gold_refresh(warehouse: Warehouse, datasets: tuple[Dataset, ...] = DATASETS) -> DataFrame:
    """Build the five marts from Silver, publish each and verify its stored count.

    Returns (gold_table, row_count) as read back.
    """
    spark = warehouse.spark
    warehouse.ensure_namespace(GOLD, "Business-ready marts")
    silver = {ds.name: warehouse.read(SILVER, ds.name) for ds in datasets}
    counts = []
    for name, mart in stored_marts(silver).items():
        _, stored = warehouse.publish_and_verify(mart, GOLD, name)
        counts.append((name, stored))
    return spark.createDataFrame(counts, "gold_table string, row_count bigint")


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


def _audit_stages(spark: SparkSession, landing_folder: str, warehouse: Warehouse, ds: Dataset,
                  fmt: str) -> Iterator[tuple[str, DataFrame]]:
    """The layers of a dataset with their figures, each looked up when its turn comes."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name))

    yield "landing", count(read_landing(spark, landing_folder, ds, fmt), "landing_rows")
    yield BRONZE, audit.bronze_figures(ds, warehouse.read(BRONZE, ds.name))
    yield SILVER, count(warehouse.read(SILVER, ds.name), "silver_rows")
    yield GOLD, warehouse.row_count_or_zero(GOLD, ds.mart).select(F.col("gold_record_count").alias("gold_rows"))


def audit_figures(spark: SparkSession, landing_folder: str, warehouse: Warehouse,
                  datasets: tuple[Dataset, ...] = DATASETS, fmt: str = "parquet") -> list:
    """Reconciliation rows for every dataset, gathered in one job.

    The figures of a dataset are gathered layer by layer. At the first landing, Bronze or
    Silver table that is missing or fails to be read, the dataset gets a ``FAILED`` row that
    keeps the figures gathered until then; a mart that can't be read counts 0. If a table
    fails only while its rows are read, the job is repeated in steps of one table, so
    that it cannot hide the others.
    """
    frames: list[tuple[str, str, DataFrame]] = []
    failures: dict[str, str] = {}
    for ds in datasets:
        layer = "landing"
        try:
            for layer, frame in _audit_stages(spark, landing_folder, warehouse, ds, fmt):
                frames.append((ds.name, layer, frame))
        except AnalysisException as err:
            done = [at for name, at, _ in frames if name == ds.name]
            failures[ds.name] = f"{ds.name}: no readable table after {done[-1] if done else 'the start'}: {err}"
    figures: dict[str, dict[str, int]] = {ds.name: {} for ds in datasets}
    try:
        shaped = [frame.select(F.lit(name).alias("table_name"), *[
            (F.col(c) if c in frame.columns else F.lit(None)).cast("bigint").alias(c) for c in audit.FIGURES])
            for name, _, frame in frames]
        for row in union_all(shaped).collect() if shaped else []:  # one row per table
            figures[row["table_name"]] |= {c: row[c] for c in audit.FIGURES if row[c] is not None}
    except Exception as err:
        log.warning("combined audit failed, reading tables one by one: %s", err)
        stopped = set()
        for name, layer, frame in frames:
            if name in stopped:
                continue
            try:
                figures[name] |= frame.first().asDict()
            except Exception as one_err:
                log.warning("%s: %s table cannot be read: %s", name, layer, one_err)
                if layer != GOLD:
                    stopped.add(name)
                    failures[name] = f"{name}: the {layer} table could not be read: {one_err}"
    schema = ", ".join(["table_name string", *(f"{c} bigint" for c in audit.FIGURES), "failure string"])
    rows = [(ds.name, *[figures[ds.name].get(c) for c in audit.FIGURES], failures.get(ds.name)) for ds in datasets]
    return audit.reconciled(spark.createDataFrame(rows, schema).coalesce(1)).collect()


def audit_run(spark: SparkSession, landing_folder: str, warehouse: Warehouse,
              run_id: str | None = None, run_timestamp: dt.datetime | None = None,
              datasets: tuple[Dataset, ...] = DATASETS, fmt: str = "parquet") -> DataFrame:
    """Reconcile every dataset, stamp the rows with one run id and time, append them.

    The audit table is created on first use and earlier rows, from any
    session, are kept. Returns the appended rows.
    """
    run_id = run_id or str(uuid.uuid4())
    run_timestamp = _utc(run_timestamp or dt.datetime.now(dt.timezone.utc))
    figures = audit_figures(spark, landing_folder, warehouse, datasets, fmt)
    rows = [(run_id, run_timestamp, *[r[c] for c in audit.RECONCILIATION_COLUMNS]) for r in figures]
    stamped = spark.createDataFrame(rows, AUDIT_SCHEMA)
    warehouse.append(stamped, MONITORING, AUDIT_TABLE)
    return stamped


def full_refresh(spark: SparkSession, landing_folder: str, warehouse: Warehouse,
                 run_id: str | None = None, run_timestamp: dt.datetime | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Ingest, cleanse, build marts and audit, in order; returns the audit rows.

    The profile of each Bronze table is logged. A failing stage raises before the audit runs.
    """
    for row in bronze_ingest(spark, landing_folder, warehouse, fmt=fmt).collect():  # one row per dataset
        log.info("bronze %s: %d rows, %d repeated, %d NULL cells", *row)
    silver_refresh(warehouse)
    gold_refresh(warehouse)
    return audit_run(spark, landing_folder, warehouse, run_id, run_timestamp, fmt=fmt)


def guarded_refresh(spark: SparkSession, landing_folder: str, warehouse: Warehouse, min_share: float = 0.5,
                    run_id: str | None = None, run_timestamp: dt.datetime | None = None, fmt: str = "parquet") -> DataFrame:
    """A full refresh, unless a dataset of the delivery has lost much of its data.

    A delivery is refused if any dataset has fewer rows than ``min_share`` of those stored in its
    Bronze table. All datasets are counted before a table is replaced, so a refusal leaves every
    layer as it was. Returns one row per dataset: table_name, delivered_rows, stored_rows (in
    Bronze afterwards), too_few (whether it caused a refusal) and published.
    """
    counts = union_all([read_landing(spark, landing_folder, ds, fmt).agg(F.count(F.lit(1)).alias("delivered")).select(
        F.lit(ds.name).alias("table_name"), "delivered") for ds in DATASETS])
    delivered = {r["table_name"]: r["delivered"] for r in counts.collect()}  # one row per dataset

    def stored() -> dict[str, int]:
        rows = union_all([warehouse.row_count_or_zero(BRONZE, ds.name) for ds in DATASETS]).collect()
        return {r["table_name"]: r["gold_record_count"] for r in rows}

    before = stored()
    too_few = [name for name, rows in delivered.items() if rows < min_share * before[name]]
    if too_few:
        log.warning("delivery %s refused, too few rows of %s", landing_folder, ", ".join(too_few))
    else:
        full_refresh(spark, landing_folder, warehouse, run_id, run_timestamp, fmt)
    after = before if too_few else stored()
    return spark.createDataFrame([(ds.name, delivered[ds.name], after[ds.name], ds.name in too_few, not too_few) for ds in DATASETS],
                                 "table_name string, delivered_rows bigint, stored_rows bigint, too_few boolean, published boolean")


def star_refresh(warehouse: Warehouse) -> None:
    """Publish the dimensions and facts of billing from the Silver tables, and check that they fit.

    Raises :class:`PublishError` if a dimension has an id twice or a fact has no dimension row.
    """
    for name, table in star.star_schema({ds.name: warehouse.read(SILVER, ds.name) for ds in DATASETS}).items():
        warehouse.publish_and_verify(table, GOLD, name)
    facts = warehouse.read(GOLD, star.FACT_BILLING)
    for name, key in ((star.DIM_PATIENT, "patient_id"), (star.DIM_DOCTOR, "doctor_id")):
        ids = warehouse.read(GOLD, name).select(key)
        if not ids.groupBy(key).count().where("count > 1").isEmpty():
            raise PublishError(f"{name} has an id more than once")
        if not facts.select(key).distinct().join(ids, key, "left_anti").isEmpty():
            raise PublishError(f"{star.FACT_BILLING} has a {key} that {name} lacks")


def stored_tables(warehouse: Warehouse, datasets: tuple[Dataset, ...] = DATASETS) -> DataFrame:
    """(layer, table_name, row_count) of every Bronze, Silver and Gold table."""
    frames = []
    for layer, names in ((BRONZE, [d.name for d in datasets]), (SILVER, [d.name for d in datasets]),
                         (GOLD, list(MART_NAMES))):
        for name in names:
            frames.append(warehouse.read(layer, name).agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"))
    return union_all(frames)


def register_layers(warehouse: Warehouse, datasets: tuple[Dataset, ...] = DATASETS) -> list[str]:
    """Expose every stored layer table to SQL (``bronze.patients``, ``gold.gold_*``, ...)."""
    names = []
    for layer, tables in ((BRONZE, [d.name for d in datasets]), (SILVER, [d.name for d in datasets]),
                          (GOLD, list(MART_NAMES)), (MONITORING, [AUDIT_TABLE])):
        for name in tables:
            if warehouse.exists(layer, name):
                names.append(warehouse.register(layer, name))
    return names


def mart_counts(warehouse: Warehouse, tolerant: bool = True) -> DataFrame:
    """(gold_table, row_count) of each stored mart.

    Tolerant counting reports 0 for a mart that cannot be read; strict
    counting fails instead.
    """
    frames = []
    for name in MART_NAMES:
        if tolerant:
            frames.append(warehouse.row_count_or_zero(GOLD, name).select(
                F.col("table_name").alias("gold_table"), F.col("gold_record_count").alias("row_count")))
        else:
            frames.append(warehouse.read(GOLD, name).agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("gold_table"), "row_count"))
    return union_all(frames)


# -- equivalent SQL ---------------------------------------------------------------
# What the refresh stores, in plain SQL over the landing tables.

def _profile_sql(table: str) -> str:
    nulls = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c, _ in LANDING_COLUMNS[table])
    return (f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) "
            f"AS duplicate_rows, CAST(coalesce(sum({nulls}), 0) AS BIGINT) AS null_cells FROM {table}")


BRONZE_INGEST_SQL = " UNION ALL ".join(_profile_sql(t) for t in LANDING_COLUMNS)
SILVER_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS bronze_rows, "
    f"CAST(count(*) AS BIGINT) AS silver_rows, "
    f"CAST((SELECT count(*) FROM {t}) - count(*) AS BIGINT) AS removed_rows FROM ({sql})"
    for t, sql in (("patients", SILVER_PATIENTS_SQL), ("doctors", SILVER_DOCTORS_SQL),
                   ("appointments", SILVER_APPOINTMENTS_SQL), ("treatments", SILVER_TREATMENTS_SQL),
                   ("billing", SILVER_BILLING_SQL)))
GOLD_REFRESH_SQL = MART_SIZES_SQL
STORED_TABLES_SQL = (
    " UNION ALL ".join(f"SELECT 'bronze' AS layer, '{t}' AS table_name, CAST(count(*) AS BIGINT) "
                       f"AS row_count FROM {t}" for t in LANDING_COLUMNS)
    + " UNION ALL " + " UNION ALL ".join(
        f"SELECT 'silver', '{t}', CAST(bronze_rows - removed_rows AS BIGINT) FROM ({SILVER_REFRESH_SQL}) "
        f"WHERE table_name = '{t}'" for t in LANDING_COLUMNS)
    + " UNION ALL SELECT 'gold', gold_table, row_count FROM (" + MART_SIZES_SQL + ")")
