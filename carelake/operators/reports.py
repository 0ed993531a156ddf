"""Monitoring reports over the audit history.

Each report is a lazy DataFrame over the audit table. The latest run is found
once by a top-1 sort (greatest run_timestamp, ties broken by the greatest
run_id) and joined back as a one-row broadcast, which is bounded by
construction. Run roll-ups sum counts per run and compute quality as a ratio
of sums, exactly, in decimal.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import any_failure, dq_percent
from carelake.operators.frames import union_all
from carelake.sources.datasets import MART_NAMES


def latest_run(audit: DataFrame) -> DataFrame:
    """The most recent run: (run_id, run_timestamp); no row for an empty history."""
    return (audit.select("run_id", "run_timestamp")
            .orderBy(F.col("run_timestamp").desc(), F.col("run_id").desc())
            .limit(1))


def latest_run_rows(audit: DataFrame) -> DataFrame:
    """Every audit row of the latest run (repeats kept)."""
    return audit.join(F.broadcast(latest_run(audit).select("run_id")), "run_id", "left_semi")


def run_rows(audit: DataFrame, run_id: str) -> DataFrame:
    """The audit rows of one run, ordered by dataset name."""
    return audit.where(F.col("run_id") == F.lit(run_id)).orderBy("table_name")


def audit_run_rows(audit: DataFrame) -> DataFrame:
    """The latest run's audit rows, all columns, ordered by dataset name."""
    return latest_run_rows(audit).select(*audit.columns).orderBy("table_name")


def audit_history(audit: DataFrame) -> DataFrame:
    """The whole history, newest run first, then by run id and dataset."""
    return audit.orderBy(F.col("run_timestamp").desc(), F.col("run_id").desc(), F.col("table_name"))


def latest_run_kpis(audit: DataFrame) -> DataFrame:
    """Headline figures of the latest run, as one row (also for an empty history)."""
    rows = latest_run_rows(audit)
    return rows.agg(
        F.count_distinct("source_file").alias("files_received"),
        F.sum("bronze_record_count").alias("bronze_records"),
        F.sum("silver_record_count").alias("silver_valid"),
        F.sum("rejected_record_count").alias("records_removed"),
        dq_percent(F.sum("valid_record_count"), F.sum("landing_record_count")).alias("dq_pct"),
        F.max("run_timestamp").alias("run_timestamp"),
        any_failure("pipeline_status").alias("pipeline_status"))


def _as_text(c: F.Column) -> F.Column:
    return c.cast("string")


def run_flow(audit: DataFrame, mart_count: int = len(MART_NAMES)) -> DataFrame:
    """The latest run's record flow as seven (stage, label, value) text rows.

    Computed from the single KPI row and reshaped, rather than one query per
    stage. The percentage is rounded half up and always has two decimals.
    """
    k = latest_run_kpis(audit)
    dq_text = _as_text(F.round(F.col("dq_pct"), 2).cast("decimal(38,2)"))
    steps = [
        ("Landing", "CSV Files", _as_text(F.col("files_received"))),
        ("Bronze", "Raw Ingestion", _as_text(F.col("bronze_records"))),
        ("Silver", "Cleaned & Validated", _as_text(F.col("silver_valid"))),
        ("Silver", "Records Removed", _as_text(F.col("records_removed"))),
        ("Gold", "Business Ready Tables", F.lit(str(mart_count))),
        ("Monitoring", "Latest DQ %", dq_text),
        ("Monitoring", "Latest Status", F.col("pipeline_status")),
    ]
    entries = [F.struct(F.lit(i).alias("step"), F.lit(s).alias("stage"), F.lit(label).alias("label"),
                        v.alias("value")) for i, (s, label, v) in enumerate(steps)]
    return k.select(F.inline(F.array(*entries))).orderBy("step").select("stage", "label", "value")


def dataset_tracking(audit: DataFrame) -> DataFrame:
    """Per-dataset figures of the latest run, ordered by dataset."""
    return latest_run_rows(audit).orderBy("table_name").select(
        F.col("source_file").alias("dataset"), "bronze_record_count", "silver_record_count",
        "rejected_record_count", "duplicate_record_count", "null_record_count",
        "data_quality_percentage", "pipeline_status")


def run_rollup(audit: DataFrame) -> DataFrame:
    """Per run: latest time, health, record sums and exact quality percentage."""
    return audit.groupBy("run_id").agg(
        F.max("run_timestamp").alias("run_timestamp"),
        any_failure("pipeline_status").alias("status"),
        F.sum("bronze_record_count").alias("bronze_records"),
        F.sum("silver_record_count").alias("silver_records"),
        F.sum("rejected_record_count").alias("records_removed"),
        dq_percent(F.sum("valid_record_count"), F.sum("landing_record_count")).alias("dq_pct"))


def run_history(audit: DataFrame, runs: int = 7) -> DataFrame:
    """Roll-up of the most recent runs (seven by default), newest first."""
    return (run_rollup(audit)
            .orderBy(F.col("run_timestamp").desc(), F.col("run_id").desc())
            .limit(runs))


def dq_trend(audit: DataFrame) -> DataFrame:
    """Overall quality percentage of every run, oldest first."""
    return (run_rollup(audit)
            .orderBy(F.col("run_timestamp").asc(), F.col("run_id").asc())
            .select("run_timestamp", F.col("dq_pct").alias("overall_dq_pct")))


def dq_breakdown(audit: DataFrame) -> DataFrame:
    """The latest run's valid, rejected, duplicate and NULL figures as named values.

    The figures overlap (rejected includes duplicates; NULLs are cells).
    """
    zero = F.lit(0).cast("bigint")
    sums = latest_run_rows(audit).agg(
        F.coalesce(F.sum("silver_record_count"), zero).alias("valid"),
        F.coalesce(F.sum("rejected_record_count"), zero).alias("rejected"),
        F.coalesce(F.sum("duplicate_record_count"), zero).alias("duplicate"),
        F.coalesce(F.sum("null_record_count"), zero).alias("nulls"))
    named = [("Valid Records", "valid"), ("Rejected Records", "rejected"),
             ("Duplicate Records", "duplicate"), ("Null Records", "nulls")]
    entries = [F.struct(F.lit(i).alias("i"), F.lit(n).alias("name"),
                        F.col(c).cast("bigint").alias("value")) for i, (n, c) in enumerate(named)]
    return sums.select(F.inline(F.array(*entries))).orderBy("i").select("name", "value")


def records_by_layer(audit: DataFrame) -> DataFrame:
    """The latest run's Bronze and Silver counts per dataset."""
    return latest_run_rows(audit).orderBy("table_name").select(
        F.col("source_file").alias("name"), F.col("bronze_record_count").alias("Bronze"),
        F.col("silver_record_count").alias("Silver"))


def quality_by_dataset(audit: DataFrame) -> DataFrame:
    """The latest run's quality figures per dataset."""
    return latest_run_rows(audit).orderBy("table_name").select(
        F.col("source_file").alias("dataset"), "duplicate_record_count", "null_record_count",
        "rejected_record_count", F.col("silver_record_count").alias("valid_records"),
        "data_quality_percentage")


def dataset_failure_rate(audit: DataFrame) -> DataFrame:
    """Per dataset over all runs: runs, failed runs, failure rate, mean quality, last failure.

    Rows appended twice are counted once.
    """
    failed = F.coalesce(F.col("pipeline_status") != F.lit("SUCCESS"), F.lit(False))
    per_run = audit.dropDuplicates().groupBy("table_name", "run_id").agg(
        F.bool_or(failed).alias("failed"),
        F.sum("data_quality_percentage").alias("dq_sum"),
        F.count("data_quality_percentage").alias("dq_n"),
        F.max(F.when(failed, F.col("run_timestamp"))).alias("last_failure"))
    return per_run.groupBy("table_name").agg(
        F.count("run_id").alias("runs"),
        F.count_if(F.col("failed") & F.col("run_id").isNotNull()).alias("failed_runs"),
        (F.count_if(F.col("failed") & F.col("run_id").isNotNull()) / F.count("run_id")).alias("failure_rate"),
        (F.sum("dq_sum") / F.sum("dq_n")).alias("avg_dq_pct"),
        F.max("last_failure").alias("last_failure"))


def dataset_quality_changes(audit: DataFrame) -> DataFrame:
    """Per dataset and run: quality percentage and its change from the previous run.

    Rows appended twice count once. Runs of a dataset are ordered by time,
    then run id; the first run has no previous value. The window holds one
    row per run of one dataset (a few thousand a year), so a dataset's
    history fits one task comfortably.
    """
    per_run = audit.dropDuplicates().groupBy("table_name", "run_id").agg(
        F.max("run_timestamp").alias("run_timestamp"),
        F.avg("data_quality_percentage").alias("data_quality_percentage"))
    order = Window.partitionBy("table_name").orderBy(F.col("run_timestamp"), F.col("run_id"))
    previous = F.lag("data_quality_percentage").over(order)
    return per_run.select(
        "table_name", "run_id", "run_timestamp", "data_quality_percentage",
        previous.alias("previous_quality_percentage"),
        (F.col("data_quality_percentage") - previous).alias("quality_change"))


def mart_row_counts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """(gold_table, row_count) for each mart, in the given order."""
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                .select(F.lit(name).alias("gold_table"), F.lit(i).alias("i"), "row_count")
              for i, (name, df) in enumerate(marts.items())]
    return union_all(frames).orderBy("i").select("gold_table", "row_count")


def with_rank(df: DataFrame, order: list[F.Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with rank = position 1..n.

    The global top-n is a per-partition top-n merged on the driver side
    (``TakeOrderedAndProject``), so at most n rows per partition move; the
    rank window then runs over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# -- equivalent SQL ---------------------------------------------------------------
# The reports over the audit history (registered as the view ``audit_log``).

LATEST_RUN_SQL = ("SELECT run_id, run_timestamp FROM audit_log "
                  "ORDER BY run_timestamp DESC, run_id DESC LIMIT 1")
_LATEST_ROWS = f"(SELECT * FROM audit_log WHERE run_id IN (SELECT run_id FROM ({LATEST_RUN_SQL})))"
_HEALTH = ("CASE WHEN coalesce(bool_or(pipeline_status <> 'SUCCESS'), FALSE) "
           "THEN 'FAILED' ELSE 'HEALTHY' END")
_DQ = ("CAST(100.0 * sum(valid_record_count) / nullif(sum(landing_record_count), 0) "
       "AS DECIMAL(38,14))")

LATEST_RUN_KPIS_SQL = f"""SELECT CAST(count(DISTINCT source_file) AS BIGINT) AS files_received,
  CAST(sum(bronze_record_count) AS BIGINT) AS bronze_records,
  CAST(sum(silver_record_count) AS BIGINT) AS silver_valid,
  CAST(sum(rejected_record_count) AS BIGINT) AS records_removed,
  {_DQ} AS dq_pct, max(run_timestamp) AS run_timestamp, {_HEALTH} AS pipeline_status
FROM {_LATEST_ROWS}"""

# The percentage is rounded half up to hundredths with integer arithmetic.
RUN_FLOW_SQL = f"""WITH k AS (
  SELECT count(DISTINCT source_file) AS files, sum(bronze_record_count) AS bronze,
         sum(silver_record_count) AS silver, sum(rejected_record_count) AS removed,
         sum(valid_record_count) AS valid, nullif(sum(landing_record_count), 0) AS landing,
         {_HEALTH} AS health
  FROM {_LATEST_ROWS}),
q AS (SELECT *, (20000 * valid + landing) // (2 * landing) AS hundredths FROM k)
SELECT 'Landing' AS stage, 'CSV Files' AS label, CAST(files AS VARCHAR) AS value FROM q
UNION ALL SELECT 'Bronze', 'Raw Ingestion', CAST(bronze AS VARCHAR) FROM q
UNION ALL SELECT 'Silver', 'Cleaned & Validated', CAST(silver AS VARCHAR) FROM q
UNION ALL SELECT 'Silver', 'Records Removed', CAST(removed AS VARCHAR) FROM q
UNION ALL SELECT 'Gold', 'Business Ready Tables', '5' FROM q
UNION ALL SELECT 'Monitoring', 'Latest DQ %',
  CAST(hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0') FROM q
UNION ALL SELECT 'Monitoring', 'Latest Status', health FROM q"""

DATASET_TRACKING_SQL = f"""SELECT source_file AS dataset, bronze_record_count, silver_record_count,
  rejected_record_count, duplicate_record_count, null_record_count, data_quality_percentage,
  pipeline_status FROM {_LATEST_ROWS} ORDER BY table_name"""

_ROLLUP = f"""SELECT run_id, max(run_timestamp) AS run_timestamp, {_HEALTH} AS status,
  CAST(sum(bronze_record_count) AS BIGINT) AS bronze_records,
  CAST(sum(silver_record_count) AS BIGINT) AS silver_records,
  CAST(sum(rejected_record_count) AS BIGINT) AS records_removed, {_DQ} AS dq_pct
FROM audit_log GROUP BY run_id"""

RUN_STATUS_SQL = _ROLLUP
RUN_HISTORY_SQL = f"SELECT * FROM ({_ROLLUP}) ORDER BY run_timestamp DESC, run_id DESC LIMIT 7"
DQ_TREND_SQL = (f"SELECT run_timestamp, dq_pct AS overall_dq_pct FROM ({_ROLLUP}) "
                "ORDER BY run_timestamp, run_id")
DQ_BREAKDOWN_SQL = f"""WITH s AS (SELECT coalesce(sum(silver_record_count), 0) AS v,
  coalesce(sum(rejected_record_count), 0) AS r, coalesce(sum(duplicate_record_count), 0) AS d,
  coalesce(sum(null_record_count), 0) AS n FROM {_LATEST_ROWS})
SELECT 'Valid Records' AS name, CAST(v AS BIGINT) AS value FROM s
UNION ALL SELECT 'Rejected Records', CAST(r AS BIGINT) FROM s
UNION ALL SELECT 'Duplicate Records', CAST(d AS BIGINT) FROM s
UNION ALL SELECT 'Null Records', CAST(n AS BIGINT) FROM s"""
RECORDS_BY_LAYER_SQL = (f"SELECT source_file AS name, bronze_record_count AS Bronze, "
                        f"silver_record_count AS Silver FROM {_LATEST_ROWS} ORDER BY table_name")
QUALITY_BY_DATASET_SQL = f"""SELECT source_file AS dataset, duplicate_record_count, null_record_count,
  rejected_record_count, silver_record_count AS valid_records, data_quality_percentage
FROM {_LATEST_ROWS} ORDER BY table_name"""
DATASET_FAILURE_RATE_SQL = """SELECT table_name, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
  CAST(count(DISTINCT CASE WHEN pipeline_status <> 'SUCCESS' THEN run_id END) AS BIGINT) AS failed_runs,
  count(DISTINCT CASE WHEN pipeline_status <> 'SUCCESS' THEN run_id END) / count(DISTINCT run_id)
      AS failure_rate,
  avg(data_quality_percentage) AS avg_dq_pct,
  max(CASE WHEN pipeline_status <> 'SUCCESS' THEN run_timestamp END) AS last_failure
FROM (SELECT DISTINCT * FROM audit_log) GROUP BY table_name"""
DATASET_QUALITY_CHANGES_SQL = """WITH r AS (
  SELECT table_name, run_id, max(run_timestamp) AS run_timestamp,
         avg(data_quality_percentage) AS data_quality_percentage
  FROM (SELECT DISTINCT * FROM audit_log) GROUP BY table_name, run_id)
SELECT table_name, run_id, run_timestamp, data_quality_percentage,
  lag(data_quality_percentage) OVER w AS previous_quality_percentage,
  data_quality_percentage - lag(data_quality_percentage) OVER w AS quality_change
FROM r WINDOW w AS (PARTITION BY table_name ORDER BY run_timestamp, run_id)"""
AUDIT_RUN_ROWS_SQL = f"SELECT * FROM {_LATEST_ROWS} ORDER BY table_name"
AUDIT_HISTORY_SQL = "SELECT * FROM audit_log ORDER BY run_timestamp DESC, run_id DESC, table_name"
