"""Streaming jobs: landing files to Bronze, and marts kept current as rows arrive.

Every job runs with a checkpoint folder, so a stopped job resumes from its
last committed micro-batch: landing files are read once, file-sink output is
committed exactly once, and aggregate state survives restarts. Results equal
the batch marts over everything that has arrived, whatever the arrival order:

* no event-time watermark drops rows, because a late row must still count in
  its own (old) date group;
* exact repeats arriving in different micro-batches are removed by streaming
  de-duplication, as Silver removes them in batch;
* distinct counts are counts of de-duplicated (group, id) pairs, which stay
  exact across batches.

De-duplication state grows with the distinct rows seen (it must, to stay
exact without a watermark); on a cluster use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so state lives on local
disk rather than executor heap. Aggregate results are small (one row per
date x status x department, or per run) and are rewritten whole at each
micro-batch, which keeps the stored table equal to the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import any_failure, dq_percent, matches_label
from carelake.operators.attribution import appointment_department
from carelake.sources.storage import replace_table
from carelake.operators.cleansing import (
    fill_null_defaults,
    require_keys,
    standardize_date_columns,
    trim_string_columns,
)
from carelake.operators.marts import CANCELLED, COMPLETED
from carelake.operators.reach import paid_amount, pending_amount


def read_landing_stream(spark: SparkSession, folder: str, schema: T.StructType,
                        glob: str = "*.parquet", fmt: str = "parquet",
                        files_per_batch: int | None = None) -> DataFrame:
    """New files of a landing folder as a stream of rows (each file read once)."""
    reader = spark.readStream.format(fmt).schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def _run_to_end(writer) -> None:
    """Process everything available now, then stop (resumable later)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream_to_bronze(stream: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Append each new landing file's rows, unchanged, to a Bronze table.

    The file sink commits each micro-batch exactly once and the source
    checkpoint records which files were consumed, so after a stop the job
    resumes at the first uncommitted file: nothing is lost or repeated.
    """
    _run_to_end(stream.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).option("path", bronze_path))


def _rewrite(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        replace_table(batch, path)
    return write


def _run_complete(result: DataFrame, output_path: str, checkpoint: str) -> None:
    _run_to_end(result.writeStream.outputMode("complete")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(_rewrite(output_path)))


def _row_cleanse(df: DataFrame, required_keys: tuple[str, ...] = ()) -> DataFrame:
    """The row-level Silver steps (trim, key filter, defaults, dates)."""
    return (df.transform(trim_string_columns)
              .transform(require_keys, required_keys)
              .transform(fill_null_defaults)
              .transform(standardize_date_columns))


def appointment_dashboard_updates(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Streaming appointment dashboard (complete output mode).

    ``appointments`` is a stream of raw rows, ``doctors`` the Silver roster
    (a static table). Distinct appointment ids per group come from
    de-duplicated (group, appointment_id) pairs; raw repeats map to the same
    pair, so no separate row de-duplication is needed.
    """
    clean = _row_cleanse(appointments, ("patient_id",))
    keys = ["appointment_date", "status", "department"]
    pairs = appointment_department(clean, doctors).dropDuplicates(keys + ["appointment_id"])
    return pairs.groupBy(*keys).agg(
        F.count("appointment_id").alias("total_appointments"),
        F.count_if(matches_label("status", COMPLETED)).cast("bigint").alias("completed_appointments"),
        F.count_if(matches_label("status", CANCELLED)).cast("bigint").alias("cancelled_appointments"))


_ROW, _BILL = 0, 1


def hospital_revenue_updates(billing: DataFrame) -> DataFrame:
    """Streaming revenue by bill date, status and method (complete output mode).

    Amounts are summed over de-duplicated raw rows, and bills are counted
    over de-duplicated (group, bill_id) pairs. Both de-duplications share one
    stateful operator: each row is emitted twice, once keyed by its raw
    content and once keyed by its group and bill id, with the other key NULL.
    """
    raw_cols = billing.columns
    # The raw row travels as one struct column, which the cleansing steps
    # (text, number and date columns only) leave untouched.
    both = _row_cleanse(billing.withColumn("raw_row", F.struct(*raw_cols)))
    keys = ["bill_date", "payment_status", "payment_method"]
    kind = F.col("kind")
    keyed = both.withColumn("kind", F.explode(F.array(F.lit(_ROW), F.lit(_BILL)))).select(
        "kind", *keys,
        F.when(kind == _ROW, F.col("raw_row")).alias("raw_row"),
        F.when(kind == _BILL, F.col("bill_id")).alias("bill_key"),
        "amount", F.col("payment_status").alias("status_for_sum"))
    unique = keyed.dropDuplicates(["kind", *keys, "bill_key", "raw_row"])
    rows = kind == _ROW
    return unique.groupBy(*keys).agg(
        F.count_if(kind == _BILL).cast("bigint").alias("total_bills"),
        F.sum(F.when(rows, F.coalesce(F.col("amount"), F.lit(0.0)))).alias("total_billed_amount"),
        F.sum(F.when(rows, paid_amount("status_for_sum"))).alias("total_paid_amount"),
        F.sum(F.when(rows, pending_amount("status_for_sum"))).alias("total_pending_amount"),
    ).fillna(0.0, subset=["total_billed_amount", "total_paid_amount", "total_pending_amount"])


def run_status_updates(audit: DataFrame) -> DataFrame:
    """Streaming per-run health and totals (complete output mode); repeats count."""
    sums = audit.groupBy("run_id").agg(
        F.max("run_timestamp").alias("run_timestamp"),
        any_failure("pipeline_status").alias("status"),
        F.sum("bronze_record_count").alias("bronze_records"),
        F.sum("silver_record_count").alias("silver_records"),
        F.sum("rejected_record_count").alias("records_removed"),
        F.sum("valid_record_count").alias("valid"),
        F.sum("landing_record_count").alias("landing"))
    return sums.select("run_id", "run_timestamp", "status", "bronze_records", "silver_records",
                       "records_removed", dq_percent(F.col("valid"), F.col("landing")).alias("dq_pct"))


def maintain(result: DataFrame, output_path: str, checkpoint: str) -> None:
    """Keep ``output_path`` equal to a streaming aggregate, batch after batch."""
    _run_complete(result, output_path, checkpoint)
