"""Streaming jobs equal the batch results, whatever the arrival order or stops."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carelake.operators import cleansing, marts, reports
from carelake.sources.storage import stored_path
from carelake.streaming import queries as streaming
from tests.compare import _norm


def _split_into_files(df, folder: str, name: str, parts: int, late_first: bool = True) -> list[str]:
    """Write ``df`` as ``parts`` landing files; newest rows first when ``late_first``."""
    os.makedirs(folder, exist_ok=True)
    rows = df.collect()
    if late_first:
        rows = rows[::-1]
    paths = []
    size = max(1, (len(rows) + parts - 1) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if not chunk:
            continue
        staging = os.path.join(folder + "-staging", f"{name}-{i:03d}")
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(staging)
        part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        os.rename(os.path.join(staging, part), path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=str)


def _assert_same(a, b):
    ra, rb = _rows(a), _rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert abs(u - v) < 1e-6
            else:
                assert u == v


def test_dashboard_stream_matches_batch_with_repeats_across_batches(spark, odd, tmp_path):
    appointments = spark.read.parquet(f"{odd}/appointments.parquet")
    doctors = cleansing.cleanse(spark.read.parquet(f"{odd}/doctors.parquet"), "doctors")
    landing = str(tmp_path / "landing")
    # Every row twice, in separate files: repeats arrive in different batches.
    _split_into_files(appointments.unionAll(appointments), landing, "appointments", 6)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = streaming.read_landing_stream(spark, landing, appointments.schema, files_per_batch=2)
    streaming.maintain(streaming.appointment_dashboard_updates(stream, doctors), out, ckpt)
    batch = marts.appointment_dashboard(cleansing.cleanse(appointments, "appointments"), doctors)
    _assert_same(spark.read.parquet(stored_path(spark, out)).select(*batch.columns), batch)


def test_revenue_stream_resumes_after_stop(spark, odd, tmp_path):
    billing = spark.read.parquet(f"{odd}/billing.parquet")
    landing = str(tmp_path / "landing")
    paths = _split_into_files(billing.unionAll(billing.limit(500)), landing + "-all", "billing", 5)
    os.makedirs(landing)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for step in (paths[:2], paths[2:]):
        for p in step:
            os.rename(p, os.path.join(landing, os.path.basename(p)))
        stream = streaming.read_landing_stream(spark, landing, billing.schema, files_per_batch=1)
        streaming.maintain(streaming.hospital_revenue_updates(stream), out, ckpt)
    batch = marts.hospital_revenue(cleansing.cleanse(billing, "billing"))
    got = spark.read.parquet(stored_path(spark, out)).select(*batch.columns)
    _assert_same(got, batch)
    assert got.where(F.abs(F.col("total_paid_amount") + F.col("total_pending_amount")
                           - F.col("total_billed_amount")) > 1e-6).count() == 0


def test_landing_ingest_each_file_once(spark, odd, tmp_path):
    appointments = spark.read.parquet(f"{odd}/appointments.parquet")
    landing = str(tmp_path / "landing")
    paths = _split_into_files(appointments, landing + "-all", "appointments", 4, late_first=False)
    os.makedirs(landing)
    bronze, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    for step in (paths[:1], [], paths[1:]):
        for p in step:
            os.rename(p, os.path.join(landing, os.path.basename(p)))
        stream = streaming.read_landing_stream(spark, landing, appointments.schema)
        streaming.ingest_stream_to_bronze(stream, bronze, ckpt)
    _assert_same(spark.read.parquet(bronze), appointments)


def test_run_status_stream(spark, odd, tmp_path):
    audit = spark.read.parquet(f"{odd}/audit_log.parquet")
    landing = str(tmp_path / "landing")
    _split_into_files(audit, landing, "audit", 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = streaming.read_landing_stream(spark, landing, audit.schema, files_per_batch=1)
    streaming.maintain(streaming.run_status_updates(stream), out, ckpt)
    _assert_same(spark.read.parquet(stored_path(spark, out)), reports.run_rollup(audit))
