"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes, splits skewed join partitions
# (hot keys such as the 'Unknown' default or the emergency triage roster) and
# turns a join into a broadcast only once the real size of a side is known.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "carelake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``master`` is left to the launcher when None, so the same code runs under
    ``spark-submit`` on a cluster and in local mode.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder for tables, stream checkpoints and lineage checkpoints.

    A cluster names a folder every executor can reach in
    ``spark.checkpoint.dir``, or sets one as the SparkContext's checkpoint
    directory. Without either, a local session gets a fresh local folder, and any
    other raises ValueError, as its executors would not see each other's files.
    The folder is also made the SparkContext checkpoint directory, so
    ``DataFrame.checkpoint`` writes there.
    """
    context = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
            or context.getCheckpointDir())
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="carelake-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under :func:`shared_root` for one run of a job."""
    return f"{shared_root(spark)}/carelake/{purpose}-{uuid.uuid4().hex[:12]}"
