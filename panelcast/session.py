"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins and coalesces small
# shuffle partitions; skew-join splitting guards the rare hot key.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
SPARKS_SCAN_BYTES = "134217728b"


def read_in_small_tasks(spark: SparkSession) -> None:
    """Let each task read at most 16 MB of a table's files.

    A price takes some 7 bytes there and 140 in a task that deals rows to more
    than 200 others, which holds all it has read. Spark's own 128 MB would
    spill. Spark looks the setting up when a scan starts, so it stays for the
    session; one that the user has changed is left alone.
    """
    if spark.conf.get(SCAN_BYTES) == SPARKS_SCAN_BYTES:
        spark.conf.set(SCAN_BYTES, "16m")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write store versions, streaming checkpoints and lineage cuts under
    it. A folder set with ``SparkContext.setCheckpointDir`` counts too. When
    neither is set (a local session, as in tests) a private folder is
    created and registered, so later calls agree.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    local = tempfile.mkdtemp(prefix="panelcast-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/lineage")
