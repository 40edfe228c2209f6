"""Session settings and the shared work folder.

Every job pins the session time zone to UTC: crash dates are wall-clock times
without a zone, feed times are converted from US Central wall time, and windows
are aligned to the epoch, so results must not depend on the machine's zone.

Intermediate tables and streaming checkpoints live under the folder the cluster
names in ``spark.checkpoint.dir``; that folder must be shared by all executors.
Only a local-mode session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The null budget tests all 41 crash columns at once. With every column
    # renamed by the landing projection, constraint propagation enumerates
    # alias substitutions of that predicate and exhausts the driver's memory
    # once the table meets a join and a union.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on (UTC, adaptive execution)."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "roadlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured for the jobs in this package."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in _SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making one only for local sessions.

    The folder comes from ``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``. A session on a cluster without it is an error: a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="roadlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
