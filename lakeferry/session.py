"""Session defaults and the shared working folder for staged data.

Jobs that stage data, checkpoint streams or cut lineage write below the folder
the cluster names in ``spark.checkpoint.dir``.  Only when that setting is unset
(a laptop or a test) do we create a private folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job wants regardless of cluster size: adaptive execution re-plans
# joins and coalesces small shuffle partitions at run time, and skew handling
# splits oversized join partitions.
# Shuffle partitions should be set per cluster (about input bytes / 256 MB);
# adaptive execution then merges the small ones down to the advisory size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "lakeferry", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged data.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder set on the
    context).  Only a local session without one gets a private temporary
    folder, registered so ``DataFrame.checkpoint`` works as well; on a
    cluster the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not path and context is not None:
        path = context.getCheckpointDir()
    if not path:
        master = context.master if context is not None else ""
        if master and not master.startswith("local"):
            # Executors on other machines could not see a local folder.
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="lakeferry-")
        if context is not None:
            context.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
