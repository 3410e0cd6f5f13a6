"""Session construction and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every stratus session should carry.  Times are stored as UTC
# instants or as zone-free wall-clock values, so the session zone is UTC.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoint files go once no DataFrame refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SCRATCH: set[str] = set()  # folders named by scratch_location


def build_session(app_name: str = "stratus", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting another value for the jobs that run inside the ``with`` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def executor_count(spark: SparkSession) -> int:
    """About how many executors the session has: its cores by those of an executor, 4 unless ``spark.executor.cores`` is set."""
    return max(1, spark.sparkContext.defaultParallelism // int(spark.conf.get("spark.executor.cores", "4")))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where lineage is cut and where jobs
    keep their intermediate tables).  Only a local-mode session without the
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="stratus-checkpoint-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    location = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    _SCRATCH.add(location)
    return location


def drop_scratch(spark: SparkSession, location: str) -> None:
    """Remove a folder that :func:`scratch_location` named in this process; any other path is refused."""
    if location not in _SCRATCH:
        raise ValueError("only scratch folders of this process can be removed")
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _SCRATCH.discard(location)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used before overwriting a table the plan also reads, and to keep long
    incremental lineages short.  Reliable checkpoints survive lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
