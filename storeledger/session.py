"""Session settings and the shared scratch folder.

Jobs that must cut lineage, keep streaming progress or store tables write
under the folder named by the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster is a shared file system.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit every job of the library at any scale: adaptive query
# execution re-plans joins and shuffle sizes from runtime statistics and splits
# skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "storeledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, where all scratch data of a run goes.

    It is read from the session. Only a local-mode session without one gets a
    fresh temporary folder, since there the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="storeledger-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unused so far, under the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def rows_at_once(spark: SparkSession, count: int) -> Iterator[None]:
    """Jobs run inside pass at most ``count`` rows at once to Python functions.

    Spark's default of 10,000 whole texts takes a lot of memory outside the heap,
    in the executor and in each Python process beside it.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, min(count, int(before)) if int(before) > 0 else count)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists, checked through Spark's readers."""
    try:
        spark.read.format("text").load(path).limit(0).collect()
        return True
    except Exception as err:  # missing paths raise an analysis error
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise
