"""Session construction and shared-folder resolution."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every quayside session relies on: AQE for runtime re-planning and
# skew splitting, naive local time everywhere (all timestamps are NTZ), and
# dynamic overwrite so re-exporting one hour replaces only that hour.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quayside",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the quayside defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder, which is then
    registered as the session's checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured.rstrip("/") + "/rdd-checkpoints")
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="quayside-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder now and continue from the written copy.

    Used where one result feeds several outputs or an iteration, so the plan
    above it runs once and a lost executor recomputes nothing upstream.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_packed(df: DataFrame, rows_per_task: int = 10_000) -> DataFrame:
    """Like :func:`materialize`, in no more partitions than the rows need.

    For steps of an iteration, whose tables shrink: otherwise each further
    shuffle of a few rows costs as many tasks and files as one of many.
    """
    done = materialize(df)
    return done.coalesce(1 + done.count() // rows_per_task)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Use another value of a session setting for what runs within."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def partition_together(key: str | list[str], *tables: DataFrame, rows_per_task: int = 60_000) -> list[DataFrame]:
    """Partition tables by ``key``, one column or several, alike, so that a task gets some ``rows_per_task`` rows of each.

    Spark sizes tasks by bytes as stored or shuffled.  Columns of numbers take so
    few of them that one task may get many millions of rows, which need gigabytes
    once they are sorted or grouped.  Joins and groupings by ``key`` keep these
    partitions and shuffle nothing again.
    """
    most = max(table.count() for table in tables)
    tasks = max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-most // rows_per_task))
    return [table.repartition(tasks, *([key] if isinstance(key, str) else key)) for table in tables]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, so that their Python workers can import it.

    Needed once per application by jobs with Python functions; a cluster that
    has the package installed loses nothing by it.
    """
    context = spark.sparkContext
    if any(path.endswith("/quayside.zip") for path in context.listFiles):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp(prefix='quayside-')}/quayside", "zip", root, "quayside"))
