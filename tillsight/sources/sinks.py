"""Sinks: Parquet tables, single CSV reports, and the shared work folder.

Jobs write every table they own under a run folder.  On a cluster that folder
must be on shared storage, so it is derived from ``spark.checkpoint.dir``,
the shared location the cluster names for lineage cuts.  A folder is only
chosen when the session has none (as in local tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir``; when unset, places one under the
    session's warehouse folder and registers it with the SparkContext.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh output folder for one run of ``job`` on shared storage.

    Every run gets its own folder (a new id unless ``run_id`` is given, which
    lets a restarted run land in the same place).
    """
    return f"{checkpoint_root(spark)}/tillsight/{job}/{run_id or uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet.  ``mode='errorifexists'`` refuses to replace."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh work folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, work_dir(spark, name)))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", sort_by: tuple[str, ...] = ()) -> str:
    """Write a report as one CSV file with a header, its lines sorted by ``sort_by``.

    One file is the export format, so one task writes it.  Callers pass a
    table already written in parallel (or a report-sized aggregate), so that
    task only copies rows; no upstream computation collapses into it.
    """
    rows = df.coalesce(1)
    if sort_by:
        rows = rows.sortWithinPartitions(*sort_by)
    rows.write.mode(mode).option("header", True).csv(path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the filesystem Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
