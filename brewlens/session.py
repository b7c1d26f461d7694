"""Spark session set-up and the shared work area for written tables."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "brewlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    Adaptive execution re-plans joins at run time (broadcasting sides that turn
    out small, splitting skewed partitions), timestamps are kept in UTC and the
    web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared folder that written tables go to.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir``), which
    every executor can reach.  A local session that names none uses the SQL
    warehouse folder, which is also registered as the checkpoint folder.  On a
    cluster that folder may lie on each machine's own disk, where written rows
    would be lost to the others, so there the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_brewlens"
        spark.sparkContext.setCheckpointDir(path + "/checkpoints")
    return path.rstrip("/")


class WorkArea:
    """Names fresh folders under the shared folder for one run of a job.

    Every table written through it gets a new folder, so a run never touches
    what another run wrote.  Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or shared_dir(spark)).rstrip("/")
        self.run_id = uuid.uuid4().hex[:12]
        self._kept: dict[tuple[str, str], str] = {}
        self._built: dict[tuple[str, str], object] = {}

    def fresh(self, name: str) -> str:
        return f"{self.root}/brewlens/{name}/run-{self.run_id}-{uuid.uuid4().hex[:8]}"

    def stable(self, name: str) -> str:
        """A folder that stays the same across runs (for idempotent outputs)."""
        return f"{self.root}/brewlens/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as Parquet to a fresh folder and return its path."""
        path = self.fresh(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back, cutting its lineage."""
        return self.spark.read.parquet(self.write(df, name))

    def kept(self, name: str, source: str, build) -> DataFrame:
        """The table ``name`` of ``source``, written on first use in this run and read back after.

        Jobs that share a work area share such tables, so a run that derives
        many results from one intermediate table computes it once.
        """
        key = (name, source)
        if key not in self._kept:
            self._kept[key] = self.write(build(), name)
        return self.spark.read.parquet(self._kept[key])

    def once(self, name: str, source: str, build):
        """What ``build`` returns for ``source``, such as a fitted model, built on first use in this run."""
        key = (name, source)
        if key not in self._built:
            self._built[key] = build()
        return self._built[key]


def work_area(spark: SparkSession, work: WorkArea | None = None) -> WorkArea:
    return work if work is not None else WorkArea(spark)
