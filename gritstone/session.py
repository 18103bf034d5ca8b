"""Where a job may write: stored tables, text outputs and checkpoints.

Every location is derived from the session so that on a cluster it lands in
shared storage:

* ``spark.gritstone.output.dir`` names the root for text outputs and stream
  sinks; when unset, a ``gritstone`` folder inside the SQL warehouse is used.
* ``spark.checkpoint.dir`` names the shared checkpoint folder. It is read from
  the session; only when the session has none is one set, under the output root.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.gritstone.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/gritstone"
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context when it was unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return (sc.getCheckpointDir() or target).rstrip("/")


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send so many rows at once to Python where the session sets no number: whole texts are large, and executors hold
    each batch several times."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting, "0") == "0":
        spark.conf.set(setting, rows)


def passing_shuffles(spark: SparkSession) -> None:
    """Have Spark remove the shuffle files of each query when it ends: jobs of many stored steps never read them again,
    and would otherwise fill the disks until the driver happens to collect its garbage."""
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def _stored(df: DataFrame) -> tuple[str, DataFrame]:
    path = f"{checkpoint_root(df.sparkSession)}/step-{uuid.uuid4()}"
    df.write.parquet(path)
    return path, df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as a table in the shared checkpoint folder and read it from there.

    Used by jobs of several steps, whose plans would otherwise grow with every step; survives the loss of an executor.
    Unlike a checkpointed frame a stored table hands Spark its true size, so small ones are broadcast, and carries no
    constraints over, whose number can grow exponentially in a loop of joins.
    """
    return _stored(df)[1]


class PassingSteps:
    """Tables stored as by ``cut_lineage`` that a job needs only until its result is stored: ``clear`` removes them."""

    def __init__(self) -> None:
        self._made: list[tuple[str, SparkSession]] = []

    def cut_lineage(self, df: DataFrame) -> DataFrame:
        path, stored = _stored(df)
        self._made.append((path, df.sparkSession))
        return stored

    def clear(self) -> None:
        while self._made:
            path, spark = self._made.pop()
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def table_name(name: str) -> str:
    """Stored-table names are plain identifiers; quote for SQL use."""
    return "`" + name.replace("`", "``") + "`"


def input_tag(*parts: str) -> str:
    """A short stable tag of the inputs a stored result was built from, so
    results of different inputs never share a folder."""
    return hashlib.sha1("\0".join(parts).encode()).hexdigest()[:12]


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, scratch: str | None = None):
    """A local session configured like the cluster jobs expect (used by tests and tools).

    Adaptive execution with skew-join splitting is on, the session time zone
    is UTC, the web UI is off; ``scratch`` (a fresh folder) holds the
    warehouse, outputs and checkpoints.
    """
    builder = (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if scratch:
        builder = (
            builder.config("spark.sql.warehouse.dir", scratch + "/warehouse")
            .config("spark.gritstone.output.dir", scratch + "/out")
            .config("spark.checkpoint.dir", scratch + "/checkpoints")
        )
    return builder.getOrCreate()
