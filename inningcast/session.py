"""Spark session and shared storage helpers.

Jobs that write tables (labels, quarantines, models, reports) write them under
a shared folder.  On a cluster that folder must be visible to every executor,
so it is taken from the session: ``spark.inningcast.store`` if set, else the
cluster's ``spark.checkpoint.dir``.  Only a local-mode session without either
setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.inningcast.store"
#: Settings while a table is written: its shuffle files go at the end, as nothing reads them again, and
#: rows pass to Python in small batches, as each task holds several copies of one (on the heap, off it and in Python).
WRITE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
              "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_local_scratch: dict[str, str] = {}


def build_session(master: str | None = None, app: str = "inningcast",
                  shuffle_partitions: int | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create or fetch a session with the settings the jobs assume.

    AQE is on so that shuffle partitions coalesce and skewed joins split at
    run time; the session time zone is UTC so that dates never shift.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def store_root(spark: SparkSession) -> str:
    """Shared folder for the tables the jobs write.

    Reads ``spark.inningcast.store`` or ``spark.checkpoint.dir`` from the
    session.  Without either, a local session gets one scratch folder per
    application; a cluster session raises, because a machine-local folder
    would not be seen by the executors.
    """
    configured = spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.inningcast.store) to a shared folder")
    if app_id not in _local_scratch:
        _local_scratch[app_id] = tempfile.mkdtemp(prefix="inningcast-")
    return _local_scratch[app_id]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping a cluster's own setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = os.path.join(store_root(spark), "checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def table_path(spark: SparkSession, *parts: str) -> str:
    """Stable location of a named output table under the store."""
    return "/".join([store_root(spark), "tables", *parts])


def data_table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of an output table of one set of landed tables, so that sets never mix."""
    return table_path(spark, name, hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10])


def run_path(spark: SparkSession, *parts: str) -> str:
    """Location unique to one call, for outputs that must not collide."""
    return "/".join([store_root(spark), "runs", uuid.uuid4().hex, *parts])


class RoundTables:
    """Stored tables of one round of an iterative job, removed together once the next round no longer reads them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = run_path(spark)

    def store(self, df, name: str):
        return _written(df, f"{self._path.rstrip('/')}/{name}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _written(df, path: str):
    """Write and reread ``df`` under the settings of ``WRITE_CONF``."""
    conf = df.sparkSession.conf
    before = {k: conf.get(k) for k in WRITE_CONF}
    for k, v in WRITE_CONF.items():
        conf.set(k, v)
    try:
        df.write.parquet(path)
    finally:
        for k, v in before.items():
            conf.set(k, v)
    return df.sparkSession.read.parquet(path)


def materialise(df, name: str):
    """Write ``df`` under a fresh folder of the store and read it back.

    Cuts the lineage of long plans (as-of joins feeding model scoring, many
    fits over one table) so that later stages plan and recover from a short
    lineage; the folder lives in the shared store, never on a worker's disk.
    """
    return _written(df, run_path(df.sparkSession, name))


def input_bytes(spark: SparkSession, root: str) -> int:
    """Total bytes under the landed-tables folder (Hadoop content summary)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def size_for_input(spark: SparkSession, root: str, bytes_per_partition: int = 256 * 2 ** 20,
                   max_partitions: int = 200_000) -> dict[str, str]:
    """Set shuffle and split sizes from the input's size (opt-in).

    Shuffles start with about one partition per ``bytes_per_partition`` of
    input (never fewer than twice the cores) and AQE coalesces them towards
    128 MiB; Parquet splits are capped at 256 MiB and skewed partitions over
    four times the median are split.  Returns the settings applied.
    """
    cores = spark.sparkContext.defaultParallelism
    n = input_bytes(spark, root)
    parts = max(2 * cores, min(max_partitions, -(-n // bytes_per_partition)))
    settings = {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(256 * 2 ** 20),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 2 ** 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
