"""Versioned Parquet tables with atomic commits.

A table is a folder of versions ``v00000001``, ``v00000002``, ... .  A version
counts once Spark's job commit has written its ``_SUCCESS`` marker, so a
writer that stops midway leaves an uncommitted folder that readers ignore,
and a rerun writes the next version.  Rewriting a table therefore never
exposes a half-written state, and readers never read a folder while it is
overwritten.  Paths go through Hadoop's FileSystem API, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def _all_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(int(s.getPath().getName()[1:]) for s in fs.listStatus(p)
                  if s.getPath().getName().startswith(_PREFIX) and s.getPath().getName()[1:].isdigit())


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:08d}"


def exists(spark: SparkSession, path: str) -> bool:
    return bool(committed_versions(spark, path))


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    versions = committed_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(version_path(path, versions[-1]))


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version and return that version's folder."""
    spark = df.sparkSession
    nxt = (max(_all_versions(spark, path), default=0)) + 1
    target = version_path(path, nxt)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


def next_version_path(spark: SparkSession, path: str) -> str:
    """Folder for a new version whose commit marker the caller writes last."""
    return version_path(path, max(_all_versions(spark, path), default=0) + 1)


def latest_marked(spark: SparkSession, path: str, marker: str) -> str | None:
    """Newest version folder holding ``marker`` (a file or folder written last)."""
    fs, p, jvm = _fs(spark, path)
    for v in reversed(_all_versions(spark, path)):
        folder = version_path(path, v)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{marker}")):
            return folder
    return None


# Partition versions ------------------------------------------------------------
#
# A partitioned table kept as ``<path>/v=<k>/<col>=<value>/``: each write adds
# a committed version holding only the partitions it rewrites, and a reader
# takes, for every partition value, the newest committed version holding it.
# Rewriting some months or dates therefore never deletes or changes files a
# reader may be using, and a stop before the commit leaves no trace.

def _committed_partition_versions(spark: SparkSession, path: str, col: str) -> dict[str, int]:
    fs, p, jvm = _fs(spark, path)
    latest: dict[str, int] = {}
    if not fs.exists(p):
        return latest
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v=") and name[2:].isdigit()):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        k = int(name[2:])
        for part in fs.listStatus(status.getPath()):
            pname = part.getPath().getName()
            if part.isDirectory() and pname.startswith(f"{col}="):
                value = pname[len(col) + 1:]
                latest[value] = max(latest.get(value, -1), k)
    return latest


def write_partition_version(df: DataFrame, path: str, col: str) -> None:
    """Commit ``df`` (partitioned by ``col``) as the next version."""
    spark = df.sparkSession
    fs, p, _ = _fs(spark, path)
    existing = [int(s.getPath().getName()[2:]) for s in fs.listStatus(p)
                if s.getPath().getName().startswith("v=") and s.getPath().getName()[2:].isdigit()] \
        if fs.exists(p) else []
    df.write.mode("errorifexists").partitionBy(col).parquet(f"{path}/v={max(existing, default=0) + 1}")


def partition_values(spark: SparkSession, path: str, col: str) -> list[str]:
    return sorted(_committed_partition_versions(spark, path, col))


def read_partitions(spark: SparkSession, path: str, col: str,
                    values: list[str] | None = None) -> DataFrame | None:
    """Current rows: per partition value, the newest committed version
    (optionally only the given values).  The version column is dropped."""
    latest = _committed_partition_versions(spark, path, col)
    wanted = latest if values is None else {v: latest[v] for v in values if v in latest}
    if not wanted:
        return None
    paths = [f"{path}/v={k}/{col}={v}" for v, k in sorted(wanted.items())]
    return spark.read.option("basePath", path).parquet(*paths).drop("v")


# Micro-batch outputs -------------------------------------------------------------

def write_batch(df: DataFrame, path: str, batch_id: int) -> bool:
    """Write a micro-batch's output once: a replayed batch whose output is
    already committed writes nothing; an attempt cut short is ignored by
    readers and a new attempt is written beside it.  Returns whether it wrote."""
    spark = df.sparkSession
    if _committed_attempt(spark, path, batch_id) is not None:
        return False
    import uuid
    df.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return True


def _committed_attempt(spark: SparkSession, path: str, batch_id: int) -> str | None:
    fs, _, jvm = _fs(spark, path)
    folder = jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id={batch_id}")
    if not fs.exists(folder):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id={batch_id}/{name}/_SUCCESS")):
            return name
    return None


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All committed micro-batch outputs, one attempt per batch, with a
    ``batch_id`` column."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return None
    paths = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if name.startswith("batch_id="):
            attempt = _committed_attempt(spark, path, int(name.split("=")[1]))
            if attempt:
                paths.append(f"{path}/{name}/{attempt}")
    if not paths:
        return None
    return spark.read.option("basePath", path).parquet(*paths).drop("attempt")
