"""Tables kept as numbered, immutable versions under one root folder.

Plain Parquet cannot be overwritten while it is being read, so every change
writes a complete new version ``<root>/v=<n>`` and readers take the highest
complete one (a version counts once its ``_SUCCESS`` marker exists). Writing
version n again replaces only that version, which makes re-running the step
that produced it harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, ascending."""
    fs, jroot, jvm = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/v={n:010d}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    vs = versions(spark, root)
    return vs[-1] if vs else None


def read_latest(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The highest complete version, or an empty DataFrame of ``schema`` (None without one)."""
    n = latest_version(spark, root)
    if n is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(version_path(root, n))


def read_before(spark: SparkSession, root: str, n: int, schema: str) -> DataFrame:
    """The highest complete version below ``n`` (empty when there is none)."""
    older = [v for v in versions(spark, root) if v < n]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(root, older[-1]))


def write_version(df: DataFrame, root: str, n: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``n`` (replacing an earlier attempt at the same version)."""
    path = version_path(root, n)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_next_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    n = latest_version(df.sparkSession, root)
    return write_version(df, root, 0 if n is None else n + 1, partition_by)
