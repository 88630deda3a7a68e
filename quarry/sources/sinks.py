"""Writers shared by the jobs. Every writer refuses to replace data unless told to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources import versioned


def write_tsv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Headerless tab-separated text; an existing folder is an error.

    NULLs are written as empty fields (``concat_ws`` would skip them and shift
    the fields that follow).
    """
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_text(df: DataFrame, path: str, column: str = "line") -> None:
    """One text line per row, as part files with a success marker; an existing folder is an error."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists",
                compression: str | None = None) -> None:
    """Parquet table at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_missing(df: DataFrame, path: str, schema: str, keys: list[str], partition_by: str | None = None) -> None:
    """Append the rows whose ``keys`` the Parquet table at ``path`` doesn't hold yet; the table is made if it is missing.

    With ``partition_by``, one of the keys, only partitions that ``df`` has rows
    for are compared, and rows are written in ranges of the keys: few files for
    each partition, while a large one is still written by several tasks.
    """
    if versioned.exists(df.sparkSession, path):
        stored = df.sparkSession.read.schema(schema).parquet(path)
        if partition_by:
            stored = stored.join(df.select(partition_by).distinct(), partition_by, "left_semi")
        df = df.join(stored.select(*keys), keys, "left_anti")
    if partition_by:
        df = df.repartitionByRange(*keys)
    write_table(df, path, [partition_by] if partition_by else None, mode="append")
