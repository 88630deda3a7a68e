"""Running a streaming query to the end of the data that is available now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.sources import versioned


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source watches folders or globs; a single file becomes a glob matching only itself."""
    fs, jpath, _ = versioned._fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def file_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
                schema=None) -> DataFrame:
    """A stream of the files landing under ``path`` (a folder, a glob or one file); each file is read once."""
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    # Files are picked up however old their modification time is: a late file
    # copied in with its original time must still be processed.
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(_stream_path(spark, path))


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish")
    err = query.exception()
    if err is not None:
        raise err
