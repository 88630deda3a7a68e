"""Real folder trees: listing every file and reading or copying files as they are.

Spark's own file sources skip files whose names start with '_' or '.', and a
listing on the driver holds every file there. Here each round lists the folders
that the round before found, spread over the tasks, so there are as many rounds
as folder levels. Files are reached through ``pyarrow.fs``: plain paths and
``file:``, ``hdfs:``, ``s3:`` or ``gs:`` URIs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import doc_id, file_name
from quarry.session import materialize

_LISTED = "path string, modified_at timestamp, bytes bigint, is_folder boolean"


def open_root(root: str):
    """The file system that holds ``root`` and the path of ``root`` there."""
    from pyarrow import fs

    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]  # Hadoop writes file:/x
    filesystem, base = fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
    return filesystem, base.rstrip("/")


def _list_folders(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, base = open_root(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                rows = [(f"{folder}/{f.base_name}".lstrip("/") if folder else f.base_name, f.mtime, f.size, f.type == fs.FileType.Directory)
                        for f in found]
                columns = list(zip(*rows)) or [[]] * 4
                types = [pa.string(), pa.timestamp("us", tz="UTC"), pa.int64(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "modified_at", "bytes", "is_folder"])
    return run


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file at any depth below ``root``, once: path relative to it, modified_at and bytes.

    Hidden, marker and empty files are listed too; folders give no row. A missing folder fails.
    """
    tasks = spark.sparkContext.defaultParallelism
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not folders.isEmpty():
        found = materialize(folders.select("path").repartition(tasks).mapInArrow(_list_folders(root), _LISTED), "file_listing")
        levels.append(found.where("NOT is_folder").drop("is_folder"))
        folders = found.where("is_folder")
    return reduce(DataFrame.union, levels)


def inventory(files: DataFrame) -> DataFrame:
    """What the index makes of each listed file: hidden (its name starts with '_' or '.'), empty or indexed."""
    name = file_name("path")
    status = F.when(name.startswith("_") | name.startswith("."), "hidden").when(F.col("bytes") == 0, "empty").otherwise("indexed")
    return files.select("path", doc_id("path").alias("doc_id"), "bytes", status.alias("status"))


def read_texts(files: DataFrame, root: str) -> DataFrame:
    """Add each file's text, read as UTF-8 from its ``path`` below ``root``, hidden files included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_root(root)
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                with filesystem.open_input_stream(f"{base}/{path}") as src:
                    text = pa.array([src.read().decode("utf-8")], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, text], [*batch.schema.names, "content"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema.fields)
    return files.mapInArrow(run, f"{schema}, content string")
