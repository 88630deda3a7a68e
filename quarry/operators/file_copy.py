"""Parallel copy of a folder tree: each task copies files byte for byte, a block at a time."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.session import materialize
from quarry.sources.file_tree import list_tree, open_root

_BLOCK = 8 << 20


def _existing(target: str):
    """The paths that already exist below the target folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, base = open_root(target)
        for batch in batches:
            paths = batch.column("path").to_pylist()
            found = [p for p in paths if filesystem.get_file_info(f"{base}/{p}").type != fs.FileType.NotFound]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["path"])
    return run


def _copy(source: str, target: str):
    """Write each file under a temporary name and rename it, so a retried task replaces its own partial output."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (origin, origin_base), (filesystem, base) = open_root(source), open_root(target)
        for batch in batches:
            sizes = []
            for path in batch.column("path").to_pylist():
                parent, name = f"{base}/{path}".rsplit("/", 1)
                filesystem.create_dir(parent, recursive=True)
                part = f"{parent}/.{uuid.uuid4().hex}.part"
                with origin.open_input_stream(f"{origin_base}/{path}") as src, filesystem.open_output_stream(part) as out:
                    while block := src.read(_BLOCK):
                        out.write(block)
                filesystem.move(part, f"{parent}/{name}")
                sizes.append(filesystem.get_file_info(f"{parent}/{name}").size)
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(sizes, pa.int64())], ["path", "bytes"])
    return run


def copy_tree(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy every file below ``source`` to the same relative path below ``target``; returns path and bytes of each copy.

    Hidden and empty files are copied too. If any target file exists, the job
    fails before it writes one.
    """
    files = list_tree(spark, source).select("path").repartition(spark.sparkContext.defaultParallelism)
    clash = files.mapInArrow(_existing(target), "path string").limit(5).collect()
    if clash:
        raise FileExistsError(f"files exist below {target}: {[r['path'] for r in clash]}")
    return materialize(files.mapInArrow(_copy(source, target), "path string, bytes bigint"), "copied_files")
