"""Text corpora: a tree of text files as ``(path, content)`` rows.

A corpus arrives either as a table of whole files (``path``, ``modified_at``,
``content``) or as real files under a root folder. ``documents`` turns either
into ``(doc_id, path, content)``: names starting with '_' or '.' (success
markers, checksum files) and empty files are not documents, and the doc_id is
the file name up to its first '.', so several files may share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import doc_id, file_name, is_document, plain_path, utf8_length


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (subfolders included) as one ``(path, modified_at, content)`` row.

    Spark's file source itself skips names starting with '_' or '.'.
    """
    df = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    return df.select(
        plain_path("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def read_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root`` as ``(path, line)``; large files are split across tasks."""
    df = spark.read.text(root, recursiveFileLookup=True)
    return df.select(plain_path("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def union_corpora(*frames: DataFrame) -> DataFrame:
    """Several corpora as one, duplicates kept (a folder is already one scan; this merges separate roots)."""
    if not frames:
        raise ValueError("no corpus given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def documents(files: DataFrame) -> DataFrame:
    """Document files as ``(doc_id, path, content)``."""
    return files.where(is_document("path", "content")).select(
        doc_id("path").alias("doc_id"), "path", "content"
    )


def list_files(files: DataFrame) -> DataFrame:
    """Every file, hidden and empty ones included, with bare name, doc_id and size in bytes."""
    return files.select(
        "path",
        file_name("path").alias("file_name"),
        doc_id("path").alias("doc_id"),
        utf8_length("content").alias("bytes"),
    )
