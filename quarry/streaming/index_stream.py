"""Incremental inverted index: new corpus files are indexed as they land.

Each micro-batch computes the flat ``(term, doc_id, tf)`` counts of its files
and writes them as one batch of additive partials; a second file of an
existing doc_id simply adds to its counts. The index is read as the per-pair
sum. No streaming state is kept: the checkpoint records which files were
processed, and a replayed batch rewrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import index as I
from quarry.session import table_path, work_dir
from quarry.sources import corpus
from quarry.streaming import changelog
from quarry.streaming.runner import file_stream, run_available

INDEX_SCHEMA = "term string, doc_id string, tf bigint"
INDEX_SUMS = (["term", "doc_id"], ["tf"])


def _index_batch(table: str):
    def sink(files: DataFrame, batch_id: int) -> None:
        changelog.write_batch(I.term_frequency(corpus.documents(files)), table, batch_id,
                              changelog.added(*INDEX_SUMS))
    return sink


def run_incremental_index(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    files = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    q = (files.writeStream.foreachBatch(_index_batch(table)).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_available(q)


def read_index(spark: SparkSession, table: str) -> DataFrame:
    return changelog.read_partials(spark, table, *INDEX_SUMS, INDEX_SCHEMA)


def inverted_index_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    base = work_dir(spark, "inverted_index_incremental")
    run_incremental_index(spark, table_path(input_dir, "corpus_files"), f"{base}/index", f"{base}/_checkpoint")
    return read_index(spark, f"{base}/index")
