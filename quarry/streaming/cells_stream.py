"""Streaming upserts into a cell table from a mutation log as it lands.

Each micro-batch writes the cell versions and row tombstones that it brings into
folders of its own, so its cost follows the batch and not the table, and a replay
after a restart replaces them. Every few batches a snapshot takes in what was
written so far; readers merge the newest snapshot with the batches after it.
Deletes apply by version and tombstones persist, so the table does not depend on
batch sizes or arrival order: a late put older than a row delete stays deleted and
a late put older than the retained versions is discarded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cells as C
from quarry.session import read_table, table_path, work_dir
from quarry.sources import versioned
from quarry.streaming import changelog
from quarry.streaming.runner import file_stream, run_available

#: Batches between two snapshots.
SNAPSHOT_EVERY = 100


def _read_state(spark: SparkSession, root: str, families: list[C.Family], before: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Cells and tombstones after the batches below ``before`` (all batches if None)."""
    done = [v for v in versioned.versions(spark, f"{root}/snapshots/cells") if before is None or v < before]
    tables = []
    for kind, schema in (("cells", C.CELL_SCHEMA), ("tombstones", C.TOMBSTONE_SCHEMA)):
        table = spark.createDataFrame([], schema)
        if versioned.exists(spark, f"{root}/{kind}"):
            later = spark.read.schema(f"{schema}, {changelog.BATCH_COL} int").parquet(f"{root}/{kind}")
            if done:
                later = later.where(F.col(changelog.BATCH_COL) >= done[-1])
            if before is not None:
                later = later.where(F.col(changelog.BATCH_COL) < before)
            table = later.select(*table.columns)
        if done:
            table = table.unionByName(spark.read.parquet(versioned.version_path(f"{root}/snapshots/{kind}", done[-1])))
        tables.append(table)
    return C.settle(*tables, families)


def _merge_batch(root: str, quarantine: str, families: list[C.Family], snapshot_every: int):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cells, marks = C.apply_mutations(batch, families)
        changelog.write_batch(C.invalid_mutations(batch, families), quarantine, batch_id)
        changelog.write_batch(marks, f"{root}/tombstones", batch_id)
        changelog.write_batch(cells, f"{root}/cells", batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            cells, marks = _read_state(spark, root, families, before=batch_id + 1)
            versioned.write_version(marks, f"{root}/snapshots/tombstones", batch_id + 1)
            versioned.write_version(cells, f"{root}/snapshots/cells", batch_id + 1)  # last: it makes the snapshot count
    return sink


def run_cell_stream(spark: SparkSession, source: str, root: str, quarantine: str, checkpoint: str,
                    families: list[C.Family], max_files_per_trigger: int | None = None,
                    snapshot_every: int = SNAPSHOT_EVERY) -> None:
    log = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    q = (log.writeStream.foreachBatch(_merge_batch(root, quarantine, families, snapshot_every))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(q)


def read_cells(spark: SparkSession, root: str, families: list[C.Family]) -> DataFrame:
    """The stored versions after every batch so far."""
    return _read_state(spark, root, families)[0]


def cells_upsert_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    base = work_dir(spark, "cells_upsert_stream")
    families = C.family_settings(read_table(spark, input_dir, "cell_families"))
    run_cell_stream(spark, table_path(input_dir, "cell_mutations"), f"{base}/cells", f"{base}/quarantine",
                    f"{base}/_checkpoint", families)
    return read_cells(spark, f"{base}/cells", families)
