"""Keyed tables written by streaming jobs through ``foreachBatch``.

Each micro-batch writes its rows into its own folder ``<table>/batch_id=<n>``,
replacing that folder if the batch runs again after a restart, so a replayed
batch is harmless and the stream's checkpoint alone decides what was done.
Two kinds of table are kept this way:

* *update tables* receive, per batch, the full current value of every key the
  batch changed (the output of a stateful aggregation in update mode); a
  key's row is that of its newest batch.
* *partial tables* receive, per batch, additive partial sums, which are summed per key.

Every ``MERGE_EVERY`` batches the table so far is written with one row per key to
``<table>_merged``; readers take the newest merged table and the batches after it, so
what they read doesn't grow with the number of batches ever run.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import versioned

BATCH_COL = "batch_id"
#: Rows summed by one task.
TASK_ROWS = 1_000_000
#: Batches between two merged tables.
MERGE_EVERY = 50


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COL}={batch_id}"


def stored_rows(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Rows of the newest merged table and of the batches after it, all below batch ``before`` (None: every batch)."""
    merged = f"{table.rstrip('/')}_merged"
    done = [v for v in versioned.versions(spark, merged) if before is None or v < before]
    rows = spark.read.parquet(table)
    if before is not None:
        rows = rows.where(F.col(BATCH_COL) < before)
    if not done:
        return rows
    first = spark.read.parquet(versioned.version_path(merged, done[-1])).withColumn(BATCH_COL, F.lit(done[-1] - 1))
    return rows.where(F.col(BATCH_COL) >= done[-1]).unionByName(first)


def write_batch(df: DataFrame, table: str, batch_id: int, merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch.

    ``merge`` turns stored rows into one row per key; with it, the table is merged now and then.
    """
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))
    if merge and (batch_id + 1) % MERGE_EVERY == 0:
        so_far = stored_rows(df.sparkSession, table, before=batch_id + 1)
        versioned.write_version(merge(so_far), f"{table.rstrip('/')}_merged", batch_id + 1)


def newest(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge an update table: each key's row from the newest batch that wrote it."""
    def merge(df: DataFrame) -> DataFrame:
        values = [c for c in df.columns if c not in keys and c != BATCH_COL]
        best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
        return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    return merge


def added(keys: list[str], sums: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge a partial table: per key, the sum of every batch's partials, with as many tasks as the rows need."""
    def merge(df: DataFrame) -> DataFrame:
        parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / TASK_ROWS))
        return df.repartition(parts, *keys).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    return merge


def read_updates(spark: SparkSession, table: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The current rows of an update table."""
    return newest(keys)(stored_rows(spark, table)) if versioned.exists(spark, table) else spark.createDataFrame([], schema)


def read_partials(spark: SparkSession, table: str, keys: list[str], sums: list[str],
                  schema: str | None = None) -> DataFrame:
    """The current sums of a partial table."""
    return added(keys, sums)(stored_rows(spark, table)) if versioned.exists(spark, table) else spark.createDataFrame([], schema)


def update_sink(table: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id, newest(keys))
    return sink


def compact_updates(spark: SparkSession, table: str, keys: list[str], out: str) -> DataFrame:
    """Write the current state of an update table as a plain keyed table at ``out`` (one row per key)."""
    read_updates(spark, table, keys).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def compact_partials(spark: SparkSession, table: str, keys: list[str], sums: list[str], out: str) -> DataFrame:
    """Write the summed state of a partial table as a plain keyed table at ``out`` (one row per key)."""
    read_partials(spark, table, keys, sums).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
