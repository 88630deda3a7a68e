"""Streaming traffic jobs over log files as they land.

Lines are parsed and validated exactly as in the batch jobs. Each micro-batch
adds its own partial sums to a table (see ``quarry.streaming.changelog``) and its
rejected lines to a quarantine; a reader adds the partial sums up. Nothing
depends on the order or the size of batches, so a line with a time far in the
future cannot make later ones count as late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import traffic as T
from quarry.session import discard, materialize, table_path, work_dir
from quarry.sources.traffic_log import parse_lines, with_event_reason
from quarry.streaming import changelog
from quarry.streaming.runner import file_stream, run_available

TOTALS_SCHEMA = "phone string, upload bigint, download bigint, total bigint"
HOURLY_SCHEMA = ("phone string, window_start timestamp, upload bigint, download bigint, total bigint, "
                 "lines bigint")
#: Keys and summed columns of the stored tables.
TOTALS_SUMS = (["phone"], ["upload", "download"])
HOURLY_SUMS = (["phone", "window_start"], ["upload", "download", "lines"])
LATE_CUTOFF_MS = 48 * T.MS_PER_HOUR


def _add_batches(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, parse, partial_sums,
                 merge, max_files_per_trigger: int | None) -> None:
    def sink(lines: DataFrame, batch_id: int) -> None:
        # Parsed once, by all cores: a file with one row group would be parsed by one task.
        parsed = materialize(parse(lines.repartition(lines.sparkSession.sparkContext.defaultParallelism)), "parsed_lines")
        changelog.write_batch(partial_sums(T.valid_only(parsed)), table, batch_id, merge)
        changelog.write_batch(T.bad_lines(parsed), quarantine, batch_id)
        discard(parsed)

    lines = file_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    run_available(lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())


def _sums() -> list[Column]:
    return [T.wide_sum(c).alias(c) for c in ("upload", "download")]


def run_totals_stream(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every log file not yet seen under ``source`` and add its per-phone sums to ``table``."""
    _add_batches(spark, source, table, quarantine, checkpoint, parse_lines,
                 lambda valid: valid.groupBy("phone").agg(*_sums()), changelog.added(*TOTALS_SUMS), max_files_per_trigger)


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    sums = changelog.read_partials(spark, table, *TOTALS_SUMS, TOTALS_SCHEMA)
    sums = sums.select("phone", *(T.in_bigint_range(c).alias(c) for c in ("upload", "download")))
    return sums.withColumn("total", T.checked_add("upload", "download"))


def traffic_totals_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    base = work_dir(spark, "traffic_totals_stream")
    run_totals_stream(spark, table_path(input_dir, "flow_log"), f"{base}/totals", f"{base}/quarantine",
                      f"{base}/_checkpoint")
    return read_totals(spark, f"{base}/totals")


def run_hourly_stream(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Per phone and event hour totals; lines more than 48 hours late (by their file's arrival) are left out."""
    def partial_sums(valid: DataFrame) -> DataFrame:
        hour = F.date_trunc("hour", F.timestamp_millis("event_ms")).alias("window_start")
        return valid.where(T.lateness_ms() <= LATE_CUTOFF_MS).groupBy("phone", hour).agg(
            *_sums(), F.count(F.lit(1)).alias("lines"))

    _add_batches(spark, source, table, quarantine, checkpoint, lambda lines: with_event_reason(parse_lines(lines)),
                 partial_sums, changelog.added(*HOURLY_SUMS), max_files_per_trigger)


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    sums = changelog.read_partials(spark, table, *HOURLY_SUMS, HOURLY_SCHEMA)
    sums = sums.select("phone", "window_start", *(T.in_bigint_range(c).alias(c) for c in ("upload", "download")), "lines")
    return sums.select("phone", "window_start", "upload", "download", T.checked_add("upload", "download").alias("total"), "lines")


def traffic_hourly_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    base = work_dir(spark, "traffic_hourly_stream")
    run_hourly_stream(spark, table_path(input_dir, "flow_log"), f"{base}/hourly", f"{base}/quarantine",
                      f"{base}/_checkpoint")
    return read_hourly(spark, f"{base}/hourly")
