"""Traffic jobs: each reads the ``flow_log`` table of an input folder.

``flow_log`` holds one raw log line per row with the file it came from and
when that file landed; ``flow_log_clean`` holds well-formed lines only. The jobs that write results put them in a fresh folder
under the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import traffic as T
from quarry.session import materialize, read_table, work_dir
from quarry.sources import sinks, versioned
from quarry.sources.traffic_log import event_time, parse_lines, read_log_files, with_device_fields, with_event_reason

TOTAL_COLUMNS = ["phone", "upload", "download", "total"]


def flow_log(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "flow_log")


def write_totals_text(lines: DataFrame, out_dir: str) -> DataFrame:
    """Strict totals job: any invalid line or overflow fails it before anything is written.

    The totals (one row per phone) are materialized first, so every check runs
    before the output folder is touched; the sorted text is then written from
    them.
    """
    totals = materialize(T.phone_totals(T.require_valid(parse_lines(lines))), "traffic_totals")
    ordered = totals.orderBy("phone")
    sinks.write_tsv(ordered, out_dir, TOTAL_COLUMNS)
    return ordered


def traffic_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-phone totals of ``flow_log_clean`` as sorted tab-separated text; fails on any bad line."""
    return write_totals_text(read_table(spark, input_dir, "flow_log_clean"), work_dir(spark, "traffic_totals"))


def total_log_folder(spark: SparkSession, log_dir: str, out_dir: str) -> DataFrame:
    """Total a folder of log files per phone into a new folder of tab-separated text.

    Returns an account of what was read: a row for each phone written and one for
    each log file that has lines. An invalid line, a sum outside BIGINT range or
    an existing output folder fails the job before anything is written.
    """
    if versioned.exists(spark, out_dir):
        raise FileExistsError(out_dir)
    lines = T.require_valid(parse_lines(read_log_files(spark, log_dir)), "file_name")
    sums = materialize(lines.groupBy("file_name", "phone").agg(
        F.count(F.lit(1)).alias("lines"), T.wide_sum("upload").alias("upload"), T.wide_sum("download").alias("download")), "log_sums")

    def account(kind: str, name: str) -> DataFrame:
        per_name = sums.groupBy(F.col(name).alias("name")).agg(
            F.sum("lines").alias("lines"), *[T.in_bigint_range(F.sum(c)).alias(c) for c in ("upload", "download")])
        return per_name.select(F.lit(kind).alias("kind"), "*", T.checked_add("upload", "download").alias("total"))

    result = materialize(account("phone", "phone").union(account("file", "file_name")), "log_account")
    sinks.write_tsv(result.where("kind = 'phone'").orderBy("name"), out_dir, ["name", "upload", "download", "total"])
    return result


def checked_totals(lines: DataFrame, totals_path: str, quarantine_path: str) -> DataFrame:
    """Totals over valid lines, written as a table; rejected lines go to a quarantine table.

    Two scans of the lines cost less than keeping all parsed rows between them.
    """
    parsed = parse_lines(lines)
    sinks.write_table(T.bad_lines(parsed), quarantine_path)
    sinks.write_table(T.phone_totals(T.valid_only(parsed)), totals_path)
    return lines.sparkSession.read.parquet(totals_path)


def traffic_totals_checked(spark: SparkSession, input_dir: str) -> DataFrame:
    out = work_dir(spark, "traffic_totals_checked")
    return checked_totals(flow_log(spark, input_dir), f"{out}/totals", f"{out}/quarantine")


def traffic_bad_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rejected lines with the first failing reason, written to a quarantine table."""
    out = work_dir(spark, "traffic_bad_lines")
    sinks.write_table(T.bad_lines(parse_lines(flow_log(spark, input_dir))), out)
    return spark.read.parquet(out)


def traffic_totals_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    lines = T.dedup_within_file(flow_log(spark, input_dir))
    return T.phone_totals(T.valid_only(parse_lines(lines)), with_lines=True)


def event_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid lines that also carry an epoch-millisecond event time."""
    return T.valid_only(with_event_reason(parse_lines(flow_log(spark, input_dir))))


def traffic_late_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return T.late_lines(event_lines(spark, input_dir))


def traffic_top_phones(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    return T.top_phones(T.phone_totals(T.valid_only(parse_lines(flow_log(spark, input_dir)))), k)


def write_daily_totals(valid: DataFrame, table_path: str) -> None:
    """Replace the days present in ``valid`` in a table partitioned by day.

    Rows are range-partitioned on (day, phone) before the write, so each task
    writes one or a few days (few files per day) while a day holding many
    phones is still split across tasks.
    """
    daily = T.daily_totals(valid)
    sinks.replace_partitions(daily.repartitionByRange("day", "phone"), table_path, ["day"])


def traffic_daily_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    table = work_dir(spark, "traffic_daily_totals")
    write_daily_totals(event_lines(spark, input_dir), table)
    return spark.read.parquet(table).select("day", "phone", "upload", "download", "total", "lines")


def traffic_distinct_phones_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    return T.distinct_phones_per_day(event_lines(spark, input_dir))


def traffic_bytes_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    return T.bytes_quantiles(T.valid_only(parse_lines(flow_log(spark, input_dir))))


def traffic_category_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    return T.category_daily(event_lines(spark, input_dir))


def traffic_top_hosts(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    return T.top_hosts_per_category(T.valid_only(parse_lines(flow_log(spark, input_dir))), k)


def traffic_quota_crossings(spark: SparkSession, input_dir: str, quota: int = 1_000_000) -> DataFrame:
    return T.quota_crossings(event_lines(spark, input_dir), quota)


def traffic_sessions(spark: SparkSession, input_dir: str, gap_ms: int = 30 * 60_000) -> DataFrame:
    return T.sessions(event_lines(spark, input_dir), gap_ms)


WAREHOUSE_SCHEMA = ("event_time timestamp, file_name string, phone string, device string, ip string, host string, category string, "
                    "up_packets bigint, down_packets bigint, upload bigint, download bigint, status int, line_digest binary, day date")
QUARANTINE_SCHEMA = "file_name string, line string, reason string, line_digest binary"


def load_warehouse(lines: DataFrame, warehouse_path: str, quarantine_path: str) -> DataFrame:
    """Add log lines to a typed table partitioned by event day; unusable lines go to a quarantine table.

    Both tables hold a line of a file once and keep its digest, so loading a
    file again, or running a load again that broke off, adds only what is
    missing. Only the days of the new lines are read for that. One load may
    write to a table at a time.
    """
    spark = lines.sparkSession
    digest = F.unhex(F.sha2("line", 256)).alias("line_digest")
    parsed = with_event_reason(parse_lines(lines.select("file_name", "line")))
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line", "reason", digest)
    sinks.append_missing(bad.distinct(), quarantine_path, QUARANTINE_SCHEMA, ["file_name", "line_digest"])
    typed = with_device_fields(T.valid_only(parsed)).select(
        event_time().alias("event_time"), "file_name", "phone", "device", "ip", "host", "category", "up_packets", "down_packets",
        "upload", "download", "status", digest, T.event_day().alias("day"))
    sinks.append_missing(typed.distinct(), warehouse_path, WAREHOUSE_SCHEMA, ["day", "file_name", "line_digest"], partition_by="day")
    return spark.read.schema(WAREHOUSE_SCHEMA).parquet(warehouse_path).select(
        "day", "event_time", "file_name", "phone", "device", "ip", "host", "category", "up_packets", "down_packets",
        "upload", "download", "status")


def traffic_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    out = work_dir(spark, "traffic_warehouse")
    return load_warehouse(flow_log(spark, input_dir), f"{out}/lines", f"{out}/quarantine")
