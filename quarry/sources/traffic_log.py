"""Gateway traffic log lines: tab-separated fields, read positionally.

Field positions (zero-based): 0 event time in epoch milliseconds, 1 phone
number, 4 host, 5 site category, 8 upload bytes, 9 download bytes. Fields are split at
every single tab; trailing empty fields are dropped before they are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import lenient_int, strict_long
from quarry.functions.text import plain_path

MIN_FIELDS = 10

# Reasons a line is rejected, in the order they are tested.
TOO_FEW_FIELDS = "too_few_fields"
BAD_UPLOAD = "bad_upload"
BAD_DOWNLOAD = "bad_download"
BAD_EVENT_TIME = "bad_time"


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed fields and a rejection reason to each log line.

    Adds ``phone``, ``host``, ``category``, ``event_ms``, ``upload``, ``download`` and
    ``reason`` (NULL for a valid line). ``event_ms`` is NULL when field 0 is not
    an integer; it does not affect ``reason``.
    """
    line = F.col(line_col)
    fields = F.split(line, "\t", -1)
    # Only the count needs trailing empty fields dropped; positions are unchanged.
    n_fields = F.size(F.split(F.regexp_replace(line, r"\t+\z", ""), "\t", -1))
    up_text = F.get(fields, 8)
    down_text = F.get(fields, 9)
    upload = strict_long(up_text)
    download = strict_long(down_text)
    reason = (
        F.when(n_fields < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(upload.isNull(), F.lit(BAD_UPLOAD))
        .when(download.isNull(), F.lit(BAD_DOWNLOAD))
    )
    return lines.select(
        "*",
        F.get(fields, 1).alias("phone"),
        F.get(fields, 4).alias("host"),
        F.get(fields, 5).alias("category"),
        strict_long(F.get(fields, 0)).alias("event_ms"),
        F.when(reason.isNull(), upload).alias("upload"),
        F.when(reason.isNull(), download).alias("download"),
        reason.alias("reason"),
    )


def event_time(event_ms: Column | str = "event_ms") -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    c = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    return F.timestamp_millis(c)


# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z, the timestamp range.
MIN_EVENT_MS, MAX_EVENT_MS = -62135596800000, 253402300799999


def with_event_reason(parsed: DataFrame) -> DataFrame:
    """Also reject lines whose field 0 is not epoch milliseconds within the timestamp range (event-time jobs)."""
    ms = F.col("event_ms")
    bad = ms.isNull() | (ms < MIN_EVENT_MS) | (ms > MAX_EVENT_MS)
    return parsed.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("reason")).when(bad, F.lit(BAD_EVENT_TIME)),
    )


def with_device_fields(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Also add device (field 2), ip (3), up_packets (6), down_packets (7) and status (10).

    The last three are NULL unless they are plain integers of their type; they don't make a line invalid.
    """
    fields = F.split(F.col(line_col), "\t", -1)
    return parsed.select(
        "*",
        F.get(fields, 2).alias("device"),
        F.get(fields, 3).alias("ip"),
        lenient_int(F.get(fields, 6), "bigint").alias("up_packets"),
        lenient_int(F.get(fields, 7), "bigint").alias("down_packets"),
        lenient_int(F.get(fields, 10), "int").alias("status"),
    )


def read_log_files(spark, root: str):
    """Raw log files under ``root`` (subfolders included) as ``(file_name, arrived_at, line)`` rows.

    Each file's name and modification time stand for the log file and its
    arrival; lines keep their bytes (only the line break is removed).
    """
    df = spark.read.text(root, recursiveFileLookup=True, lineSep="\n")
    return df.select(
        plain_path("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )
