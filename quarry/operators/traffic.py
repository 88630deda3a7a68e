"""Traffic operators over parsed log lines (see ``quarry.sources.traffic_log``).

Every operator is a DataFrame -> DataFrame function built from native
expressions, so Catalyst keeps it in whole-stage codegen and the per-phone
sums run as partial (map-side) plus final hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _fail(message: Column | str) -> Column:
    return F.raise_error(message if isinstance(message, Column) else F.lit(message))


def wide_sum(c: Column | str) -> Column:
    """Sum of a BIGINT column as a decimal, which no running sum can leave."""
    return F.sum((F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)"))


def in_bigint_range(total: Column | str) -> Column:
    """A finished decimal sum as BIGINT; fails the job if it doesn't fit."""
    total = F.col(total) if isinstance(total, str) else total
    low, high = (F.lit(str(x)).cast("decimal(20,0)") for x in (-2**63, 2**63 - 1))
    return F.when(total.between(low, high), total.cast("bigint")).when(total.isNotNull(), _fail("sum leaves BIGINT range"))


def checked_sum(c: Column | str) -> Column:
    """Sum of a BIGINT column that fails the job if the final sum leaves BIGINT range."""
    return in_bigint_range(wide_sum(c))


def checked_add(a: Column | str, b: Column | str) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    s = F.try_add(a, b)
    return F.when(s.isNull() & a.isNotNull() & b.isNotNull(), _fail("total leaves BIGINT range")).otherwise(s)


def require_valid(parsed: DataFrame, *keep: str) -> DataFrame:
    """Fail the job on the first invalid line; otherwise keep phone, upload, download and the columns ``keep``."""
    error = F.concat(F.lit("invalid traffic line ("), F.col("reason"), F.lit("): "), F.col("line"))
    return parsed.select(
        *keep,
        "phone",
        F.when(F.col("reason").isNull(), F.col("upload")).otherwise(_fail(error)).alias("upload"),
        "download",
    )


def valid_only(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def phone_totals(valid: DataFrame, with_lines: bool = False) -> DataFrame:
    """upload, download and total per phone; phone text is compared exactly."""
    aggs = [checked_sum("upload").alias("upload"), checked_sum("download").alias("download")]
    if with_lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    out = valid.groupBy("phone").agg(*aggs)
    cols = ["phone", "upload", "download", checked_add("upload", "download").alias("total")]
    if with_lines:
        cols.append("lines")
    return out.select(*cols)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Every rejected line with its first failing reason; repeats are kept."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "arrived_at", "line", "reason")


def dedup_within_file(flow_log: DataFrame) -> DataFrame:
    """A line delivered twice in the same file counts once; equal lines of different files both count."""
    return flow_log.select("file_name", "line").dropDuplicates(["file_name", "line"])


def top_phones(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k phones with the largest total, ties by phone in byte order, ranked 1..k.

    The limit runs first (a per-partition top-k, then a merge of k rows per
    partition), so the ranking window only ever sees k rows.
    """
    top = totals.orderBy(F.col("total").desc(), F.col("phone").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("phone").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "phone", "total")


def event_day(event_ms: str = "event_ms") -> Column:
    """UTC date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(event_ms) / MS_PER_DAY).cast("int"))


def hour_start(event_ms: str = "event_ms") -> Column:
    """Start of the UTC hour holding epoch milliseconds, as a timestamp."""
    return F.timestamp_millis(F.floor(F.col(event_ms) / MS_PER_HOUR) * MS_PER_HOUR)


def lateness_ms() -> Column:
    """Arrival of the line's file minus its event time, in milliseconds."""
    return F.unix_millis(F.col("arrived_at")) - F.col("event_ms")


def late_lines(valid: DataFrame, late_after_ms: int = 2 * MS_PER_HOUR) -> DataFrame:
    """Per log file: valid lines, lines later than ``late_after_ms`` and the greatest lateness."""
    lag = lateness_ms()
    return valid.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(lag > late_after_ms, 1)).alias("late_lines"),
        F.max(lag).alias("max_lateness_ms"),
    )


def daily_totals(valid: DataFrame) -> DataFrame:
    """Per UTC event day and phone: upload, download, total and line count."""
    out = valid.withColumn("day", event_day()).groupBy("day", "phone").agg(
        checked_sum("upload").alias("upload"),
        checked_sum("download").alias("download"),
        F.count(F.lit(1)).alias("lines"),
    )
    return out.select("day", "phone", "upload", "download", checked_add("upload", "download").alias("total"), "lines")


def hourly_totals(valid: DataFrame) -> DataFrame:
    """Per phone and UTC event hour: upload, download, total and line count."""
    out = valid.withColumn("window_start", hour_start()).groupBy("phone", "window_start").agg(
        checked_sum("upload").alias("upload"),
        checked_sum("download").alias("download"),
        F.count(F.lit(1)).alias("lines"),
    )
    return out.select(
        "phone", "window_start", "upload", "download", checked_add("upload", "download").alias("total"), "lines"
    )


def distinct_phones_per_day(valid: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per UTC event day: exact line count and a mergeable HLL sketch estimate of distinct phones.

    The sketch keeps exact coupons while a day has few phones and switches to
    HLL registers (relative error about 1/sqrt(2^lg_k)) beyond that; only one
    sketch per day and partition crosses the shuffle. Sketches skip empty text,
    so every phone gets a letter in front.
    """
    return valid.withColumn("day", event_day()).groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("p"), "phone"), lg_k)).alias("phones_est"),
    )


def bytes_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per site category: line count and approximate median and 95th percentile of bytes per line."""
    q = F.percentile_approx(checked_add("upload", "download"), [0.5, 0.95], accuracy)
    out = valid.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return out.select("category", "lines", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p95"))


def category_daily(valid: DataFrame) -> DataFrame:
    """Per UTC event day and site category: lines and byte totals."""
    out = valid.withColumn("day", event_day()).groupBy("day", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        checked_sum("upload").alias("upload"),
        checked_sum("download").alias("download"),
    )
    return out.select("day", "category", "lines", "upload", "download",
                      checked_add("upload", "download").alias("total"))


def top_hosts_per_category(valid: DataFrame, k: int = 5) -> DataFrame:
    """Per site category, the k hosts with the most bytes (ties by host in byte order), ranked 1..k.

    Bytes are summed per (category, host) with map-side combining first; the
    ranking window then sees one row per host, and its ``rank <= k`` filter
    becomes a per-partition group limit ahead of the shuffle by category.
    """
    per_host = valid.groupBy("category", "host").agg(
        checked_sum(checked_add("upload", "download")).alias("bytes"), F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("category").orderBy(F.col("bytes").desc(), F.col("host").asc())
    ranked = per_host.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "host", "bytes", "lines")


def quota_crossings(valid: DataFrame, quota: int = 1_000_000) -> DataFrame:
    """Per phone and UTC month, the first event time at which its bytes so far exceeded ``quota``.

    Bytes are summed per instant, then running sums are taken within each hour,
    and each hour starts from the hours before it. A busy phone is thus spread
    over as many tasks as its month has hours, each with one row per instant at most.
    Byte counts may be negative, so every instant is tested, not only the ends of hours.
    """
    hour = F.floor(F.col("event_ms") / MS_PER_HOUR)
    instants = valid.groupBy("phone", F.trunc(event_day(), "month").alias("month"), hour.alias("hour"), "event_ms").agg(
        (wide_sum("upload") + wide_sum("download")).alias("bytes"))
    in_hour = Window.partitionBy("phone", "month", "hour").orderBy("event_ms").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.select("phone", "month", "hour", "event_ms", F.sum("bytes").over(in_hour).alias("so_far"))
    hours = instants.groupBy("phone", "month", "hour").agg(F.sum("bytes").alias("bytes"))
    month = Window.partitionBy("phone", "month")
    before = F.sum("bytes").over(month.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    starts = hours.select("phone", "month", "hour", F.coalesce(before, F.lit(0)).alias("before"),
                          F.sum("bytes").over(month).alias("month_bytes"))
    used = running.join(starts, ["phone", "month", "hour"]).withColumn("used", F.col("before") + F.col("so_far"))
    first = used.where(F.col("used") > quota).groupBy("phone", "month").agg(
        F.min(F.struct("event_ms", "used", "month_bytes")).alias("first"))
    return first.select("phone", "month", F.timestamp_millis("first.event_ms").alias("crossed_at"),
                        in_bigint_range("first.used").alias("used_bytes"), in_bigint_range("first.month_bytes").alias("month_bytes"))


def sessions(valid: DataFrame, gap_ms: int = 30 * 60_000) -> DataFrame:
    """Each phone's traffic grouped into sessions: a line more than ``gap_ms`` after the one before starts a new one.

    Sessions are first found within each hour, then the pieces of neighbouring
    hours are joined up. A busy phone is thus spread over as many tasks as it has
    hours, and the window over a whole phone sees a few rows for each of them.
    """
    def began(previous: Column, start: Column, order) -> Column:
        """Start of the session that a row belongs to, given the end of the row before."""
        new = previous.isNull() | (start - previous > gap_ms)
        return F.max(F.when(new, start)).over(order.rowsBetween(Window.unboundedPreceding, 0))

    ms = F.col("event_ms")
    in_hour = Window.partitionBy("phone", "hour").orderBy("event_ms")
    lines = (valid.select("phone", "host", "upload", "download", "event_ms", F.floor(ms / MS_PER_HOUR).alias("hour"))
             .withColumn("previous", F.lag("event_ms").over(in_hour))
             .withColumn("piece", began(F.col("previous"), ms, in_hour)))
    per_host = lines.groupBy("phone", "piece", "host").agg(
        F.max("event_ms").alias("end"), F.count(F.lit(1)).alias("lines"),
        wide_sum("upload").alias("upload"), wide_sum("download").alias("download"))
    in_phone = Window.partitionBy("phone").orderBy("piece")
    pieces = (per_host.groupBy("phone", "piece").agg(F.max("end").alias("end"))
              .withColumn("previous", F.lag("end").over(in_phone))
              .select("phone", "piece", began(F.col("previous"), F.col("piece"), in_phone).alias("start")))
    out = per_host.join(pieces, ["phone", "piece"]).groupBy("phone", "start").agg(
        F.max("end").alias("end"), F.sum("lines").alias("lines"), F.sum("upload").alias("upload"),
        F.sum("download").alias("download"), F.count_distinct("host").alias("hosts"))
    return out.select("phone", F.timestamp_millis("start").alias("session_start"), F.timestamp_millis("end").alias("session_end"),
                      "lines", in_bigint_range("upload").alias("upload"), in_bigint_range("download").alias("download"), "hosts")
