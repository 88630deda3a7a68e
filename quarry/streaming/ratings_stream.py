"""Streaming rating aggregates over '::'-delimited rating lines as they land.

Per-movie and per-movie-day aggregates are stateful streaming aggregations;
their state is checkpointed with the query and each micro-batch upserts the
keys it changed. No line is too late: the daily job keeps no watermark, so a
line for an old day still updates that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import table_path, work_dir
from quarry.sources import delimited
from quarry.streaming import changelog
from quarry.streaming.runner import file_stream, run_available

RUNNING_SCHEMA = "movie_id int, rate_cnt bigint, avg_rate double"
DAILY_SCHEMA = "movie_id int, day date, rate_cnt bigint, avg_rate double"
SECONDS_PER_DAY = 86_400


def _start(df: DataFrame, table: str, checkpoint: str, keys: list[str]) -> None:
    q = (df.writeStream.outputMode("update").foreachBatch(changelog.update_sink(table, keys))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(q)


def run_running_avg(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    ratings = delimited.ratings(file_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    per_movie = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rate_cnt"), F.avg("rate").alias("avg_rate"))
    _start(per_movie, table, checkpoint, ["movie_id"])


def ratings_running_avg_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    base = work_dir(spark, "ratings_running_avg_stream")
    run_running_avg(spark, table_path(input_dir, "t_rating"), f"{base}/per_movie", f"{base}/_checkpoint")
    return changelog.read_updates(spark, f"{base}/per_movie", ["movie_id"], RUNNING_SCHEMA)


def rating_day():
    """UTC date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col("times") / SECONDS_PER_DAY).cast("int"))


def run_daily(spark: SparkSession, source: str, table: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> None:
    ratings = delimited.ratings(file_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    dated = ratings.where(F.col("movie_id").isNotNull() & F.col("times").isNotNull()).withColumn("day", rating_day())
    daily = dated.groupBy("movie_id", "day").agg(F.count(F.lit(1)).alias("rate_cnt"),
                                                  F.avg("rate").alias("avg_rate"))
    _start(daily, table, checkpoint, ["movie_id", "day"])


def ratings_daily_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    base = work_dir(spark, "ratings_daily_stream")
    run_daily(spark, table_path(input_dir, "t_rating"), f"{base}/daily", f"{base}/_checkpoint")
    return changelog.read_updates(spark, f"{base}/daily", ["movie_id", "day"], DAILY_SCHEMA)
