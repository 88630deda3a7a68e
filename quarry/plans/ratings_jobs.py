"""Ratings jobs: each reads the raw ``t_user``, ``t_movie`` and ``t_rating`` line tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import ratings as R
from quarry.session import read_table, work_dir
from quarry.sources import delimited, sinks
from quarry.streaming import changelog


def load_users(spark: SparkSession, input_dir: str) -> DataFrame:
    return delimited.users(read_table(spark, input_dir, "t_user"))


def load_movies(spark: SparkSession, input_dir: str) -> DataFrame:
    return delimited.movies(read_table(spark, input_dir, "t_movie"))


def load_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    return delimited.ratings(read_table(spark, input_dir, "t_rating"))


def register_rating_tables(spark: SparkSession, locations: dict[str, str], database: str = "ratings") -> DataFrame:
    """Declare the text folders of t_user, t_movie and t_rating as external tables; returns their declared columns."""
    delimited.register_text_tables(spark, database, locations)
    return delimited.declared_columns(spark, database, list(locations))


def avg_rating_by_age(spark: SparkSession, input_dir: str, movie: int = 2116) -> DataFrame:
    return R.avg_rating_by_age(load_ratings(spark, input_dir), load_users(spark, input_dir), movie)


def top_rated_by_segment(spark: SparkSession, input_dir: str, sex: str = "M", threshold: int = 50,
                         k: int = 10) -> DataFrame:
    return R.top_rated_by_segment(load_ratings(spark, input_dir), load_users(spark, input_dir),
                                  load_movies(spark, input_dir), sex, threshold, k)


def top_rated_per_age(spark: SparkSession, input_dir: str, k: int = 10, threshold: int = 50) -> DataFrame:
    return R.top_rated_per_age(load_ratings(spark, input_dir), load_users(spark, input_dir), k, threshold)


def top_rater_favourites(spark: SparkSession, input_dir: str, sex: str = "F", k: int = 10) -> DataFrame:
    return R.top_rater_favourites(load_ratings(spark, input_dir), load_users(spark, input_dir),
                                  load_movies(spark, input_dir), sex, k)


def segment_favourites(spark: SparkSession, input_dir: str, sex: str = "F", k: int = 10) -> DataFrame:
    return R.segment_favourites(load_ratings(spark, input_dir), load_users(spark, input_dir),
                                load_movies(spark, input_dir), sex, k)


def most_active_rater(spark: SparkSession, input_dir: str, sex: str = "F") -> DataFrame:
    return R.most_active_rater(load_ratings(spark, input_dir), load_users(spark, input_dir), sex)


def movie_rating_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.movie_rating_stats(load_ratings(spark, input_dir))


def segment_rating_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.segment_rating_gap(load_ratings(spark, input_dir), load_users(spark, input_dir))


def movie_distinct_raters_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.movie_distinct_raters_approx(load_ratings(spark, input_dir))


def movie_rating_median_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.movie_rating_median_approx(load_ratings(spark, input_dir))


def rating_by_movie_age(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.rating_by_movie_age(load_ratings(spark, input_dir), load_users(spark, input_dir))


def ratings_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unusable rating lines with their reason, written to a quarantine table."""
    ratings = delimited.ratings(read_table(spark, input_dir, "t_rating"), keep_line=True)
    out = work_dir(spark, "ratings_orphans")
    sinks.write_table(R.ratings_orphans(ratings, load_users(spark, input_dir), load_movies(spark, input_dir)), out)
    return spark.read.parquet(out)


def upsert_latest_ratings(batch: DataFrame, table: str, batch_no: int) -> DataFrame:
    """Merge one batch of typed ratings into the latest-rating table and return the table's rows.

    A batch writes only the latest rating of the pairs it mentions, in a folder of
    its own; running it again replaces that folder. Readers take each pair's
    latest rating over all batches (``read_latest_ratings``).
    """
    changelog.write_batch(R.latest_ratings(batch), table, batch_no, R.latest_ratings)
    return read_latest_ratings(batch.sparkSession, table)


def read_latest_ratings(spark: SparkSession, table: str) -> DataFrame:
    return R.latest_ratings(changelog.stored_rows(spark, table))


def ratings_upsert_latest(spark: SparkSession, input_dir: str) -> DataFrame:
    return upsert_latest_ratings(load_ratings(spark, input_dir), work_dir(spark, "ratings_upsert_latest"), 0)


def genre_rating_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.genre_rating_stats(load_ratings(spark, input_dir), load_movies(spark, input_dir))


def movie_neighbours(spark: SparkSession, input_dir: str, min_common: int = 20, k: int = 10) -> DataFrame:
    return R.movie_neighbours(R.latest_ratings(load_ratings(spark, input_dir)), min_common, k)


def ratings_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current ratings with user and movie attributes as one table; unusable rating lines go to a quarantine table."""
    lines = delimited.ratings(read_table(spark, input_dir, "t_rating"), keep_line=True)
    users, movies, out = load_users(spark, input_dir), load_movies(spark, input_dir), work_dir(spark, "ratings_warehouse")
    sinks.write_table(R.ratings_orphans(lines, users, movies), f"{out}/quarantine")
    sinks.write_table(R.rating_facts(lines, users, movies), f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings")


def rater_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.rater_retention(load_ratings(spark, input_dir))
