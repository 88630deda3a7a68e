"""Model-based rating jobs over the raw rating, user and movie line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import recommend as M
from quarry.plans.ratings_jobs import load_movies, load_ratings, load_users


def rating_baselines(spark: SparkSession, input_dir: str, passes: int = 10) -> DataFrame:
    mu, n, movie_bias, user_bias = M.fit_baselines(load_ratings(spark, input_dir), passes)
    return M.baselines_table(mu, n, movie_bias, user_bias)


def is_held_out():
    """The evaluation split: rows whose user_id + movie_id is a multiple of 10."""
    return (F.col("user_id") + F.col("movie_id")) % 10 == 0


def rating_prediction_lowrank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit on the training split, predict every held-out row (repeats kept)."""
    ratings = M.complete_ratings(load_ratings(spark, input_dir)).withColumn("rate", F.col("rate").cast("tinyint"))
    model = M.fit_factor_model(ratings.where(~is_held_out()))
    held = ratings.where(is_held_out())
    return model.predict(held).select("user_id", "movie_id", "rate", "prediction")


def user_top_recommendations(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    ratings = load_ratings(spark, input_dir)
    users = load_users(spark, input_dir).select("user_id").join(ratings.select("user_id"), "user_id",
                                                             "left_semi")
    model = M.fit_factor_model(ratings)
    return M.recommend_unrated(model, users, ratings, load_movies(spark, input_dir), k)


def rating_holdout_rmse(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row: held-out rows, RMSE of the factor model, RMSE of the training mean, and their ratio."""
    ratings = M.complete_ratings(load_ratings(spark, input_dir))
    train = ratings.where(~is_held_out())
    model = M.fit_factor_model(train)
    mu = train.agg(F.avg("rate")).scalar()
    pred = model.predict(ratings.where(is_held_out()))
    out = pred.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.sqrt(F.avg((F.col("prediction") - F.col("rate")) ** 2)).alias("rmse_model"),
        F.sqrt(F.avg((mu - F.col("rate")) ** 2)).alias("rmse_mean"),
    )
    return out.withColumn("ratio", F.col("rmse_model") / F.col("rmse_mean"))
