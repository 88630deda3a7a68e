"""Rating models: regularized baselines and a low-rank factor model on top of them.

Baselines (global mean mu, movie bias b_i, user bias b_u) are fitted by
alternating passes, each pass two grouped aggregations. The factor model takes
the baselines' strength from the ratings themselves and adds Spark ML's ALS
fitted to what the baselines leave unexplained, so a prediction is
``mu + b_u + b_i + <user factors, movie factors>``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import discard, materialize

def complete_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with user, movie and rate, rate as a double; repeats count each time."""
    ok = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rate").isNotNull()
    return ratings.where(ok).select("user_id", "movie_id", F.col("rate").cast("double").alias("rate"))


def fit_baselines(ratings: DataFrame, passes: int = 10, movie_reg: float = 25.0,
                  user_reg: float = 10.0) -> tuple[float, int, DataFrame, DataFrame]:
    """Fit mu, b_i and b_u by ``passes`` alternating passes starting from b_u = 0.

    Each pass sets b_i = sum(rate - mu - b_u) / (movie_reg + n_i) over a
    movie's rows, then b_u = sum(rate - mu - b_i) / (user_reg + n_u) over a
    user's rows. Ratings are first summed per user and movie, which leaves a user
    at most one row for each movie. Returns (mu, rows, movie biases, user biases).
    """
    r = materialize(complete_ratings(ratings).groupBy("user_id", "movie_id").agg(
        F.sum("rate").alias("rates"), F.count(F.lit(1)).alias("n")), "rating_sums")
    stats = r.agg((F.sum("rates") / F.sum("n")).alias("mu"), F.sum("n").alias("n")).first()
    if stats["n"] is None:
        empty_m = r.sparkSession.createDataFrame([], "movie_id int, b_i double, n_i bigint")
        empty_u = r.sparkSession.createDataFrame([], "user_id bigint, b_u double, n_u bigint")
        return float("nan"), 0, empty_m, empty_u
    mu, n = float(stats["mu"]), int(stats["n"])
    user_bias = movie_bias = None
    passed = []  # user biases of earlier passes that a plan may still read
    for _ in range(passes):
        with_bu = r.withColumn("b_u", F.lit(0.0)) if user_bias is None else \
            r.join(user_bias.select("user_id", "b_u"), "user_id")
        movie_bias = with_bu.groupBy("movie_id").agg(
            (F.sum(F.col("rates") - F.col("n") * (mu + F.col("b_u"))) / (movie_reg + F.sum("n"))).alias("b_i"),
            F.sum("n").alias("n_i"),
        )
        with_bi = r.join(movie_bias.select("movie_id", "b_i"), "movie_id")
        # Only the user biases are materialized: each pass reads the previous
        # ones, so lineage stays one pass deep.
        user_bias = materialize(with_bi.groupBy("user_id").agg(
            (F.sum(F.col("rates") - F.col("n") * (mu + F.col("b_i"))) / (user_reg + F.sum("n"))).alias("b_u"),
            F.sum("n").alias("n_u"),
        ), "user_bias")
        passed.append(user_bias)
    movie_bias = materialize(movie_bias, "movie_bias")
    for table in [r, *passed[:-1]]:
        discard(table)
    return mu, n, movie_bias, user_bias


def baselines_table(mu: float, n: int, movie_bias: DataFrame, user_bias: DataFrame) -> DataFrame:
    """One row per entity: ('global', 0, mu, rows), ('movie', id, b_i, n_i), ('user', id, b_u, n_u)."""
    spark = movie_bias.sparkSession
    glob = spark.createDataFrame([("global", 0, mu, n)], "entity string, id bigint, bias double, n bigint")
    movies = movie_bias.select(F.lit("movie").alias("entity"), F.col("movie_id").cast("bigint").alias("id"),
                               F.col("b_i").alias("bias"), F.col("n_i").alias("n"))
    users = user_bias.select(F.lit("user").alias("entity"), F.col("user_id").cast("bigint").alias("id"),
                             F.col("b_u").alias("bias"), F.col("n_u").alias("n"))
    return glob.unionByName(movies).unionByName(users)


def dense_index(keys: DataFrame, col: str, out: str, buckets: int = 1024) -> DataFrame:
    """Map distinct values of ``col`` to consecutive ints 0..n-1 without a single-partition step.

    Values are hashed into ``buckets``; per-bucket counts (``buckets`` rows)
    give each bucket an offset, and a row number within the bucket completes
    the index.
    """
    d = keys.select(col).where(F.col(col).isNotNull()).distinct() \
        .withColumn("_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    counts = d.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_b", (F.sum("_c").over(Window.orderBy("_b")) - F.col("_c")).alias("_off"))
    ranked = d.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(col)))
    indexed = ranked.join(F.broadcast(offsets), "_b")
    return indexed.select(col, (F.col("_off") + F.col("_r") - 1).cast("int").alias(out))


class FactorModel:
    """Baselines plus ALS factors of the residuals, keyed by the original ids."""

    def __init__(self, mu: float, users: DataFrame, movies: DataFrame, rank: int):
        self.mu = mu
        self.users = users  # user_id, b_u, uf array<float>
        self.movies = movies  # movie_id, b_i, mf array<float>
        self.rank = rank

    def predict(self, pairs: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
        """Add ``prediction`` to rows with user_id and movie_id; pairs with an unseen user or movie get mu."""
        p = pairs.join(self.users, "user_id", "left").join(self.movies, "movie_id", "left")
        dot = F.aggregate(F.zip_with("uf", "mf", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        raw = F.lit(self.mu) + F.col("b_u") + F.col("b_i") + F.coalesce(dot, F.lit(0.0))
        known = F.col("b_u").isNotNull() & F.col("b_i").isNotNull()
        pred = F.when(known, F.least(F.lit(high), F.greatest(F.lit(low), raw))).otherwise(F.lit(self.mu))
        return p.withColumn("prediction", pred).drop("b_u", "b_i", "uf", "mf")


def shrinkage(ratings: DataFrame, key: str) -> float:
    """How many ratings at the overall mean to add to each ``key``, so that its mean predicts new ratings best.

    This is the variance of ratings within a key over that of the keys' own means
    (one-way analysis of variance). It is infinite where the means differ by no
    more than chance explains: then the key says nothing about a new rating.
    """
    n, total, squares = F.count("rate").alias("n"), F.sum("rate").alias("total"), F.sum(F.col("rate") ** 2).alias("squares")
    s = ratings.groupBy(key).agg(n, total, squares).agg(
        F.count(F.lit(1)).alias("keys"), F.sum("n").alias("n"), F.sum("total").alias("total"),
        F.sum(F.col("n") * F.col("n")).alias("n_squares"), F.sum("squares").alias("squares"),
        F.sum(F.col("total") ** 2 / F.col("n")).alias("explained")).first()
    if s["n"] is None or s["n"] == s["keys"] or s["keys"] < 2:  # no repeated key, or nothing to compare
        return math.inf
    within = (s["squares"] - s["explained"]) / (s["n"] - s["keys"])
    between = (s["explained"] - s["total"] ** 2 / s["n"] - (s["keys"] - 1) * within) / (s["n"] - s["n_squares"] / s["n"])
    return max(within, 0.0) / between if between > 1e-12 else math.inf


def fit_factor_model(ratings: DataFrame, rank: int = 8, max_iter: int = 5, reg: float = 0.5,
                     baseline_passes: int = 5, seed: int = 7) -> FactorModel:
    """Baselines as strong as the ratings justify (see ``shrinkage``), then ALS on the residuals.

    ALS needs int ids, so users are numbered with ``dense_index``.
    """
    r = materialize(complete_ratings(ratings), "complete_ratings")
    mu, _, movie_bias, user_bias = fit_baselines(r, baseline_passes, shrinkage(r, "movie_id"), shrinkage(r, "user_id"))
    users = materialize(user_bias.select("user_id", "b_u").join(dense_index(user_bias, "user_id", "u"), "user_id"),
                        "numbered_users")
    movies = movie_bias.select("movie_id", "b_i")
    resid = materialize(r.join(users, "user_id").join(movies, "movie_id").select(
        "u", "movie_id", (F.col("rate") - mu - F.col("b_u") - F.col("b_i")).alias("resid")), "residuals")
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="u", itemCol="movie_id", ratingCol="resid",
              coldStartStrategy="nan", seed=seed, checkpointInterval=5)
    model = als.fit(resid)
    uf = model.userFactors.select(F.col("id").alias("u"), F.col("features").alias("uf"))
    mf = model.itemFactors.select(F.col("id").alias("movie_id"), F.col("features").alias("mf"))
    fitted = FactorModel(mu, materialize(users.join(uf, "u", "left").drop("u"), "user_factors"),
                         materialize(movies.join(mf, "movie_id", "left"), "movie_factors"), rank)
    for table in (r, users, resid):
        discard(table)
    return fitted


#: Movies that are scored at a time, and users in one matrix product: 128 x 50,000 scores take 51 MB.
CATALOGUE_PIECE, USER_SLICE = 50_000, 128


def _vectors(factors: pd.Series, rank: int) -> np.ndarray:
    zero = np.zeros(rank)
    return np.array([zero if f is None else f for f in factors], dtype=np.float64).reshape(-1, rank)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest finite scores, the smaller id first where scores are equal."""
    found = np.flatnonzero(np.isfinite(scores))
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    return found[np.lexsort((ids[found], -scores[found]))][:k]


def _score_piece(items, mu: float, k: int):
    """Score users against one piece of the catalogue and keep each one's k best unrated movies."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, bias, factors = items.value
        for batch in batches:
            for start in range(0, len(batch), USER_SLICE):
                users = batch.iloc[start: start + USER_SLICE]
                scores = _vectors(users["uf"], factors.shape[1]) @ factors.T + bias + mu
                scores += users["b_u"].fillna(0.0).to_numpy()[:, None]
                best = []
                for row, seen in zip(scores, users["rated"]):
                    if seen is not None:
                        row[np.isin(ids, seen)] = -np.inf
                    best.append(_best(row, ids, k))
                at = np.concatenate(best)
                owner = np.repeat(np.arange(len(users)), [len(b) for b in best])
                yield pd.DataFrame({"user_id": users["user_id"].to_numpy()[owner], "movie_id": ids[at],
                                    "score": scores[owner, at]})
    return run


def recommend_unrated(model: FactorModel, users: DataFrame, ratings: DataFrame, catalogue: DataFrame,
                      k: int = 10, piece: int = CATALOGUE_PIECE) -> DataFrame:
    """Top-k unrated catalogue movies per user by predicted rating; equal scores rank by movie_id.

    The catalogue is taken in pieces of ``piece`` movies. Each is broadcast and
    scored for small slices of users, so a task's memory depends on neither
    side's size, and no user x movie pair becomes a row. The k best of every
    piece are merged at the end.
    """
    spark = users.sparkSession
    known = catalogue.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    movies = materialize(dense_index(known, "movie_id", "place").join(model.movies, "movie_id", "left"), "catalogue")
    rated = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()) \
        .groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))
    readers = materialize(users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
                          .join(rated, "user_id", "left").join(model.users, "user_id", "left"), "readers")
    best = spark.createDataFrame([], "user_id bigint, movie_id int, score double")
    for start in range(0, movies.count(), piece):
        part = movies.where(F.col("place").between(start, start + piece - 1)).toPandas()
        items = spark.sparkContext.broadcast((part["movie_id"].to_numpy(), part["b_i"].fillna(0.0).to_numpy(),
                                              _vectors(part["mf"], model.rank)))
        best = best.union(materialize(readers.mapInPandas(_score_piece(items, model.mu, k), best.schema), "best_of_piece"))
        items.unpersist()
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "movie_id", "score")
