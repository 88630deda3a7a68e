"""Rating models: baselines against a plain-Python fit, the factor model against its quality bar,
recommendations against their structural rules."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import recommend as M
from quarry.plans import ratings_jobs, recommend_jobs
from tests import plain_rules as ref


def _complete(folder):
    rows = [ref.parse_fields(r["line"], ref.RATING) for r in ref.rows(folder, "t_rating")]
    return [r for r in rows if r["user_id"] is not None and r["movie_id"] is not None and r["rate"] is not None]


def test_baselines_match_plain_fit(spark, odd_dir):
    rows = _complete(odd_dir)
    mu = sum(r["rate"] for r in rows) / len(rows)
    by_movie, by_user = defaultdict(list), defaultdict(list)
    for r in rows:
        by_movie[r["movie_id"]].append(r)
        by_user[r["user_id"]].append(r)
    bu = defaultdict(float)
    bi = {}
    for _ in range(10):
        bi = {m: sum(r["rate"] - mu - bu[r["user_id"]] for r in rs) / (25 + len(rs)) for m, rs in by_movie.items()}
        bu = defaultdict(float, {u: sum(r["rate"] - mu - bi[r["movie_id"]] for r in rs) / (10 + len(rs))
                                 for u, rs in by_user.items()})
    got = {(r["entity"], r["id"]): (r["bias"], r["n"]) for r in recommend_jobs.rating_baselines(spark, odd_dir).collect()}
    assert ref.close(got[("global", 0)][0], mu) and got[("global", 0)][1] == len(rows)
    assert len(got) == 1 + len(bi) + len(bu)
    for m, b in bi.items():
        assert ref.close(got[("movie", m)][0], b, 1e-7) and got[("movie", m)][1] == len(by_movie[m])
    for u, b in bu.items():
        assert ref.close(got[("user", u)][0], b, 1e-7) and got[("user", u)][1] == len(by_user[u])


@pytest.mark.parametrize("which", ["odd_dir", "sf_dir"])
def test_lowrank_beats_bar(spark, request, which):
    folder = request.getfixturevalue(which)
    pred = recommend_jobs.rating_prediction_lowrank(spark, folder)
    rows = _complete(folder)
    held = [r for r in rows if (r["user_id"] + r["movie_id"]) % 10 == 0]
    train = [r for r in rows if (r["user_id"] + r["movie_id"]) % 10 != 0]
    mu = sum(r["rate"] for r in train) / len(train)
    got = pred.collect()
    assert len(got) == len(held)
    assert all(1 <= r["prediction"] <= 5 for r in got)
    rmse = (sum((r["prediction"] - r["rate"]) ** 2 for r in got) / len(got)) ** 0.5
    base = (sum((mu - r["rate"]) ** 2 for r in held) / len(held)) ** 0.5
    assert rmse <= 1.02 * base


def test_shrinkage_follows_the_signal(spark):
    # Made-up ratings: movies differ by up to 3 stars, users only by a pattern that evens out over movies.
    rows = [(u, m, 1.0 + m % 4 + 0.5 * ((u + m // 4) % 3 - 1)) for u in range(30) for m in range(12)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id int, rate double")
    groups = defaultdict(list)
    for _, m, rate in rows:
        groups[m].append(rate)
    mean = {m: sum(g) / len(g) for m, g in groups.items()}
    within = sum((rate - mean[m]) ** 2 for _, m, rate in rows) / (len(rows) - len(groups))
    overall = sum(mean.values()) / len(mean)
    between = sum((x - overall) ** 2 for x in mean.values()) / (len(mean) - 1) - within / 30
    assert ref.close(M.shrinkage(ratings, "movie_id"), within / between, 1e-9)
    assert M.shrinkage(ratings, "user_id") == float("inf")
    assert M.shrinkage(ratings.limit(0), "user_id") == float("inf")


def test_model_learns_what_there_is_to_learn(spark):
    # Made-up ratings: a movie's and a user's own level plus noise that no model can predict.
    rows = [(u, m, 3.0 + (m % 3 - 1) * 0.8 + (u % 5 - 2) * 0.3 + ((u * 31 + m * 17) % 7 - 3) * 0.1)
            for u in range(40) for m in range(30)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id int, rate double")
    held = (F.col("user_id") + F.col("movie_id")) % 10 == 0
    got = M.fit_factor_model(ratings.where(~held)).predict(ratings.where(held)).collect()
    error = (sum((r["prediction"] - r["rate"]) ** 2 for r in got) / len(got)) ** 0.5
    spread = (sum((3.0 - r["rate"]) ** 2 for r in got) / len(got)) ** 0.5
    assert error < 0.35 * spread


def test_recommendations_rules(spark, odd_dir):
    k = 5
    got = recommend_jobs.user_top_recommendations(spark, odd_dir, k).collect()
    ratings = ratings_jobs.load_ratings(spark, odd_dir)
    users = {r["user_id"] for r in ratings_jobs.load_users(spark, odd_dir).join(ratings.select("user_id"), "user_id",
                                                                                   "left_semi").distinct().collect()}
    movies = {r["movie_id"] for r in ratings_jobs.load_movies(spark, odd_dir).where(F.col("movie_id").isNotNull())
              .select("movie_id").distinct().collect()}
    rated = defaultdict(set)
    for r in ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).collect():
        rated[r["user_id"]].add(r["movie_id"])
    per_user = defaultdict(list)
    for r in got:
        per_user[r["user_id"]].append(r)
    assert set(per_user) == {u for u in users if movies - rated[u]}
    for u, rs in per_user.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, min(k, len(movies - rated[u])) + 1))
        ids = [r["movie_id"] for r in rs]
        assert len(set(ids)) == len(ids) and set(ids) <= movies - rated[u]
        scores = [r["score"] for r in rs]
        assert scores == sorted(scores, reverse=True)


def test_dense_index(spark):
    df = spark.createDataFrame([(v,) for v in [5, 3, 3, 10 ** 12, None, 7]], "x bigint")
    idx = {r["x"]: r["i"] for r in M.dense_index(df, "x", "i", buckets=3).collect()}
    assert set(idx) == {3, 5, 7, 10 ** 12} and sorted(idx.values()) == [0, 1, 2, 3]


def test_holdout_rmse_row(spark, odd_dir):
    r = recommend_jobs.rating_holdout_rmse(spark, odd_dir).first()
    assert r["held_out"] > 0 and r["ratio"] <= 1.02
    assert ref.close(r["ratio"], r["rmse_model"] / r["rmse_mean"])


@pytest.mark.parametrize("piece", [3, 100])
def test_recommendations_equal_a_full_ranking(spark, piece):
    # Made-up factors with many equal scores; user 4 and movie 11 are unknown to the model.
    users = {u: (0.1 * u, [float(u % 2), 1.0]) for u in range(4)}
    movies = {m: (0.5 * (m % 2), [float(m % 3), 0.25]) for m in range(11)}
    model = M.FactorModel(3.0, spark.createDataFrame([(u, *v) for u, v in users.items()], "user_id bigint, b_u double, uf array<float>"),
                          spark.createDataFrame([(m, *v) for m, v in movies.items()], "movie_id int, b_i double, mf array<float>"), 2)
    seen = [(0, 1), (0, 4), (3, 5), (4, 0), (None, 2)]
    got = M.recommend_unrated(model, spark.range(5).withColumnRenamed("id", "user_id"),
                              spark.createDataFrame(seen, "user_id bigint, movie_id int"),
                              spark.createDataFrame([(m,) for m in [*range(12), 3, None]], "movie_id int"), 4, piece)
    for u in range(5):
        bias, factors = users.get(u, (0.0, [0.0, 0.0]))
        score = {m: 3.0 + bias + movies.get(m, (0.0, 0))[0] + sum(a * b for a, b in zip(factors, movies.get(m, (0, [0.0, 0.0]))[1]))
                 for m in range(12) if (u, m) not in seen}
        want = sorted(score, key=lambda m: (-round(score[m], 9), m))[:4]
        assert [r["movie_id"] for r in sorted(got.where(f"user_id = {u}").collect(), key=lambda r: r["rank"])] == want
