"""Relational operators over typed users, movies and ratings.

Inputs are the DataFrames of ``quarry.sources.delimited``: users
``(user_id, sex, age, occupation, zipcode)``, movies ``(movie_id, movie_name,
movie_type)`` and ratings ``(user_id, movie_id, rate, times)``. Joins are equi
joins on non-NULL keys where every matching pair of rows counts, as in SQL.
Limits are deterministic: every ordering ends in a key that breaks ties.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def rater_pairs(ratings: DataFrame, users: DataFrame, user_cols: tuple[str, ...] = ("sex", "age"),
                broadcast_users: bool = False) -> DataFrame:
    """Ratings joined to their users' attributes; unknown users drop out, a repeated user line counts twice.

    The join strategy is left to Spark (a broadcast below its size threshold,
    otherwise a shuffle join with adaptive skew splitting); ``broadcast_users``
    forces the map-side join for callers who know the user table is small.
    """
    u = users.where(F.col("user_id").isNotNull()).select("user_id", *user_cols)
    return ratings.join(F.broadcast(u) if broadcast_users else u, "user_id", "inner")


def avg_rating_by_age(ratings: DataFrame, users: DataFrame, movie: int = 2116) -> DataFrame:
    """Mean rating of one movie per stored age of its raters, ordered by age (NULL first)."""
    one_movie = ratings.where(F.col("movie_id") == movie).select("user_id", "rate")
    pairs = rater_pairs(one_movie, users, ("age",))
    out = pairs.groupBy("age").agg(F.avg("rate").alias("avg_rate"))
    return out.orderBy(F.col("age").asc_nulls_first())


def segment_movie_stats(ratings: DataFrame, users: DataFrame, sex: str, broadcast_users: bool = False) -> DataFrame:
    """Per movie, mean rating and number of rating pairs from users of one sex (compared exactly)."""
    pairs = rater_pairs(ratings.select("user_id", "movie_id", "rate"), users, ("sex",), broadcast_users) \
        .where(F.col("sex") == sex)
    return pairs.groupBy("movie_id").agg(F.avg("rate").alias("avg_rate"), F.count(F.lit(1)).alias("rate_cnt"))


def top_rated_by_segment(ratings: DataFrame, users: DataFrame, movies: DataFrame, sex: str = "M",
                         threshold: int = 50, k: int = 10, broadcast_users: bool = False) -> DataFrame:
    """The k best-rated movies of one sex among movies it rated more than ``threshold`` times.

    Aggregation runs before titles are joined, so the join sees one row per
    qualifying movie; the limit runs after the join, so a movie without a
    title row takes no slot.
    """
    stats = segment_movie_stats(ratings, users, sex, broadcast_users).where(F.col("rate_cnt") > threshold)
    titled = stats.join(movies.select("movie_id", "movie_name"), "movie_id", "inner")
    top = titled.orderBy(F.col("avg_rate").desc_nulls_last(), F.col("movie_id").asc(),
                         F.col("movie_name").asc()).limit(k)
    return top.select(F.lit(sex).alias("sex"), "movie_name", "avg_rate", "rate_cnt")


def top_rated_per_age(ratings: DataFrame, users: DataFrame, k: int = 10, threshold: int = 50) -> DataFrame:
    """For each stored age, the k movies its raters rate highest among those rated more than ``threshold`` times."""
    pairs = rater_pairs(ratings.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id", "rate"),
                        users, ("age",))
    stats = pairs.groupBy("age", "movie_id").agg(F.avg("rate").alias("avg_rate"),
                                                 F.count(F.lit(1)).alias("rate_cnt"))
    stats = stats.where(F.col("rate_cnt") > threshold)
    w = Window.partitionBy("age").orderBy(F.col("avg_rate").desc_nulls_last(), F.col("movie_id").asc())
    ranked = stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("age", F.col("rank").cast("int").alias("rank"), "movie_id", "avg_rate", "rate_cnt")


def most_active_rater(ratings: DataFrame, users: DataFrame, sex: str = "F") -> DataFrame:
    """The user of one sex with the most rating pairs, ties to the smallest user_id; no row if none."""
    pairs = rater_pairs(ratings.select("user_id"), users, ("sex",)).where(F.col("sex") == sex)
    counts = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("rate_cnt"))
    return counts.orderBy(F.col("rate_cnt").desc(), F.col("user_id").asc()).limit(1)


def title_means_of_picks(picks: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating over all raters of each picked movie, grouped by title.

    ``picks`` is at most k rating rows, so it is broadcast: the join to all
    ratings runs map-side and a movie holding many ratings causes no skew. A
    movie picked twice weighs double and titles shared by movies merge.
    """
    picked = F.broadcast(picks.where(F.col("movie_id").isNotNull()).select("movie_id"))
    joined = ratings.select("movie_id", "rate").join(picked, "movie_id", "inner")
    titled = joined.join(movies.select("movie_id", "movie_name"), "movie_id", "inner")
    return titled.groupBy("movie_name").agg(F.avg("rate").alias("avg_rate"))


def top_rater_favourites(ratings: DataFrame, users: DataFrame, movies: DataFrame, sex: str = "F",
                         k: int = 10) -> DataFrame:
    """The most active rater of one sex; that rater's k top-rated movies; each title's mean over all raters."""
    rater = most_active_rater(ratings, users, sex).select("user_id")
    own = ratings.join(F.broadcast(rater), "user_id", "left_semi")
    picks = own.orderBy(F.col("rate").desc_nulls_last(), F.col("movie_id").asc(), F.col("times").asc()).limit(k)
    return title_means_of_picks(picks, ratings, movies)


def segment_favourites(ratings: DataFrame, users: DataFrame, movies: DataFrame, sex: str = "F",
                       k: int = 10) -> DataFrame:
    """The k highest ratings given by anyone of one sex; each picked title's mean over all raters."""
    segment = users.where((F.col("sex") == sex) & F.col("user_id").isNotNull()).select("user_id")
    candidates = ratings.join(segment, "user_id", "left_semi")
    picks = candidates.orderBy(F.col("rate").desc_nulls_last(), F.col("movie_id").asc(), F.col("user_id").asc(),
                               F.col("times").asc()).limit(k)
    return title_means_of_picks(picks, ratings, movies)


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: rating rows, mean of non-NULL rates and distinct non-NULL raters."""
    return ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rate_cnt"),
        F.avg("rate").alias("avg_rate"),
        F.count_distinct("user_id").alias("raters"),
    )


def segment_rating_gap(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per movie rated by both 'M' and 'F' users: counts, means and the gap between the means."""
    pairs = rater_pairs(ratings.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id", "rate"),
                        users, ("sex",)).where(F.col("sex").isin("M", "F"))
    m, f = F.col("sex") == "M", F.col("sex") == "F"
    out = pairs.groupBy("movie_id").agg(
        F.count(F.when(m, 1)).alias("cnt_m"),
        F.avg(F.when(m, F.col("rate"))).alias("avg_m"),
        F.count(F.when(f, 1)).alias("cnt_f"),
        F.avg(F.when(f, F.col("rate"))).alias("avg_f"),
    ).where((F.col("cnt_m") > 0) & (F.col("cnt_f") > 0))
    return out.withColumn("gap", F.col("avg_m") - F.col("avg_f"))


def rating_by_movie_age(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per movie and stored age of its raters: rating pairs and mean rating."""
    pairs = rater_pairs(ratings.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id", "rate"),
                        users, ("age",))
    return pairs.groupBy("movie_id", "age").agg(F.count(F.lit(1)).alias("rate_cnt"),
                                                F.avg("rate").alias("avg_rate"))


def movie_distinct_raters_approx(ratings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per movie: exact rating rows and an HLL sketch estimate of distinct raters.

    Sketches merge across partitions, so a movie holding a large share of all
    ratings sends one sketch per partition through the shuffle, not its raters.
    """
    return ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rate_cnt"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("raters_est"),
    )


def movie_rating_median_approx(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per movie: rows with a rate and an approximate median rate (rank error at most rated/accuracy)."""
    rated = ratings.where(F.col("movie_id").isNotNull() & F.col("rate").isNotNull())
    return rated.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rated"),
        F.percentile_approx("rate", 0.5, accuracy).cast("tinyint").alias("median_est"),
    )


BAD_FIELD, UNKNOWN_USER, UNKNOWN_MOVIE = "bad_field", "unknown_user", "unknown_movie"


def ratings_orphans(ratings_with_line: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating lines that cannot take part in the analysis, with the first reason that applies."""
    known_users = users.where(F.col("user_id").isNotNull()).select("user_id").distinct() \
        .withColumn("_user_known", F.lit(True))
    known_movies = movies.where(F.col("movie_id").isNotNull()).select("movie_id").distinct() \
        .withColumn("_movie_known", F.lit(True))
    r = ratings_with_line.join(known_users, "user_id", "left").join(known_movies, "movie_id", "left")
    bad = F.col("user_id").isNull() | F.col("movie_id").isNull() | F.col("rate").isNull() | F.col("times").isNull()
    reason = (F.when(bad, F.lit(BAD_FIELD))
              .when(F.col("_user_known").isNull(), F.lit(UNKNOWN_USER))
              .when(F.col("_movie_known").isNull(), F.lit(UNKNOWN_MOVIE)))
    return r.select("line", reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): greatest times, then greater rate, a NULL rate losing.

    A struct max is a plain aggregate, so it combines map-side and is
    idempotent: merging the same rows again changes nothing.
    """
    keyed = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("times").isNotNull())
    best = keyed.groupBy("user_id", "movie_id").agg(F.max(F.struct("times", "rate")).alias("b"))
    return best.select("user_id", "movie_id", F.col("b.rate").alias("rate"), F.col("b.times").alias("times"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, genre)`` pairs; genres are the '|'-separated parts of movie_type, empty ones dropped."""
    g = movies.where(F.col("movie_id").isNotNull()).select(
        "movie_id", F.explode(F.split(F.col("movie_type"), r"\|", -1)).alias("genre"))
    return g.where(F.col("genre") != "").distinct()


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: rated movies, rating rows (NULL rates included) and mean of non-NULL rates.

    The genre table has at most one row per movie and genre, so a repeated
    movie line does not count a rating twice; it is catalogue-sized and joins
    map-side when small.
    """
    rated = ratings.where(F.col("movie_id").isNotNull()).select("movie_id", "rate")
    joined = rated.join(movie_genres(movies), "movie_id")
    return joined.groupBy("genre").agg(
        F.count_distinct("movie_id").alias("movies"),
        F.count(F.lit(1)).alias("rate_cnt"),
        F.avg("rate").alias("avg_rate"),
    )


#: Movies of one group; the pairs between two groups are summed in one task.
PAIR_SPLIT = 512


def co_rating_sums(rates: DataFrame) -> DataFrame:
    """Sums over the users who rated both movies, for every pair of movies, once and in either order.

    ``rates`` holds one non-NULL rate per user and movie. Movies are dealt into
    groups, and each user's rates of two groups go to the task of these groups. It
    sums their pairs to the end, so no sums are shuffled, and no task has to build
    all pairs of one user. There are at least two such tasks per core.
    """
    movies = rates.agg(F.count_distinct("movie_id")).first()[0]
    cores = rates.sparkSession.sparkContext.defaultParallelism
    groups = max(math.ceil(movies / PAIR_SPLIT), math.ceil(math.sqrt(4 * cores)))
    of_group = rates.groupBy("user_id", F.pmod(F.xxhash64("movie_id"), F.lit(groups)).cast("int").alias("group")).agg(
        F.collect_list(F.struct("movie_id", "rate")).alias("rates"))
    of_user = of_group.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("group", "rates"))).alias("lists"))
    # The tasks of groups i <= j are numbered row by row: 0, 1 2, 3 4 5, ...
    meet = F.expr("""inline(flatten(transform(lists, (b, n) -> transform(slice(lists, 1, n + 1), a ->
        struct(b.group * (b.group + 1) DIV 2 + a.group AS task, a.group = b.group AS same, a.rates AS first, b.rates AS second)))))""")
    # More partitions than tasks, so that few tasks fall together.
    dealt = of_user.select(meet).repartition(2 * groups * (groups + 1), "task")
    pairs = dealt.select("task", "same", "second", F.explode("first").alias("a")).select("task", "same", "a", F.explode("second").alias("b"))
    pairs = pairs.where("NOT same OR a.movie_id < b.movie_id").selectExpr(
        "task", "a.movie_id AS movie", "b.movie_id AS other", "CAST(a.rate AS BIGINT) AS x", "CAST(b.rate AS BIGINT) AS y")
    return pairs.groupBy("task", "movie", "other").agg(
        F.count(F.lit(1)).alias("common"), *[F.sum(F.expr(e)).alias(name) for name, e in
                                             (("sx", "x"), ("sy", "y"), ("sxx", "x * x"), ("syy", "y * y"), ("sxy", "x * y"))]).drop("task")


def movie_neighbours(latest: DataFrame, min_common: int = 20, k: int = 10) -> DataFrame:
    """For every movie, the k others whose rates correlate most with its own over the users who rated both.

    ``latest`` holds at most one row per user and movie; rows with a NULL rate
    take no part. Pairs with fewer than ``min_common`` users in common, or in
    which either movie has equal rates only, have no similarity. Movies with
    fewer than ``min_common`` rates are left out before pairs are built.
    """
    # Stored, as the rates are read several times.
    rated = materialize(latest.where("rate IS NOT NULL AND user_id IS NOT NULL").select("user_id", "movie_id", "rate"), "latest_rates")
    enough = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_common)
    sums = co_rating_sums(rated.join(enough, "movie_id", "left_semi")).where(F.col("common") >= min_common)
    spread_x, spread_y = F.expr("common * sxx - sx * sx"), F.expr("common * syy - sy * sy")
    alike = sums.where((spread_x > 0) & (spread_y > 0)).select(
        "movie", "other", "common",
        F.round(F.expr("common * sxy - sx * sy") / (F.sqrt(spread_x) * F.sqrt(spread_y)), 9).alias("similarity"))
    both_ways = F.explode(F.array(F.struct(F.col("movie").alias("movie_id"), F.col("other").alias("neighbour_id")),
                                  F.struct(F.col("other").alias("movie_id"), F.col("movie").alias("neighbour_id"))))
    rows = alike.select(both_ways.alias("pair"), "similarity", "common").select("pair.*", "similarity", "common")
    best = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.desc("common"), "neighbour_id")
    ranked = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("movie_id", "rank", "neighbour_id", "similarity", "common")


def agreed(column: str):
    """The only distinct non-NULL value of a group's column, or NULL if there is none or several."""
    return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)


def rating_facts(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """The current rating of every known user and movie with the attributes of both.

    Rows with an unreadable field or without a user or movie row are left out
    (``ratings_orphans`` lists them). Repeated user or movie rows give an attribute
    only where they agree.
    """
    people = users.where("user_id IS NOT NULL").groupBy("user_id").agg(
        *[agreed(c) for c in ("sex", "age", "occupation", "zipcode")])
    films = movies.where("movie_id IS NOT NULL").groupBy("movie_id").agg(agreed("movie_name"), agreed("movie_type"))
    genres = F.filter(F.coalesce(F.split("movie_type", r"\|", -1), F.array().cast("array<string>")), lambda g: g != "")
    current = latest_ratings(ratings.where("rate IS NOT NULL"))
    return current.join(people, "user_id").join(films, "movie_id").select(
        "user_id", "movie_id", "rate", F.timestamp_seconds("times").alias("rated_at"),
        "sex", "age", "occupation", "zipcode", "movie_name", genres.alias("genres"))


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Per week in which users first rated and each week since: how many of them rated in it.

    Weeks start on Monday, UTC. Every cohort has a row for each week up to the
    latest one with any rating. Rows without a user or a time are left out.
    """
    day = F.floor(F.col("times") / 86_400)
    monday = F.floor((day + 3) / 7) * 7 - 3  # day 0, 1970-01-01, was a Thursday
    weeks = ratings.where("user_id IS NOT NULL AND times IS NOT NULL").select(
        "user_id", monday.cast("int").alias("week")).distinct()
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort"))
    active = weeks.join(first, "user_id").groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active_users"))
    last = weeks.agg(F.max("week")).scalar()
    cohorts = active.where("week = cohort").select("cohort", F.col("active_users").alias("cohort_users"))
    grid = cohorts.select("*", F.explode(F.sequence("cohort", last, F.lit(7))).alias("week"))
    out = grid.join(active, ["cohort", "week"], "left").fillna(0, ["active_users"])
    return out.select(F.date_from_unix_date("cohort").alias("cohort_week"),
                      ((F.col("week") - F.col("cohort")) / 7).cast("int").alias("weeks_later"),
                      "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))
