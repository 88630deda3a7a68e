"""Ratings jobs against plain-Python statements of the rules."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import ratings as R
from quarry.plans import ratings_jobs as J
from quarry.sources import delimited
from tests import plain_rules as ref


@pytest.fixture(scope="module")
def odd(odd_dir):
    users = [ref.parse_fields(r["line"], ref.USER) for r in ref.rows(odd_dir, "t_user")]
    movies = [ref.parse_fields(r["line"], ref.MOVIE) for r in ref.rows(odd_dir, "t_movie")]
    ratings = [dict(ref.parse_fields(r["line"], ref.RATING), line=r["line"]) for r in ref.rows(odd_dir, "t_rating")]
    return users, movies, ratings


def _bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


def test_loaders(spark, odd_dir, odd):
    users, movies, ratings = odd
    assert _bag(J.load_users(spark, odd_dir).collect(), [f[0] for f in ref.USER]) == _bag(users, [f[0] for f in ref.USER])
    assert _bag(J.load_movies(spark, odd_dir).collect(), [f[0] for f in ref.MOVIE]) == _bag(movies, [f[0] for f in ref.MOVIE])
    assert _bag(J.load_ratings(spark, odd_dir).collect(), [f[0] for f in ref.RATING]) == _bag(ratings, [f[0] for f in ref.RATING])


def _pairs(users, ratings):
    by_user = defaultdict(list)
    for u in users:
        if u["user_id"] is not None:
            by_user[u["user_id"]].append(u)
    return [(r, u) for r in ratings for u in by_user.get(r["user_id"], [])]


def test_avg_rating_by_age(spark, odd_dir, odd):
    users, _, ratings = odd
    movie = Counter(r["movie_id"] for r in ratings if r["movie_id"] is not None).most_common(1)[0][0]
    groups = defaultdict(list)
    for r, u in _pairs(users, [r for r in ratings if r["movie_id"] == movie]):
        groups[u["age"]].append(r["rate"])
    got = J.avg_rating_by_age(spark, odd_dir, movie).collect()
    assert [r["age"] for r in got] == sorted(groups, key=lambda a: (a is not None, a or 0))
    for r in got:
        assert ref.close(r["avg_rate"], ref.mean(groups[r["age"]]))


def _segment_stats(users, ratings, sex):
    stats = defaultdict(list)
    for r, u in _pairs(users, ratings):
        if u["sex"] == sex and r["movie_id"] is not None:
            stats[r["movie_id"]].append(r["rate"])
    return stats


def _order_key(avg, movie_id):
    return (avg is None, -(avg or 0), movie_id)


def test_top_rated_by_segment(spark, odd_dir, odd):
    users, movies, ratings = odd
    threshold, k = 30, 10
    stats = _segment_stats(users, ratings, "M")
    titled = []
    for m in movies:
        s = stats.get(m["movie_id"])
        if m["movie_id"] is not None and s and len(s) > threshold:
            titled.append((ref.mean(s), m["movie_id"], m["movie_name"], len(s)))
    titled.sort(key=lambda t: (*_order_key(t[0], t[1]), t[2] or ""))
    got = J.top_rated_by_segment(spark, odd_dir, "M", threshold, k).collect()
    assert len(got) == min(k, len(titled)) and got
    for g, w in zip(got, titled[:k]):
        assert (g["sex"], g["movie_name"], g["rate_cnt"]) == ("M", w[2], w[3]) and ref.close(g["avg_rate"], w[0])


def test_top_rated_per_age(spark, odd_dir, odd):
    users, _, ratings = odd
    threshold, k = 20, 3
    stats = defaultdict(list)
    for r, u in _pairs(users, ratings):
        if r["movie_id"] is not None:
            stats[(u["age"], r["movie_id"])].append(r["rate"])
    per_age = defaultdict(list)
    for (age, m), rates in stats.items():
        if len(rates) > threshold:
            per_age[age].append((ref.mean(rates), m, len(rates)))
    want = {}
    for age, lst in per_age.items():
        lst.sort(key=lambda t: _order_key(t[0], t[1]))
        for i, (a, m, n) in enumerate(lst[:k]):
            want[(age, i + 1)] = (m, n, a)
    got = {(r["age"], r["rank"]): (r["movie_id"], r["rate_cnt"], r["avg_rate"])
           for r in J.top_rated_per_age(spark, odd_dir, k, threshold).collect()}
    assert set(got) == set(want)
    for key, (m, n, a) in want.items():
        assert got[key][:2] == (m, n) and ref.close(got[key][2], a)


def _most_active(users, ratings, sex):
    counts = Counter(r["user_id"] for r, u in _pairs(users, ratings) if u["sex"] == sex)
    return min(counts.items(), key=lambda kv: (-kv[1], kv[0]))


def _title_means(picks, ratings, movies):
    by_movie = defaultdict(list)
    for r in ratings:
        by_movie[r["movie_id"]].append(r["rate"])
    titles = defaultdict(list)
    for p in picks:
        if p["movie_id"] is None:
            continue
        for m in movies:
            if m["movie_id"] == p["movie_id"]:
                titles[m["movie_name"]].extend(by_movie[p["movie_id"]])
    return {t: ref.mean(v) for t, v in titles.items()}


def test_favourites(spark, odd_dir, odd):
    users, movies, ratings = odd
    uid, cnt = _most_active(users, ratings, "F")
    got = J.most_active_rater(spark, odd_dir, "F").collect()
    assert [(r["user_id"], r["rate_cnt"]) for r in got] == [(uid, cnt)]
    own = sorted([r for r in ratings if r["user_id"] == uid],
                 key=lambda r: (r["rate"] is None, -(r["rate"] or 0), r["movie_id"] is not None, r["movie_id"] or 0,
                                r["times"] is not None, r["times"] or 0))
    want = _title_means(own[:10], ratings, movies)
    got = {r["movie_name"]: r["avg_rate"] for r in J.top_rater_favourites(spark, odd_dir, "F", 10).collect()}
    assert set(got) == set(want) and all(ref.close(got[t], want[t]) for t in want)
    f_users = {u["user_id"] for u in users if u["sex"] == "F" and u["user_id"] is not None}
    cands = sorted([r for r in ratings if r["user_id"] in f_users],
                   key=lambda r: (r["rate"] is None, -(r["rate"] or 0), r["movie_id"] is not None, r["movie_id"] or 0,
                                  r["user_id"]))
    want = _title_means(cands[:10], ratings, movies)
    got = {r["movie_name"]: r["avg_rate"] for r in J.segment_favourites(spark, odd_dir, "F", 10).collect()}
    assert set(got) == set(want) and all(ref.close(got[t], want[t]) for t in want)


def test_movie_stats_and_sketches(spark, odd_dir, odd):
    _, _, ratings = odd
    by_movie = defaultdict(list)
    for r in ratings:
        if r["movie_id"] is not None:
            by_movie[r["movie_id"]].append(r)
    stats = {r["movie_id"]: r for r in J.movie_rating_stats(spark, odd_dir).collect()}
    approx = {r["movie_id"]: r for r in J.movie_distinct_raters_approx(spark, odd_dir).collect()}
    med = {r["movie_id"]: r for r in J.movie_rating_median_approx(spark, odd_dir).collect()}
    assert set(stats) == set(by_movie) == set(approx)
    for m, rows in by_movie.items():
        raters = len({r["user_id"] for r in rows if r["user_id"] is not None})
        s = stats[m]
        assert s["rate_cnt"] == len(rows) and s["raters"] == raters
        assert ref.close(s["avg_rate"], ref.mean([r["rate"] for r in rows]))
        a = approx[m]
        assert a["rate_cnt"] == len(rows)
        assert a["raters_est"] == raters if raters < 100 else abs(a["raters_est"] - raters) <= 0.05 * raters
        rates = sorted(r["rate"] for r in rows if r["rate"] is not None)
        if not rates:
            assert m not in med
            continue
        n = len(rates)
        target = math.ceil(n / 2)
        tol = math.floor(0.01 * n)
        positions = [i + 1 for i, v in enumerate(rates) if v == med[m]["median_est"]]
        assert med[m]["rated"] == n and min(abs(p - target) for p in positions) <= tol


def test_segment_gap_and_movie_age(spark, odd_dir, odd):
    users, _, ratings = odd
    groups = defaultdict(lambda: {"M": [], "F": []})
    by_age = defaultdict(list)
    for r, u in _pairs(users, ratings):
        if r["movie_id"] is None:
            continue
        by_age[(r["movie_id"], u["age"])].append(r["rate"])
        if u["sex"] in ("M", "F"):
            groups[r["movie_id"]][u["sex"]].append(r["rate"])
    want = {m: g for m, g in groups.items() if g["M"] and g["F"]}
    got = {r["movie_id"]: r for r in J.segment_rating_gap(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for m, g in want.items():
        r = got[m]
        am, af = ref.mean(g["M"]), ref.mean(g["F"])
        assert (r["cnt_m"], r["cnt_f"]) == (len(g["M"]), len(g["F"]))
        assert ref.close(r["avg_m"], am) and ref.close(r["avg_f"], af)
        assert ref.close(r["gap"], None if am is None or af is None else am - af)
    got = {(r["movie_id"], r["age"]): r for r in J.rating_by_movie_age(spark, odd_dir).collect()}
    assert set(got) == set(by_age)
    for k, rates in by_age.items():
        assert got[k]["rate_cnt"] == len(rates) and ref.close(got[k]["avg_rate"], ref.mean(rates))


def test_orphans(spark, odd_dir, odd):
    users, movies, ratings = odd
    known_u = {u["user_id"] for u in users if u["user_id"] is not None}
    known_m = {m["movie_id"] for m in movies if m["movie_id"] is not None}
    want = Counter()
    for r in ratings:
        if any(r[c] is None for c in ("user_id", "movie_id", "rate", "times")):
            want[(r["line"], "bad_field")] += 1
        elif r["user_id"] not in known_u:
            want[(r["line"], "unknown_user")] += 1
        elif r["movie_id"] not in known_m:
            want[(r["line"], "unknown_movie")] += 1
    got = Counter((r["line"], r["reason"]) for r in J.ratings_orphans(spark, odd_dir).collect())
    assert got == want


def test_upsert_latest_in_batches(spark, odd_dir, odd, tmp_root):
    _, _, ratings = odd
    want = {}
    for r in ratings:
        if r["user_id"] is None or r["movie_id"] is None or r["times"] is None:
            continue
        k = (r["user_id"], r["movie_id"])
        cand = (r["times"], r["rate"] is not None, r["rate"] or 0)
        if k not in want or cand > want[k][0]:
            want[k] = (cand, r["rate"], r["times"])
    typed = J.load_ratings(spark, odd_dir).withColumn("_h", F.abs(F.xxhash64("user_id", "movie_id", "rate")) % 3)
    table = f"{tmp_root}/latest"
    for batch_no, part in enumerate((2, 0, 1)):
        J.upsert_latest_ratings(typed.where(F.col("_h") == part).drop("_h"), table, batch_no)
    J.upsert_latest_ratings(typed.where(F.col("_h") == 1).drop("_h"), table, 2)  # the last batch run again
    got = {(r["user_id"], r["movie_id"]): (r["rate"], r["times"])
           for r in J.read_latest_ratings(spark, table).collect()}
    assert got == {k: (v[1], v[2]) for k, v in want.items()}
    small = typed.where(F.col("times").isNotNull()).limit(1).drop("_h")
    J.upsert_latest_ratings(small, table, 3)  # a small batch writes its own rows alone
    assert spark.read.parquet(f"{table}/batch_id=3").count() <= 1


def test_fixture_queries(spark):
    # Made-up rows in the '::' layout: four users, four movies, ten ratings.
    users = spark.createDataFrame([(s,) for s in ["1::F::25::4::01234", "2::F::35::7::98765-4321", "3::M::25::0::11111",
                                                  "4::M::35::1::22222"]], "line string")
    movies = spark.createDataFrame([(s,) for s in ["10::Alpha::Drama", "20::Beta: Two::Comedy|War", '30::"Gamma"::Drama',
                                                   "40::Delta::Horror"]], "line string")
    ratings = spark.createDataFrame([(s,) for s in ["1::10::5::100", "1::20::4::101", "1::30::4::102", "2::40::5::103",
                                                    "3::10::3::104", "3::20::5::105", "4::10::2::106", "4::20::2::107",
                                                    "4::30::1::108", "9::10::1::109"]], "line string")
    u, m, r = delimited.users(users), delimited.movies(movies), delimited.ratings(ratings)
    assert sorted(x["zipcode"] for x in u.collect()) == ["01234", "11111", "22222", "98765"]
    assert '"Gamma"' in [x["movie_name"] for x in m.collect()]
    assert [(x["age"], x["avg_rate"]) for x in R.avg_rating_by_age(r, u, 10).collect()] == [(25, 4.0), (35, 2.0)]
    top = [(x["sex"], x["movie_name"], x["avg_rate"], x["rate_cnt"]) for x in R.top_rated_by_segment(r, u, m, "M", 1, 2).collect()]
    assert top == [("M", "Beta: Two", 3.5, 2), ("M", "Alpha", 2.5, 2)]
    fav = {x["movie_name"]: x["avg_rate"] for x in R.top_rater_favourites(r, u, m, "F", 2).collect()}
    assert fav.keys() == {"Alpha", "Beta: Two"} and ref.close(fav["Alpha"], 2.75) and ref.close(fav["Beta: Two"], 11 / 3)
    seg = {x["movie_name"]: x["avg_rate"] for x in R.segment_favourites(r, u, m, "F", 2).collect()}
    assert seg == {"Alpha": 2.75, "Delta": 5.0}


def test_neighbours_when_every_user_is_split(spark, monkeypatch):
    # Made-up rates: a few users rated nearly everything.
    monkeypatch.setattr(R, "PAIR_SPLIT", 3)
    r = random.Random(2)
    rates = {(u, m): r.randint(1, 5) for u in range(25) for m in range(12) if r.random() < 0.8} | {(99, 5): None}
    df = spark.createDataFrame([(u, m, x) for (u, m), x in rates.items()], "user_id bigint, movie_id int, rate int")
    want = defaultdict(list)
    for a in range(12):
        for b in range(12):
            both = [(rates[u, a], rates[u, b]) for u in range(25) if (u, a) in rates and (u, b) in rates]
            x, y = zip(*both)
            if a != b and len(both) >= 10 and len(set(x)) > 1 < len(set(y)):
                want[a].append((-round(statistics.correlation(x, y), 9), -len(both), b))
    want = {(a, n + 1, b, -s, -c) for a, found in want.items() for n, (s, c, b) in enumerate(sorted(found)[:4])}
    assert {tuple(x) for x in R.movie_neighbours(df, 10, 4).collect()} == want


def test_sums_of_movie_pairs_are_not_shuffled(spark):
    rates = spark.range(200).selectExpr("id % 20 AS user_id", "CAST(id DIV 20 AS INT) AS movie_id", "CAST(id % 5 AS INT) AS rate")
    sums = R.co_rating_sums(rates)
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.index("HashAggregate") < plan.index("Generate explode") < plan.index("Exchange")
    assert sums.count() == 45 and {r["common"] for r in sums.collect()} == {20}
