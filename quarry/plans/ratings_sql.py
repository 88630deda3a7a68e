"""SQL (DuckDB dialect) stating what the ratings jobs return.

Each constant reads the raw line tables ``t_user``, ``t_movie`` and
``t_rating`` and applies the same lenient typing as ``quarry.sources.delimited``.
The tests run them with DuckDB and compare with the Spark jobs.
"""

def _int(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def _text(expr: str, n: int | None = None) -> str:
    value = expr if n is None else f"substring({expr}, 1, {n})"
    return f"CASE WHEN {expr} <> '\\N' THEN {value} END"


USERS_SQL = (
    f"SELECT {_int('f[1]', 'BIGINT')} AS user_id, {_text('f[2]', 1)} AS sex, {_int('f[3]', 'TINYINT')} AS age, "
    f"{_int('f[4]', 'TINYINT')} AS occupation, {_text('f[5]', 5)} AS zipcode "
    f"FROM (SELECT string_split(line, '::') AS f FROM t_user)"
)
MOVIES_SQL = (
    f"SELECT {_int('f[1]', 'INTEGER')} AS movie_id, {_text('f[2]', 1024)} AS movie_name, "
    f"{_text('f[3]')} AS movie_type FROM (SELECT string_split(line, '::') AS f FROM t_movie)"
)
RATINGS_SQL = (
    f"SELECT {_int('f[1]', 'BIGINT')} AS user_id, {_int('f[2]', 'INTEGER')} AS movie_id, "
    f"{_int('f[3]', 'TINYINT')} AS rate, {_int('f[4]', 'INTEGER')} AS times, line "
    f"FROM (SELECT string_split(line, '::') AS f, line FROM t_rating)"
)
WITH_TYPED = f"WITH users AS ({USERS_SQL}), movies AS ({MOVIES_SQL}), ratings AS ({RATINGS_SQL}) "
_WITH = WITH_TYPED

LOAD_T_USER_SQL = USERS_SQL
LOAD_T_MOVIE_SQL = MOVIES_SQL
LOAD_T_RATING_SQL = f"SELECT user_id, movie_id, rate, times FROM ({RATINGS_SQL})"

AVG_RATING_BY_AGE_SQL = _WITH + """
SELECT u.age, avg(r.rate) AS avg_rate
FROM ratings r JOIN users u ON r.user_id = u.user_id
WHERE r.movie_id = 2116
GROUP BY u.age ORDER BY u.age NULLS FIRST"""

TOP_RATED_BY_SEGMENT_SQL = _WITH + """
SELECT 'M' AS sex, m.movie_name, s.avg_rate, s.rate_cnt
FROM (SELECT r.movie_id, avg(r.rate) AS avg_rate, count(*) AS rate_cnt
      FROM ratings r JOIN users u ON r.user_id = u.user_id
      WHERE u.sex = 'M' GROUP BY r.movie_id HAVING count(*) > 50) s
JOIN movies m ON s.movie_id = m.movie_id
ORDER BY s.avg_rate DESC NULLS LAST, s.movie_id, m.movie_name LIMIT 10"""

TOP_RATED_PER_AGE_SQL = _WITH + """
SELECT age, CAST(rank AS INTEGER) AS rank, movie_id, avg_rate, rate_cnt FROM (
  SELECT age, movie_id, avg_rate, rate_cnt,
         row_number() OVER (PARTITION BY age ORDER BY avg_rate DESC NULLS LAST, movie_id) AS rank
  FROM (SELECT u.age, r.movie_id, avg(r.rate) AS avg_rate, count(*) AS rate_cnt
        FROM ratings r JOIN users u ON r.user_id = u.user_id
        WHERE r.movie_id IS NOT NULL GROUP BY u.age, r.movie_id HAVING count(*) > 50))
WHERE rank <= 10"""

MOST_ACTIVE_RATER_SQL = _WITH + """
SELECT r.user_id, count(*) AS rate_cnt
FROM ratings r JOIN users u ON r.user_id = u.user_id
WHERE u.sex = 'F' GROUP BY r.user_id ORDER BY rate_cnt DESC, r.user_id LIMIT 1"""

TOP_RATER_FAVOURITES_SQL = _WITH + """,
rater AS (SELECT r.user_id FROM ratings r JOIN users u ON r.user_id = u.user_id
          WHERE u.sex = 'F' GROUP BY r.user_id ORDER BY count(*) DESC, r.user_id LIMIT 1),
picks AS (SELECT r.* FROM ratings r WHERE r.user_id IN (SELECT user_id FROM rater)
          ORDER BY r.rate DESC NULLS LAST, r.movie_id, r.times LIMIT 10)
SELECT m.movie_name, avg(b.rate) AS avg_rate
FROM picks p JOIN ratings b ON p.movie_id = b.movie_id JOIN movies m ON p.movie_id = m.movie_id
GROUP BY m.movie_name"""

SEGMENT_FAVOURITES_SQL = _WITH + """,
picks AS (SELECT r.* FROM ratings r
          WHERE EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id AND u.sex = 'F')
          ORDER BY r.rate DESC NULLS LAST, r.movie_id, r.user_id, r.times LIMIT 10)
SELECT m.movie_name, avg(b.rate) AS avg_rate
FROM picks p JOIN ratings b ON p.movie_id = b.movie_id JOIN movies m ON p.movie_id = m.movie_id
GROUP BY m.movie_name"""

MOVIE_RATING_STATS_SQL = _WITH + """
SELECT movie_id, count(*) AS rate_cnt, avg(rate) AS avg_rate, count(DISTINCT user_id) AS raters
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"""

SEGMENT_RATING_GAP_SQL = _WITH + """
SELECT movie_id, cnt_m, avg_m, cnt_f, avg_f, avg_m - avg_f AS gap FROM (
  SELECT r.movie_id,
         count(*) FILTER (WHERE u.sex = 'M') AS cnt_m, avg(r.rate) FILTER (WHERE u.sex = 'M') AS avg_m,
         count(*) FILTER (WHERE u.sex = 'F') AS cnt_f, avg(r.rate) FILTER (WHERE u.sex = 'F') AS avg_f
  FROM ratings r JOIN users u ON r.user_id = u.user_id
  WHERE r.movie_id IS NOT NULL GROUP BY r.movie_id)
WHERE cnt_m > 0 AND cnt_f > 0"""

RATING_BY_MOVIE_AGE_SQL = _WITH + """
SELECT r.movie_id, u.age, count(*) AS rate_cnt, avg(r.rate) AS avg_rate
FROM ratings r JOIN users u ON r.user_id = u.user_id
WHERE r.movie_id IS NOT NULL GROUP BY r.movie_id, u.age"""

RATINGS_ORPHANS_SQL = _WITH + """
SELECT line, CASE
    WHEN user_id IS NULL OR movie_id IS NULL OR rate IS NULL OR times IS NULL THEN 'bad_field'
    WHEN user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'unknown_user'
    WHEN movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) THEN 'unknown_movie'
  END AS reason
FROM ratings
WHERE user_id IS NULL OR movie_id IS NULL OR rate IS NULL OR times IS NULL
   OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
   OR movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)"""

RATINGS_UPSERT_LATEST_SQL = _WITH + """
SELECT user_id, movie_id, rate, times FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY times DESC, rate DESC NULLS LAST) AS rn
  FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND times IS NOT NULL)
WHERE rn = 1"""



GENRE_RATING_STATS_SQL = _WITH + """,
genres AS (SELECT DISTINCT movie_id, genre FROM (
             SELECT movie_id, unnest(string_split(movie_type, '|')) AS genre FROM movies WHERE movie_id IS NOT NULL)
           WHERE genre <> '')
SELECT g.genre, count(DISTINCT r.movie_id) AS movies, count(*) AS rate_cnt, avg(r.rate) AS avg_rate
FROM ratings r JOIN genres g ON r.movie_id = g.movie_id GROUP BY g.genre"""

MOVIE_NEIGHBOURS_SQL = f"""
WITH rates AS (SELECT * FROM ({RATINGS_UPSERT_LATEST_SQL}) WHERE rate IS NOT NULL),
pairs AS (SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS common, min(a.rate) < max(a.rate) AND min(b.rate) < max(b.rate) AS varied,
                 count(*) * sum(a.rate * b.rate::BIGINT) - sum(a.rate) * sum(b.rate) AS together,
                 sqrt(count(*) * sum(a.rate * a.rate::BIGINT) - sum(a.rate) ** 2)
                 * sqrt(count(*) * sum(b.rate * b.rate::BIGINT) - sum(b.rate) ** 2) AS apart
          FROM rates a JOIN rates b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
alike AS (SELECT *, round(together / apart, 9) AS similarity FROM pairs WHERE common >= 20 AND varied)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, neighbour_id, similarity, common FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, common DESC, neighbour_id) AS rank FROM alike)
WHERE rank <= 10"""

_AGREED = "CASE WHEN count(DISTINCT {0}) = 1 THEN any_value({0}) END AS {0}"
RATINGS_WAREHOUSE_SQL = _WITH + f""",
current AS (SELECT user_id, movie_id, max(struct_pack(times, rate)) AS newest FROM ratings
            WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND times IS NOT NULL AND rate IS NOT NULL GROUP BY ALL),
people AS (SELECT user_id, {', '.join(_AGREED.format(c) for c in ('sex', 'age', 'occupation', 'zipcode'))} FROM users GROUP BY user_id),
films AS (SELECT movie_id, {', '.join(_AGREED.format(c) for c in ('movie_name', 'movie_type'))} FROM movies GROUP BY movie_id)
SELECT user_id, movie_id, newest.rate AS rate, to_timestamp(newest.times) AS rated_at, sex, age, occupation, zipcode, movie_name,
       list_filter(string_split(coalesce(movie_type, ''), '|'), lambda g: g <> '') AS genres
FROM current JOIN people USING (user_id) JOIN films USING (movie_id)"""

RATER_RETENTION_SQL = _WITH + """,
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', epoch_ms(times * 1000::BIGINT)) AS DATE) AS week
          FROM ratings WHERE user_id IS NOT NULL AND times IS NOT NULL),
started AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM started GROUP BY cohort_week),
grid AS (SELECT *, unnest(range((((SELECT max(week) FROM weeks) - cohort_week) // 7) + 1)) AS weeks_later FROM cohorts)
SELECT cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, cohort_users, active_users, active_users / cohort_users AS retention
FROM (SELECT *, (SELECT count(*) FROM weeks w JOIN started s USING (user_id)
                 WHERE s.cohort_week = g.cohort_week AND w.week = g.cohort_week + CAST(7 * weeks_later AS INTEGER)) AS active_users
      FROM grid g)"""
