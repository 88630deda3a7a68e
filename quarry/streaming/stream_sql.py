"""SQL (DuckDB dialect) stating what the streaming jobs hold once every input file has been processed.

Each equals the batch result over the whole input, whatever the batch sizes and restarts.
"""

from quarry.plans import cells_sql, index_sql, ratings_sql, traffic_sql

TRAFFIC_TOTALS_STREAM_SQL = traffic_sql.TRAFFIC_TOTALS_CHECKED_SQL

TRAFFIC_HOURLY_STREAM_SQL = f"""
SELECT phone, epoch_ms(event_ms // 3600000 * 3600000) AS window_start, CAST(sum(upload) AS BIGINT) AS upload,
       CAST(sum(download) AS BIGINT) AS download, CAST(sum(upload) + sum(download) AS BIGINT) AS total,
       count(*) AS lines
FROM {traffic_sql.EVENT_VALID_SQL} WHERE epoch_ms(arrived_at) - event_ms <= 172800000 GROUP BY 1, 2"""

RATINGS_RUNNING_AVG_STREAM_SQL = ratings_sql.WITH_TYPED + """
SELECT movie_id, count(*) AS rate_cnt, avg(rate) AS avg_rate FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"""

RATINGS_DAILY_STREAM_SQL = ratings_sql.WITH_TYPED + """
SELECT movie_id, CAST(DATE '1970-01-01' + CAST(floor(times / 86400) AS INTEGER) AS DATE) AS day,
       count(*) AS rate_cnt, avg(rate) AS avg_rate
FROM ratings WHERE movie_id IS NOT NULL AND times IS NOT NULL GROUP BY 1, 2"""

INVERTED_INDEX_INCREMENTAL_SQL = index_sql.TERM_FREQUENCY_SQL

CELLS_UPSERT_STREAM_SQL = cells_sql.CELLS_APPLY_MUTATIONS_SQL
