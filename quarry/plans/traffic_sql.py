"""SQL (DuckDB dialect) stating what the traffic jobs return over ``flow_log``."""

from quarry.functions.numbers import decimal_digit_map

_SRC, _DST = decimal_digit_map()


def _long(expr: str) -> str:
    """Optionally signed decimal digits of any script, by value, within BIGINT."""
    return (f"CASE WHEN regexp_full_match({expr}, '[+-]?\\p{{Nd}}+') "
            f"THEN TRY_CAST(translate({expr}, '{_SRC}', '{_DST}') AS BIGINT) END")


PARSED_SQL = f"""
SELECT file_name, arrived_at, line, f[2] AS phone, f[6] AS category,
       {_long('f[1]')} AS event_ms,
       CASE WHEN n < 10 THEN 'too_few_fields'
            WHEN {_long('f[9]')} IS NULL THEN 'bad_upload'
            WHEN {_long('f[10]')} IS NULL THEN 'bad_download' END AS reason,
       {_long('f[9]')} AS upload, {_long('f[10]')} AS download
FROM (SELECT *, string_split(line, chr(9)) AS f,
             len(string_split(regexp_replace(line, '\\t+$', ''), chr(9))) AS n FROM flow_log)"""

_VALID = f"(SELECT * FROM ({PARSED_SQL}) WHERE reason IS NULL)"
EVENT_VALID_SQL = (f"(SELECT * FROM {_VALID} WHERE event_ms IS NOT NULL "
                   f"AND event_ms BETWEEN -62135596800000 AND 253402300799999)")
_EVENT_VALID = EVENT_VALID_SQL

TRAFFIC_TOTALS_CHECKED_SQL = f"""
SELECT phone, CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download,
       CAST(sum(upload) + sum(download) AS BIGINT) AS total
FROM {_VALID} GROUP BY phone"""


TRAFFIC_BAD_LINES_SQL = f"SELECT file_name, arrived_at, line, reason FROM ({PARSED_SQL}) WHERE reason IS NOT NULL"

TRAFFIC_TOTALS_DEDUP_SQL = f"""
SELECT phone, CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download,
       CAST(sum(upload) + sum(download) AS BIGINT) AS total, count(*) AS lines
FROM (SELECT * FROM ({PARSED_SQL.replace('FROM flow_log', 'FROM (SELECT DISTINCT file_name, arrived_at, line FROM flow_log)')})
      WHERE reason IS NULL)
GROUP BY phone"""

TRAFFIC_LATE_LINES_SQL = f"""
SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE epoch_ms(arrived_at) - event_ms > 7200000) AS late_lines,
       max(epoch_ms(arrived_at) - event_ms) AS max_lateness_ms
FROM {_EVENT_VALID} GROUP BY file_name"""

TRAFFIC_TOP_PHONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, phone) AS INTEGER) AS rank, phone, total
FROM ({TRAFFIC_TOTALS_CHECKED_SQL}) ORDER BY total DESC, phone LIMIT 10"""

TRAFFIC_DAILY_TOTALS_SQL = f"""
SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, phone, CAST(sum(upload) AS BIGINT) AS upload,
       CAST(sum(download) AS BIGINT) AS download, CAST(sum(upload) + sum(download) AS BIGINT) AS total,
       count(*) AS lines
FROM {_EVENT_VALID} GROUP BY 1, 2"""


TRAFFIC_CATEGORY_DAILY_SQL = f"""
SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, category, count(*) AS lines, CAST(sum(upload) AS BIGINT) AS upload,
       CAST(sum(download) AS BIGINT) AS download, CAST(sum(upload) + sum(download) AS BIGINT) AS total
FROM {_EVENT_VALID} GROUP BY 1, 2"""

TRAFFIC_TOP_HOSTS_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, host, bytes, lines FROM (
  SELECT category, host, bytes, lines, row_number() OVER (PARTITION BY category ORDER BY bytes DESC, host) AS rank
  FROM (SELECT category, f_host AS host, CAST(sum(upload + download) AS BIGINT) AS bytes, count(*) AS lines
        FROM (SELECT *, string_split(line, chr(9))[5] AS f_host FROM {_VALID}) GROUP BY category, f_host))
WHERE rank <= 5"""

TRAFFIC_TOTALS_SQL = TRAFFIC_TOTALS_CHECKED_SQL.replace("FROM flow_log)", "FROM flow_log_clean)")

TRAFFIC_QUOTA_CROSSINGS_SQL = f"""
SELECT phone, month, epoch_ms(min(event_ms)) AS crossed_at, CAST(min_by(used, event_ms) AS BIGINT) AS used_bytes,
       CAST(any_value(month_bytes) AS BIGINT) AS month_bytes
FROM (SELECT *, sum(upload + download) OVER (PARTITION BY phone, month ORDER BY event_ms) AS used,
             sum(upload + download) OVER (PARTITION BY phone, month) AS month_bytes
      FROM (SELECT *, CAST(date_trunc('month', epoch_ms(event_ms)) AS DATE) AS month FROM {_EVENT_VALID}))
WHERE used > 1000000 GROUP BY phone, month"""

TRAFFIC_SESSIONS_SQL = f"""
WITH lines AS (SELECT phone, event_ms, upload, download, string_split(line, chr(9))[5] AS host FROM {_EVENT_VALID}),
steps AS (SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY phone ORDER BY event_ms) > 1800000 AS apart FROM lines),
numbered AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY phone ORDER BY event_ms) AS session FROM steps)
SELECT phone, epoch_ms(min(event_ms)) AS session_start, epoch_ms(max(event_ms)) AS session_end, count(*) AS lines,
       CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download, count(DISTINCT host) AS hosts
FROM numbered GROUP BY phone, session"""


def _plain(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


TRAFFIC_WAREHOUSE_SQL = f"""
SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, epoch_ms(event_ms) AS event_time, file_name, phone, f[3] AS device, f[4] AS ip,
       f[5] AS host, category, {_plain('f[7]', 'BIGINT')} AS up_packets, {_plain('f[8]', 'BIGINT')} AS down_packets,
       upload, download, {_plain('f[11]', 'INTEGER')} AS status
FROM (SELECT DISTINCT file_name, line, phone, category, event_ms, upload, download, string_split(line, chr(9)) AS f
      FROM {_EVENT_VALID})"""
