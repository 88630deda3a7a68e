"""SQL (DuckDB dialect) stating what the cell jobs return over ``cell_mutations`` and ``cell_families``."""

from quarry.plans.ratings_sql import USERS_SQL


def _stored(families: str, with_deletes: bool = True) -> str:
    """Every stored version after applying the log with the given family settings."""
    deletes = """
dels AS (SELECT row_key, max(version) AS upto FROM cell_mutations
         WHERE op = 'delete_row' AND row_key IS NOT NULL AND version IS NOT NULL GROUP BY row_key),""" \
        if with_deletes else """
dels AS (SELECT NULL::VARCHAR AS row_key, NULL::BIGINT AS upto WHERE false),"""
    return f"""
WITH fam AS ({families}),
puts AS (SELECT row_key, family, qualifier, value, version FROM cell_mutations
         WHERE op = 'put' AND row_key IS NOT NULL AND version IS NOT NULL AND family IS NOT NULL
           AND qualifier IS NOT NULL AND value IS NOT NULL AND family IN (SELECT family FROM fam)),{deletes}
merged AS (SELECT row_key, family, qualifier, version, max(value) AS value FROM puts
           GROUP BY row_key, family, qualifier, version),
alive AS (SELECT m.* FROM merged m LEFT JOIN dels d ON m.row_key = d.row_key
          WHERE d.upto IS NULL OR m.version > d.upto),
ranked AS (SELECT a.*, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn
           FROM alive a)
SELECT r.row_key, r.family, r.qualifier, r.value, r.version FROM ranked r JOIN fam f ON r.family = f.family
WHERE r.rn <= f.max_versions"""


FAMILIES = "SELECT family, max_versions, compression FROM cell_families"

CELLS_APPLY_MUTATIONS_SQL = _stored(FAMILIES)
CELLS_PUT_SQL = _stored(FAMILIES, with_deletes=False)
CELLS_SET_MAX_VERSIONS_SQL = (
    "SELECT * FROM (" + _stored("SELECT family, CASE WHEN family = 'info' THEN 2147483647 ELSE max_versions END "
                                "AS max_versions, compression FROM cell_families") + ") WHERE family = 'info'")

CELLS_SCAN_SQL = f"""
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS newest
  FROM ({CELLS_APPLY_MUTATIONS_SQL}))
WHERE newest = 1 ORDER BY row_key, family, qualifier"""

CELLS_GET_SQL = f"SELECT * FROM ({CELLS_SCAN_SQL}) WHERE row_key IN ('demo_student', 'no_such_row')"
CELLS_GET_RANGE_SQL = f"SELECT * FROM ({CELLS_SCAN_SQL}) WHERE row_key >= 'demo_student' AND row_key < 'n'"
CELLS_DELETE_ROWS_SQL = f"SELECT * FROM ({CELLS_APPLY_MUTATIONS_SQL}) WHERE row_key <> 'demo_student'"
CELLS_DROP_FAMILY_SQL = f"SELECT * FROM ({CELLS_SCAN_SQL}) WHERE family <> 'notes'"
CELLS_FORMAT_SQL = f"""
SELECT row_key, family, qualifier,
       '行键: ' || row_key || chr(9) || '列簇: ' || family || chr(9) || '列: ' || qualifier || chr(9) || '值: ' || value
       AS line
FROM ({CELLS_SCAN_SQL})"""

CELLS_INVALID_MUTATIONS_SQL = """
SELECT mutation_id, reason FROM (
  SELECT mutation_id, CASE
      WHEN op IS NULL OR op NOT IN ('put', 'delete_row') THEN 'bad_op'
      WHEN row_key IS NULL OR version IS NULL
        OR (op = 'put' AND (family IS NULL OR qualifier IS NULL OR value IS NULL)) THEN 'null_field'
      WHEN op = 'put' AND family NOT IN (SELECT family FROM cell_families) THEN 'undeclared_family'
    END AS reason
  FROM cell_mutations)
WHERE reason IS NOT NULL"""

CELLS_CREATE_TABLE_SQL = FAMILIES
CELLS_ADD_FAMILY_SQL = FAMILIES + " UNION ALL SELECT 'history', 2147483647, 'GZ'"

CELLS_LIFECYCLE_SQL = f"""
WITH scan AS ({CELLS_SCAN_SQL})
SELECT 'scan' AS phase, row_key, family, qualifier, value FROM scan
UNION ALL SELECT 'get', row_key, family, qualifier, value FROM scan WHERE row_key = 'demo_student'
UNION ALL SELECT 'scan_after_delete', row_key, family, qualifier, value FROM scan WHERE row_key <> 'demo_student'"""

CELLS_PUT_ROWS_SQL = f"""
WITH u AS ({USERS_SQL}),
cells AS (
  SELECT CAST(user_id AS VARCHAR) AS row_key, 'sex' AS qualifier, sex AS value FROM u
  UNION ALL SELECT CAST(user_id AS VARCHAR), 'age', CAST(age AS VARCHAR) FROM u
  UNION ALL SELECT CAST(user_id AS VARCHAR), 'occupation', CAST(occupation AS VARCHAR) FROM u
  UNION ALL SELECT CAST(user_id AS VARCHAR), 'zipcode', zipcode FROM u)
SELECT row_key, 'info' AS family, qualifier, max(value) AS value, CAST(0 AS BIGINT) AS version
FROM cells WHERE row_key IS NOT NULL AND value IS NOT NULL GROUP BY row_key, qualifier"""

CELLS_FAMILY_STATS_SQL = f"""
WITH stored AS ({CELLS_APPLY_MUTATIONS_SQL}),
per AS (SELECT family, count(DISTINCT row_key) AS rows, count(DISTINCT (row_key, qualifier)) AS cells,
               count(*) AS versions, CAST(sum(octet_length(encode(value))) AS BIGINT) AS value_bytes
        FROM stored GROUP BY family)
SELECT f.family, f.max_versions, coalesce(p.rows, 0) AS rows, coalesce(p.cells, 0) AS cells,
       coalesce(p.versions, 0) AS versions, coalesce(p.value_bytes, 0) AS value_bytes
FROM cell_families f LEFT JOIN per p ON f.family = p.family"""


def _values_at(time: int) -> str:
    """Newest values of the table made by the mutations with versions up to ``time``."""
    upto = f"(SELECT * FROM cell_mutations WHERE version <= {time})"
    return CELLS_SCAN_SQL.replace("FROM cell_mutations", f"FROM {upto}").replace("ORDER BY row_key, family, qualifier", "")


CELLS_CHANGES_BETWEEN_SQL = f"""
SELECT row_key, family, qualifier,
       CASE WHEN a.value IS NULL THEN 'added' WHEN b.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.value AS old_value, b.value AS new_value
FROM ({_values_at(1648771200000)}) a FULL JOIN ({_values_at(1651363200000)}) b USING (row_key, family, qualifier)
WHERE a.value IS DISTINCT FROM b.value"""

CLASS_SCORE_REPORT_SQL = f"""
WITH newest AS ({CELLS_SCAN_SQL}),
scores AS (SELECT row_key, qualifier AS subject, TRY_CAST(value AS INTEGER) AS score FROM newest
           WHERE family = 'score' AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL)
SELECT c.value AS class, subject, count(*) AS students, avg(score) AS avg_score, max(score) AS top_score,
       arg_min(row_key, (-score, row_key)) AS top_student
FROM scores JOIN newest c USING (row_key) WHERE c.family = 'info' AND c.qualifier = 'class' GROUP BY c.value, subject"""

CELLS_HISTORY_SQL = """
WITH puts AS (SELECT row_key, family, qualifier, version, max(value) AS value FROM cell_mutations
              WHERE op = 'put' AND row_key IS NOT NULL AND version IS NOT NULL AND qualifier IS NOT NULL AND value IS NOT NULL
                AND family IN (SELECT family FROM cell_families WHERE max_versions > 0) GROUP BY ALL),
dels AS (SELECT DISTINCT row_key, version FROM cell_mutations WHERE op = 'delete_row' AND version IS NOT NULL),
-- A delete shows as a NULL value of each cell of its row; at equal versions it wins.
states AS (SELECT row_key, family, qualifier, version, value FROM puts ANTI JOIN dels USING (row_key, version)
           UNION ALL
           SELECT c.row_key, c.family, c.qualifier, d.version, NULL
           FROM (SELECT DISTINCT row_key, family, qualifier FROM puts) c JOIN dels d USING (row_key)),
turns AS (SELECT *, lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS before FROM states),
changes AS (SELECT *, lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS valid_to
            FROM turns WHERE value IS DISTINCT FROM before)
SELECT row_key, family, qualifier, value, version AS valid_from, valid_to FROM changes WHERE value IS NOT NULL"""
