"""SQL (DuckDB dialect) stating what the index jobs return over ``corpus_files``."""

DOCS_SQL = """
SELECT regexp_extract(regexp_extract(path, '[^/]*$'), '^[^.]*') AS doc_id, path, content
FROM corpus_files
WHERE NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' OR regexp_extract(path, '[^/]*$') LIKE '.%')
  AND content <> ''"""

# Lines end at LF, CR or CRLF and a final break adds no line; tokens follow Java's split(" ").
TERM_FREQUENCY_SQL = f"""
WITH docs AS ({DOCS_SQL}),
lines AS (SELECT doc_id, unnest(regexp_split_to_array(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''),
                                                      '\\r\\n|\\r|\\n')) AS line FROM docs),
toks AS (SELECT doc_id, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                    ELSE string_split(rtrim(line, ' '), ' ') END) AS term FROM lines)
SELECT term, doc_id, count(*) AS tf FROM toks GROUP BY term, doc_id"""

INVERTED_INDEX_LINES_SQL = f"""
SELECT term, '"' || term || '":{{' || string_agg('(' || doc_id || ',' || tf || ')', ', ' ORDER BY doc_id) || '}}' AS line
FROM ({TERM_FREQUENCY_SQL}) GROUP BY term"""

TOP_TERMS_BY_DOCUMENT_FREQUENCY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY df DESC, cf DESC, term) AS INTEGER) AS rank, term, df, cf FROM (
  SELECT term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS cf FROM ({TERM_FREQUENCY_SQL}) GROUP BY term)
ORDER BY df DESC, cf DESC, term LIMIT 100"""

TFIDF_WEIGHTS_SQL = f"""
WITH tf AS ({TERM_FREQUENCY_SQL}),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT doc_id) AS n FROM ({DOCS_SQL}))
SELECT tf.term, tf.doc_id, tf.tf, df.df, tf.tf * ln(n.n / df.df) AS weight
FROM tf JOIN df USING (term), n"""

CORPUS_STATS_SQL = f"""
WITH docs AS ({DOCS_SQL}),
per_file AS (SELECT doc_id, len(regexp_split_to_array(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''),
                                                      '\\r\\n|\\r|\\n')) AS lines FROM docs),
tf AS ({TERM_FREQUENCY_SQL})
SELECT p.doc_id, p.files, p.lines, coalesce(t.tokens, 0) AS tokens, coalesce(t.terms, 0) AS terms
FROM (SELECT doc_id, count(*) AS files, CAST(sum(lines) AS BIGINT) AS lines FROM per_file GROUP BY doc_id) p
LEFT JOIN (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS tokens, count(*) AS terms FROM tf GROUP BY doc_id) t
USING (doc_id)"""

LIST_CORPUS_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
       regexp_extract(regexp_extract(path, '[^/]*$'), '^[^.]*') AS doc_id, CAST(octet_length(encode(content)) AS BIGINT) AS bytes
FROM corpus_files"""


# Whole-file mode: every LF becomes a space, CR stays, then one split at single spaces.
WHOLE_FILE_TERM_FREQUENCY_SQL = f"""
WITH docs AS ({DOCS_SQL}),
flat AS (SELECT doc_id, replace(content, chr(10), ' ') AS body FROM docs),
toks AS (SELECT doc_id, unnest(CASE WHEN body = '' THEN [''] WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
                                    ELSE string_split(rtrim(body, ' '), ' ') END) AS term FROM flat)
SELECT term, doc_id, count(*) AS tf FROM toks GROUP BY term, doc_id"""

INVERTED_INDEX_WHOLE_FILES_SQL = f"""
SELECT term, '"' || term || '":{{' || string_agg('(' || doc_id || ',' || tf || ')', ', ' ORDER BY doc_id) || '}}' AS line
FROM ({WHOLE_FILE_TERM_FREQUENCY_SQL}) GROUP BY term"""

INDEX_LOOKUP_ALL_TERMS_SQL = f"""
SELECT doc_id, CAST(sum(tf) AS BIGINT) AS hits FROM ({TERM_FREQUENCY_SQL})
WHERE term IN ('xi', 'so', 'velvel') GROUP BY doc_id HAVING count(*) = 3"""

INDEX_RANKED_SEARCH_SQL = f"""
WITH tf AS ({TERM_FREQUENCY_SQL}),
lengths AS (SELECT doc_id, sum(tf) AS len FROM tf GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, avg(len) AS avg_len FROM lengths),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
asked AS (SELECT query, unnest(list_distinct(string_split(query, ' '))) AS term
          FROM (VALUES ('xi so velvel'), ('joko um'), ('yun no_such_term')) q(query)),
scores AS (SELECT query, doc_id, round(sum(ln(1 + (docs - df + 0.5) / (df + 0.5)) * 2.2 * tf
                                           / (tf + 1.2 * (0.25 + 0.75 * len / avg_len))), 9) AS score
           FROM asked JOIN tf USING (term) JOIN df USING (term) JOIN lengths USING (doc_id), corpus GROUP BY query, doc_id)
SELECT query, CAST(rank AS INTEGER) AS rank, doc_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id) AS rank FROM scores) WHERE rank <= 10"""
