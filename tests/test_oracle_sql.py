"""The Spark jobs against SQL statements of the same results, run by DuckDB on the same tables."""

import pytest

from quarry.plans import cells_jobs as K
from quarry.plans import cells_sql as KS
from quarry.plans import index_jobs as X
from quarry.plans import index_sql as XS
from quarry.plans import ratings_jobs as J
from quarry.plans import ratings_sql as S
from quarry.plans import traffic_jobs as T
from quarry.plans import traffic_sql as TS
from quarry.streaming import cells_stream, index_stream, ratings_stream, stream_sql, traffic_stream
from tests.oracle import duck_rows, same_bag

CASES = [
    ("load_t_user", J.load_users, S.LOAD_T_USER_SQL),
    ("load_t_movie", J.load_movies, S.LOAD_T_MOVIE_SQL),
    ("load_t_rating", J.load_ratings, S.LOAD_T_RATING_SQL),
    ("avg_rating_by_age", J.avg_rating_by_age, S.AVG_RATING_BY_AGE_SQL),
    ("top_rated_by_segment", J.top_rated_by_segment, S.TOP_RATED_BY_SEGMENT_SQL),
    ("top_rated_per_age", J.top_rated_per_age, S.TOP_RATED_PER_AGE_SQL),
    ("most_active_rater", J.most_active_rater, S.MOST_ACTIVE_RATER_SQL),
    ("top_rater_favourites", J.top_rater_favourites, S.TOP_RATER_FAVOURITES_SQL),
    ("segment_favourites", J.segment_favourites, S.SEGMENT_FAVOURITES_SQL),
    ("movie_rating_stats", J.movie_rating_stats, S.MOVIE_RATING_STATS_SQL),
    ("segment_rating_gap", J.segment_rating_gap, S.SEGMENT_RATING_GAP_SQL),
    ("rating_by_movie_age", J.rating_by_movie_age, S.RATING_BY_MOVIE_AGE_SQL),
    ("ratings_orphans", J.ratings_orphans, S.RATINGS_ORPHANS_SQL),
    ("ratings_upsert_latest", J.ratings_upsert_latest, S.RATINGS_UPSERT_LATEST_SQL),
    ("traffic_totals_checked", T.traffic_totals_checked, TS.TRAFFIC_TOTALS_CHECKED_SQL),
    ("traffic_bad_lines", T.traffic_bad_lines, TS.TRAFFIC_BAD_LINES_SQL),
    ("traffic_totals_dedup", T.traffic_totals_dedup, TS.TRAFFIC_TOTALS_DEDUP_SQL),
    ("traffic_late_lines", T.traffic_late_lines, TS.TRAFFIC_LATE_LINES_SQL),
    ("traffic_top_phones", T.traffic_top_phones, TS.TRAFFIC_TOP_PHONES_SQL),
    ("traffic_daily_totals", T.traffic_daily_totals, TS.TRAFFIC_DAILY_TOTALS_SQL),
    ("traffic_hourly_stream", traffic_stream.traffic_hourly_stream, stream_sql.TRAFFIC_HOURLY_STREAM_SQL),
    ("traffic_totals_stream", traffic_stream.traffic_totals_stream, stream_sql.TRAFFIC_TOTALS_STREAM_SQL),
    ("term_frequency", X.term_frequency, XS.TERM_FREQUENCY_SQL),
    ("inverted_index_lines", X.inverted_index_lines, XS.INVERTED_INDEX_LINES_SQL),
    ("top_terms_by_document_frequency", X.top_terms_by_document_frequency, XS.TOP_TERMS_BY_DOCUMENT_FREQUENCY_SQL),
    ("tfidf_weights", X.tfidf_weights, XS.TFIDF_WEIGHTS_SQL),
    ("corpus_stats", X.corpus_stats, XS.CORPUS_STATS_SQL),
    ("list_corpus_files", X.list_corpus_files, XS.LIST_CORPUS_FILES_SQL),
    ("cells_apply_mutations", K.cells_apply_mutations, KS.CELLS_APPLY_MUTATIONS_SQL),
    ("cells_upsert_stream", cells_stream.cells_upsert_stream, stream_sql.CELLS_UPSERT_STREAM_SQL),
    ("cells_put", K.cells_put, KS.CELLS_PUT_SQL),
    ("cells_set_max_versions", K.cells_set_max_versions, KS.CELLS_SET_MAX_VERSIONS_SQL),
    ("cells_scan", K.cells_scan, KS.CELLS_SCAN_SQL),
    ("cells_get", K.cells_get, KS.CELLS_GET_SQL),
    ("cells_get_range", K.cells_get_range, KS.CELLS_GET_RANGE_SQL),
    ("cells_delete_rows", K.cells_delete_rows, KS.CELLS_DELETE_ROWS_SQL),
    ("cells_drop_family", K.cells_drop_family, KS.CELLS_DROP_FAMILY_SQL),
    ("cells_format", K.cells_format, KS.CELLS_FORMAT_SQL),
    ("cells_invalid_mutations", K.cells_invalid_mutations, KS.CELLS_INVALID_MUTATIONS_SQL),
    ("cells_create_table", K.cells_create_table, KS.CELLS_CREATE_TABLE_SQL),
    ("cells_add_family", K.cells_add_family, KS.CELLS_ADD_FAMILY_SQL),
    ("cells_lifecycle", K.cells_lifecycle, KS.CELLS_LIFECYCLE_SQL),
    ("cells_put_rows", K.cells_put_rows, KS.CELLS_PUT_ROWS_SQL),
    ("cells_family_stats", K.cells_family_stats, KS.CELLS_FAMILY_STATS_SQL),
    ("ratings_running_avg_stream", ratings_stream.ratings_running_avg_stream, stream_sql.RATINGS_RUNNING_AVG_STREAM_SQL),
    ("ratings_daily_stream", ratings_stream.ratings_daily_stream, stream_sql.RATINGS_DAILY_STREAM_SQL),
    ("inverted_index_incremental", index_stream.inverted_index_incremental, stream_sql.INVERTED_INDEX_INCREMENTAL_SQL),
    ("inverted_index_whole_files", X.inverted_index_whole_files, XS.INVERTED_INDEX_WHOLE_FILES_SQL),
    ("index_lookup_all_terms", X.index_lookup_all_terms, XS.INDEX_LOOKUP_ALL_TERMS_SQL),
    ("genre_rating_stats", J.genre_rating_stats, S.GENRE_RATING_STATS_SQL),
    ("traffic_category_daily", T.traffic_category_daily, TS.TRAFFIC_CATEGORY_DAILY_SQL),
    ("traffic_top_hosts", T.traffic_top_hosts, TS.TRAFFIC_TOP_HOSTS_SQL),
    ("traffic_totals", T.traffic_totals, TS.TRAFFIC_TOTALS_SQL),
    ("traffic_quota_crossings", T.traffic_quota_crossings, TS.TRAFFIC_QUOTA_CROSSINGS_SQL),
    ("movie_neighbours", J.movie_neighbours, S.MOVIE_NEIGHBOURS_SQL),
    ("ratings_warehouse", J.ratings_warehouse, S.RATINGS_WAREHOUSE_SQL),
    ("rater_retention", J.rater_retention, S.RATER_RETENTION_SQL),
    ("index_ranked_search", X.index_ranked_search, XS.INDEX_RANKED_SEARCH_SQL),
    ("cells_changes_between", K.cells_changes_between, KS.CELLS_CHANGES_BETWEEN_SQL),
    ("class_score_report", K.class_score_report, KS.CLASS_SCORE_REPORT_SQL),
    ("traffic_sessions", T.traffic_sessions, TS.TRAFFIC_SESSIONS_SQL),
    ("traffic_warehouse", T.traffic_warehouse, TS.TRAFFIC_WAREHOUSE_SQL),
    ("cells_history", K.cells_history, KS.CELLS_HISTORY_SQL),
]


@pytest.mark.parametrize("which", ["odd_dir", "sf_dir"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    got = job(spark, folder).collect()
    want = duck_rows(folder, sql)
    assert len(got) == len(want[1])
    assert same_bag(got, want), name
