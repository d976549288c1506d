"""Every job with reference SQL, compared with DuckDB over the same tables.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys. Results are compared as multisets of rows.
"""

import pytest

from strata.plans import accounts, cells, corpus, nested, sales, school, weblog, webstat
from tests.oracle import diff, duck

CASES = [
    (corpus.word_count_job, corpus.WORD_COUNT_SQL),
    (corpus.comma_word_count, corpus.COMMA_WORD_COUNT_SQL),
    (corpus.distinct_tokens, corpus.DISTINCT_TOKENS_SQL),
    (corpus.numeric_token_sort, corpus.NUMERIC_TOKEN_SORT_SQL),
    (corpus.inverted_index, corpus.INVERTED_INDEX_SQL),
    (corpus.inverted_index_packed, corpus.INVERTED_INDEX_PACKED_SQL),
    (corpus.small_file_merge, corpus.SMALL_FILE_MERGE_SQL),
    (corpus.merge_then_word_count, corpus.MERGE_THEN_WORD_COUNT_SQL),
    (corpus.merge_then_comma_count, corpus.MERGE_THEN_COMMA_COUNT_SQL),
    (corpus.tokenize_lines, corpus.TOKENIZE_LINES_SQL),
    (corpus.phone_length_buckets, corpus.PHONE_LENGTH_BUCKETS_SQL),
    (corpus.top_words, corpus.TOP_WORDS_SQL),
    (corpus.document_frequency, corpus.DOCUMENT_FREQUENCY_SQL),
    (corpus.lines_with_file_name, corpus.LINES_WITH_FILE_NAME_SQL),
    (corpus.number_pair_records, corpus.NUMBER_PAIR_RECORDS_SQL),
    (corpus.two_field_records, corpus.TWO_FIELD_RECORDS_SQL),
    (sales.province_average, sales.PROVINCE_AVERAGE_SQL),
    (sales.global_max_amount, sales.GLOBAL_MAX_AMOUNT_SQL),
    (sales.province_max, sales.PROVINCE_MAX_SQL),
    (sales.top_cities_by_amount, sales.TOP_CITIES_BY_AMOUNT_SQL),
    (sales.running_province_max, sales.RUNNING_PROVINCE_MAX_SQL),
    (sales.sales_parse_quarantine, sales.SALES_PARSE_QUARANTINE_SQL),
    (sales.province_city_totals, sales.PROVINCE_CITY_TOTALS_SQL),
    (sales.append_text_output, sales.APPEND_TEXT_OUTPUT_SQL),
    (sales.score_ranking, sales.SCORE_RANKING_SQL),
    (school.student_class_join, school.STUDENT_CLASS_JOIN_SQL),
    (school.class_map_join, school.CLASS_MAP_JOIN_SQL),
    (school.class_sizes, school.CLASS_SIZES_SQL),
    (weblog.access_log_to_parquet, weblog.ACCESS_LOG_TO_PARQUET_SQL),
    (weblog.access_log_dedup, weblog.ACCESS_LOG_DEDUP_SQL),
    (weblog.daily_page_views, weblog.DAILY_PAGE_VIEWS_SQL),
    (weblog.top_urls, weblog.TOP_URLS_SQL),
    (weblog.status_counts_per_day, weblog.STATUS_COUNTS_PER_DAY_SQL),
    (weblog.heavy_client_ips, weblog.HEAVY_CLIENT_IPS_SQL),
    (webstat.web_stat_core_filter, webstat.WEB_STAT_CORE_FILTER_SQL),
    (webstat.web_stat_row_count, webstat.WEB_STAT_ROW_COUNT_SQL),
    (webstat.web_stat_daily_usage, webstat.WEB_STAT_DAILY_USAGE_SQL),
    (webstat.union_query_results, webstat.UNION_QUERY_RESULTS_SQL),
    (webstat.usage_sql_report, webstat.USAGE_SQL_REPORT_SQL),
    (accounts.table_publish, accounts.TABLE_PUBLISH_SQL),
    (accounts.keyed_upsert, accounts.KEYED_UPSERT_SQL),
    (accounts.keyed_upsert_columns, accounts.KEYED_UPSERT_COLUMNS_SQL),
    (accounts.keyed_delete_where, accounts.KEYED_DELETE_WHERE_SQL),
    (accounts.apply_account_changes, accounts.APPLY_ACCOUNT_CHANGES_SQL),
    (accounts.daily_account_snapshots, accounts.DAILY_ACCOUNT_SNAPSHOTS_SQL),
    (accounts.salted_row_keys, accounts.SALTED_ROW_KEYS_SQL),
    (accounts.table_to_text, accounts.TABLE_TO_TEXT_SQL),
    (accounts.dataset_copy, accounts.DATASET_COPY_SQL),
    (accounts.account_latest_export, accounts.ACCOUNT_LATEST_EXPORT_SQL),
    (cells.cells_bulk_load, cells.CELLS_BULK_LOAD_SQL),
    (cells.cells_put, cells.CELLS_PUT_SQL),
    (cells.cells_retain_versions, cells.CELLS_RETAIN_VERSIONS_SQL),
    (cells.cells_get, cells.CELLS_GET_SQL),
    (cells.cells_family_map, cells.CELLS_FAMILY_MAP_SQL),
    (cells.cells_range_scan, cells.CELLS_RANGE_SCAN_SQL),
    (cells.cells_chunked_scan, cells.CELLS_CHUNKED_SCAN_SQL),
    (cells.cells_delete_rows, cells.CELLS_DELETE_ROWS_SQL),
    (cells.cells_compaction, cells.CELLS_COMPACTION_SQL),
    (cells.cells_to_wide_rows, cells.CELLS_TO_WIDE_ROWS_SQL),
    (cells.split_points, cells.SPLIT_POINTS_SQL),
    (cells.range_partition, cells.RANGE_PARTITION_SQL),
    (cells.salted_bulk_layout, cells.SALTED_BULK_LAYOUT_SQL),
    (corpus.corpus_keywords, corpus.CORPUS_KEYWORDS_SQL),
    (corpus.word_associations, corpus.WORD_ASSOCIATIONS_SQL),
    (sales.market_daily_report, sales.MARKET_DAILY_REPORT_SQL),
    (weblog.visitor_sessions, weblog.VISITOR_SESSIONS_SQL),
    (weblog.visitor_retention, weblog.VISITOR_RETENTION_SQL),
    (weblog.weblog_city_report, weblog.WEBLOG_CITY_REPORT_SQL),
    (webstat.host_usage_trend, webstat.HOST_USAGE_TREND_SQL),
    (webstat.usage_subtotals, webstat.USAGE_SUBTOTALS_SQL),
    (accounts.account_field_changes, accounts.ACCOUNT_FIELD_CHANGES_SQL),
    (accounts.account_history, accounts.ACCOUNT_HISTORY_SQL),
    (accounts.login_conflicts, accounts.LOGIN_CONFLICTS_SQL),
    (cells.cell_write_audit, cells.CELL_WRITE_AUDIT_SQL),
    (cells.city_index_update, cells.CITY_INDEX_UPDATE_SQL),
    (nested.nested_first_element, nested.NESTED_FIRST_ELEMENT_SQL),
]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck_sf001, job, sql):
    assert diff(job(spark, sf001), duck_sf001, sql) == ""


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, job, sql):
    assert diff(job(spark, odd), duck_odd, sql) == ""


ORDER_SENSITIVE = [
    (sales.score_ranking, sales.SCORE_RANKING_SQL),
    (corpus.distinct_tokens, corpus.DISTINCT_TOKENS_SQL),
    (corpus.numeric_token_sort, corpus.NUMERIC_TOKEN_SORT_SQL),
    (cells.split_points, cells.SPLIT_POINTS_SQL),
    (sales.running_province_max, sales.RUNNING_PROVINCE_MAX_SQL),
    (corpus.top_words, corpus.TOP_WORDS_SQL),
    (weblog.top_urls, weblog.TOP_URLS_SQL),
]


@pytest.mark.parametrize("job,sql", ORDER_SENSITIVE, ids=[c[0].__name__ for c in ORDER_SENSITIVE])
def test_order_sensitive_jobs_at_larger_scale(spark, job, sql):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert diff(job(spark, root), duck(root), sql) == ""
