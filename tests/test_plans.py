"""Physical-plan properties: pushed filters, pruned reads, join strategies,
partial aggregation, limited windows, and no Python evaluation."""

import contextlib
import io

import pytest

from strata.plans import cells, corpus, school, weblog, webstat


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_core_filter_is_pushed_and_columns_pruned(spark, sf001):
    p = plan(webstat.web_stat_core_filter(spark, sf001))
    assert "EqualTo(core,35)" in p
    assert "active_visitor" not in p.split("ReadSchema:")[1].splitlines()[0]


def test_small_file_selection_reaches_the_scan(spark, sf001):
    lines = corpus.table(spark, sf001, "doc_lines", ["path", "file_size", "offset", "line"])
    p = plan(corpus.select_small_files(lines))
    assert "LessThan(file_size,2097152)" in p
    assert "StringContains(path,.txt)" in p


def test_class_list_join_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(school.class_map_join(spark, sf001))


def test_first_class_join_is_reduce_side(spark, sf001):
    classes, students = school._school(spark, sf001)
    joined = school.shuffle_lookup_join(students, classes, "class_id", ["class_name"], ["path", "offset"])
    assert "SortMergeJoin" in plan(joined)


def test_word_count_combines_before_shuffle(spark, sf001):
    p = plan(corpus.T.word_count(corpus.table(spark, sf001, "doc_lines", ["line"])))
    assert "partial_count" in p


def test_version_trim_limits_groups_before_shuffle(spark, sf001):
    p = plan(cells.cells_retain_versions(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_log_dedup_uses_hash_aggregation(spark, sf001):
    p = plan(weblog.requests(spark, sf001))
    assert "HashAggregate" in p and "SortAggregate" not in p


@pytest.mark.parametrize("job", [
    corpus.tokenize_lines, corpus.top_words, corpus.inverted_index_packed, weblog.top_urls,
    weblog.daily_page_views, weblog.approx_unique_ips_per_day, cells.cells_compaction,
    cells.cells_to_wide_rows, school.class_sizes,
])
def test_no_python_evaluation(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_key_range_scan_bounds_reach_the_scan(spark, sf001):
    p = plan(cells.cells_range_scan(spark, sf001))
    assert "GreaterThanOrEqual(row_key" in p and "LessThan(row_key" in p


def test_column_lookup_filters_reach_the_scan(spark, sf001):
    p = plan(cells.cells_get(spark, sf001))
    assert "EqualTo(family,info)" in p and "EqualTo(qualifier,name)" in p


def test_bucketed_table_joins_without_shuffle(spark, sf001):
    import uuid

    from strata.operators.tables import publish_table
    from strata.session import new_work_dir

    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{new_work_dir(spark, 'test-buckets')}'")
    rows = spark.read.parquet(f"{sf001}/accounts.parquet")
    publish_table(spark, rows, f"{db}.a", buckets=(8, ["account_id"]))
    publish_table(spark, rows.select("account_id", "info_passwd"), f"{db}.b", buckets=(8, ["account_id"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{db}.a").join(spark.table(f"{db}.b"), "account_id")
        p = plan(joined)
        assert "SortMergeJoin" in p and "Exchange" not in p
        assert joined.count() == rows.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
