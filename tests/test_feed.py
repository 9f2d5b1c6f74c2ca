"""Feed jobs checked against DuckDB SQL over the same tables, with stream-equals-batch and restart checks."""


import pytest

from marquee import jobs
from marquee.streaming import feed_jobs as fj
from tests.conftest import assert_same_rows, duckdb_views

CASES = [
    ("parse_rating_feed", fj.PARSE_RATING_FEED_SQL),
    ("rating_feed_rejects", fj.RATING_FEED_REJECTS_SQL),
    ("dedupe_rating_feed", fj.DEDUPE_RATING_FEED_SQL),
    ("stream_archive_by_minute", fj.STREAM_ARCHIVE_BY_MINUTE_SQL),
    ("stream_window_means", fj.STREAM_WINDOW_MEANS_SQL),
    ("stream_window_means_stacked", fj.STREAM_WINDOW_MEANS_STACKED_SQL),
    ("stream_top_rated", fj.STREAM_TOP_RATED_SQL),
    ("stream_top_rated_stacked", fj.STREAM_TOP_RATED_STACKED_SQL),
    ("stream_top_rated_titles", fj.STREAM_TOP_RATED_TITLES_SQL),
    ("stream_top_rated_titles_stacked", fj.STREAM_TOP_RATED_TITLES_STACKED_SQL),
    ("stream_trending_titles", fj.STREAM_TRENDING_TITLES_SQL),
    ("stream_window_unique_titles", fj.STREAM_WINDOW_UNIQUE_TITLES_SQL),
    ("stream_genre_window_stats", fj.STREAM_GENRE_WINDOW_STATS_SQL),
    ("stream_feed_quality_per_minute", fj.STREAM_FEED_QUALITY_PER_MINUTE_SQL),
    ("stream_running_title_totals", fj.STREAM_RUNNING_TITLE_TOTALS_SQL),
    ("stream_unknown_titles", fj.STREAM_UNKNOWN_TITLES_SQL),
    ("merge_feed_into_ratings", fj.MERGE_FEED_INTO_RATINGS_SQL),
]


@pytest.mark.parametrize("base", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, base, name, sql):
    base_dir = request.getfixturevalue(base)
    df = getattr(jobs, name)(spark, base_dir)
    assert_same_rows(df, duckdb_views(base_dir).execute(sql).fetchall())


@pytest.mark.parametrize("name", ["parse_rating_feed", "merge_feed_into_ratings", "approx_feed_heavy_hitters", "stream_window_corrections"])
def test_feed_of_several_part_files(spark, small_dir, tmp_out, name):
    """A table that Spark wrote as a folder gives what the same table in one file gives."""
    for table in ("rating_feed", "feed_log", "title_ratings", "title_basics"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_out}/{table}.parquet")
    want = [tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect()]
    assert want
    assert_same_rows(getattr(jobs, name)(spark, tmp_out), want)


def test_merge_rerun_adds_nothing(spark, small_dir, tmp_out):
    from marquee.streaming import merge

    table = tmp_out + "/ratings"
    first = jobs.merge_feed_into_ratings(spark, small_dir, table_dir=table)
    rows = sorted(first.collect())
    again = jobs.merge_feed_into_ratings(spark, small_dir, table_dir=table)
    assert sorted(again.collect()) == rows
    assert merge.committed_versions(spark, table) == [1]
