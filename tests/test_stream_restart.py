"""Feed jobs over several micro-batches and across a stop and restart on the same checkpoint.

The feed is cut into parts in stored order (so the late-stored block crosses part boundaries).  A job runs
on the first parts, stops, and runs again on the same work folder after the remaining parts arrive; the
result must equal the SQL answer over the whole feed: nothing lost, nothing counted twice.
"""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import RATING_FEED
from marquee.__main__ import main
from marquee.streaming import feed, runner
from marquee.streaming import feed_jobs as fj
from marquee.streaming.buckets import merge_buckets
from tests.conftest import assert_same_rows, duckdb_views

PARTS = 4


@pytest.fixture(scope="module")
def feed_parts(small_dir):
    table = pq.read_table(os.path.join(small_dir, "rating_feed.parquet"))
    folder = tempfile.mkdtemp(prefix="marquee-feed-parts-", dir="/tmp")
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def _stage(paths, upto):
    """A folder holding the first `upto` parts (hard links, so later parts can be added)."""
    folder = tempfile.mkdtemp(prefix="marquee-feed-stage-", dir="/tmp")
    for p in paths[:upto]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


def _add(folder, paths, upto):
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


CASES = [
    ("window_means", lambda run, b: fj.window_means(run), fj.STREAM_WINDOW_MEANS_SQL),
    ("stacked_window_means", lambda run, b: fj.stacked_window_means(run), fj.STREAM_WINDOW_MEANS_STACKED_SQL),
    ("top_rated_titles", lambda run, b: fj.top_rated_titles(run, b), fj.STREAM_TOP_RATED_TITLES_SQL),
    ("feed_quality_per_minute", lambda run, b: fj.feed_quality_per_minute(run), fj.STREAM_FEED_QUALITY_PER_MINUTE_SQL),
    ("running_title_totals", lambda run, b: fj.running_title_totals(run), fj.STREAM_RUNNING_TITLE_TOTALS_SQL),
    ("dedupe_feed", lambda run, b: fj.dedupe_feed(run), fj.DEDUPE_RATING_FEED_SQL),
    ("archive_by_minute", lambda run, b: fj.archive_by_minute(run), fj.STREAM_ARCHIVE_BY_MINUTE_SQL),
    ("parse_feed", lambda run, b: fj.parse_feed(run)[0], fj.PARSE_RATING_FEED_SQL),
    ("ingest_feed", lambda run, b: fj.ingest_feed(run), fj.LIVE_FEED_INGEST_SQL),
    ("rating_bursts", lambda run, b: fj.rating_bursts(run), fj.STREAM_RATING_BURSTS_SQL),
    ("ingest_lines", lambda run, b: fj.ingest_lines(run), fj.SOCKET_FEED_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_restart_equals_whole_feed(spark, small_dir, feed_parts, name, job, sql):
    _, paths = feed_parts
    basics = spark.read.parquet(os.path.join(small_dir, "title_basics.parquet"))
    folder = _stage(paths, 2)
    work = tempfile.mkdtemp(prefix="marquee-work-", dir="/tmp")
    job(fj.FeedRun(spark, folder, work, max_files_per_trigger=1), basics).count()
    _add(folder, paths, PARTS)
    result = job(fj.FeedRun(spark, folder, work, max_files_per_trigger=1), basics)
    con = duckdb_views(small_dir)
    con.execute("DROP VIEW rating_feed")
    con.execute(f"CREATE VIEW rating_feed AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    assert_same_rows(result, con.execute(sql).fetchall())


def test_rerun_without_new_input_adds_nothing(spark, small_dir, feed_parts):
    _, paths = feed_parts
    folder = _stage(paths, PARTS)
    work = tempfile.mkdtemp(prefix="marquee-work-", dir="/tmp")
    first = fj.dedupe_feed(fj.FeedRun(spark, folder, work)).count()
    again = fj.dedupe_feed(fj.FeedRun(spark, folder, work)).count()
    assert first == again


@pytest.fixture
def late_feed(spark):
    """Invented lines in three files: the last file holds lines that are hours older than the others, and a copy."""
    folder = tempfile.mkdtemp(prefix="marquee-late-", dir="/tmp")
    start = datetime(2026, 3, 6, 18, 0, tzinfo=timezone.utc)
    line = lambda minutes, seq, title, rating: (start + timedelta(minutes=minutes), "c", seq, f"{title}\t{rating}")
    files = [
        [line(m, m, "tt0000001", m % 10 + 1) for m in range(1, 30)],
        [line(200 + m, 100 + m, "tt0000002", 7) for m in range(30)],
        [line(5, 200, "tt0000003", 9), line(6, 6, "tt0000001", 7), line(-24000, 201, "tt0000004", 3), line(240, 202, "tt0000002", 1)],
    ]
    for i, rows in enumerate(files):
        table = spark.createDataFrame(rows, RATING_FEED).toArrow()
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files are read in this order
    return folder


def _expected(spark, folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW rating_feed AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    con.execute("CREATE TABLE title_basics AS SELECT 'tt0000003' AS tconst, 'Late' AS primaryTitle, 'Drama' AS genres")
    return con.execute(sql).fetchall()


LATE_CASES = [
    *CASES,
    ("top_rated", lambda run, b: fj.top_rated(run), fj.STREAM_TOP_RATED_SQL),
    ("trending_titles", lambda run, b: fj.trending_titles(run), fj.STREAM_TRENDING_TITLES_SQL),
    ("window_unique_titles", lambda run, b: fj.window_unique_titles(run), fj.STREAM_WINDOW_UNIQUE_TITLES_SQL),
    ("genre_window_stats", lambda run, b: fj.genre_window_stats(run, b), fj.STREAM_GENRE_WINDOW_STATS_SQL),
    ("unknown_titles", lambda run, b: fj.unknown_titles(run, b), fj.STREAM_UNKNOWN_TITLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", LATE_CASES, ids=[c[0] for c in LATE_CASES])
def test_lines_count_however_late_they_are_stored(spark, late_feed, name, job, sql):
    basics = spark.createDataFrame([("tt0000003", "Late", "Drama")], "tconst string, primaryTitle string, genres string")
    run = fj.FeedRun(spark, late_feed, tempfile.mkdtemp(prefix="marquee-work-", dir="/tmp"), max_files_per_trigger=1)
    assert_same_rows(job(run, basics), _expected(spark, late_feed, sql))


@pytest.mark.parametrize("name,job,sql", LATE_CASES, ids=[c[0] for c in LATE_CASES])
def test_live_jobs_keep_running_and_mend_windows_that_late_lines_change(spark, late_feed, name, job, sql):
    basics = spark.createDataFrame([("tt0000003", "Late", "Drama")], "tconst string, primaryTitle string, genres string")
    run = fj.FeedRun(spark, late_feed, tempfile.mkdtemp(prefix="marquee-work-", dir="/tmp"), max_files_per_trigger=1,
                     live_trigger="1 second")
    try:
        job(run, basics)
        for query in run.queries.values():  # in the order in which they feed one another
            query.processAllAvailable()
        got = job(run, basics)
        want = _expected(spark, late_feed, sql)
        if "window_end" in got.columns or "minute_start" in got.columns:
            # The newest line is of minute 22:00, so windows that end later are still open.
            last = datetime(2026, 3, 6, 22, 0)
            length = timedelta(minutes="minute_start" in got.columns)
            want = [row for row in want if row[0].replace(tzinfo=None) + length <= last]
        assert_same_rows(got, want)
        assert len(run.queries) == {"ingest_feed": 2, "ingest_lines": 3}.get(name, 1)
    finally:
        run.stop()


def test_old_batches_are_merged(spark, monkeypatch):
    """However many batches there were, each reads a few folders; a batch that runs again counts once."""
    schema = T.StructType([T.StructField("minute", T.TimestampType()), T.StructField("tconst", T.StringType()),
                           T.StructField("n", T.LongType()), T.StructField("s", T.DoubleType())])
    stored = runner.MergedBatches(spark, tempfile.mkdtemp(prefix="marquee-work-", dir="/tmp"), schema, merge_buckets, by_hour=True)
    assert max(len(stored.folders(n)) for n in range(1, 1001)) == 27
    monkeypatch.setattr(runner, "MERGED", 3)
    assert stored.read().count() == 0
    start = datetime(2026, 3, 6, 18, 58, tzinfo=timezone.utc)
    for i in range(11):
        rows = spark.createDataFrame([(start + timedelta(minutes=i % 4), "a", 1, float(i))] * (i != 5), schema).coalesce(1)
        for _ in range(1 + (i % 3 == 0)):
            stored.write(rows, i)
    assert stored.read().agg(F.sum("n"), F.sum("s")).first() == (10, 50)
    assert len(stored.folders(11)) == 3 and stored.read().count() == 4 + 2 and stored.read(9).count() == 4
    assert stored.batch(10).first()["s"] == 10


def test_socket_lines_are_never_copies(spark, monkeypatch):
    """Made-up lines shaped as a socket's: equal ones, even of one moment, all count."""
    folder, at = tempfile.mkdtemp(prefix="marquee-socket-", dir="/tmp"), datetime(2026, 3, 6, 18, 0, tzinfo=timezone.utc)
    for i in range(2):
        rows = [(at, "host:1", None, "tt0000001\t7")] * 3 + [(at, "host:1", None, "")]
        pq.write_table(spark.createDataFrame(rows, "received_at timestamp, collector string, seq long, line string").toArrow(), f"{folder}/part-{i}.parquet")
    monkeypatch.setattr(feed, "read_socket_lines", lambda spark, host, port: feed.read_feed_stream(spark, folder, max_files_per_trigger=1))
    run = lambda: fj.FeedRun(spark, "", tempfile.mkdtemp(prefix="marquee-work-", dir="/tmp"), socket=("host", 1))
    assert fj.dedupe_feed(run()).count() == 8
    assert [r.outcome for r in fj.ingest_feed(run()).orderBy("outcome").collect()] == ["event"] * 6 + ["missing_field"] * 2
    quality = fj.feed_quality_per_minute(run()).first()
    assert (quality.n_lines, quality.n_valid, quality.n_distinct) == (8, 6, 8)
    taken = run()
    assert fj.ingest_lines(taken).count() == 8
    assert spark.read.parquet(taken.path("lines")).select("line_id").distinct().count() == 8
    assert fj.ingest_lines(taken).count() == 8


def test_live_job_from_the_command_line(spark, small_dir, tmp_out):
    main(["stream_running_title_totals", small_dir, "--live", "4", "--updates", "2", "--work", f"{tmp_out}/work", "--out", f"{tmp_out}/totals"])
    assert not spark.streams.active and fj.current_run() is None
    assert_same_rows(spark.read.parquet(f"{tmp_out}/totals"), duckdb_views(small_dir).execute(fj.STREAM_RUNNING_TITLE_TOTALS_SQL).fetchall())
