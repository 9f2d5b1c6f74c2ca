"""How late lines were stored, and the windows they correct: against SQL, at once and over several batches with a stop."""

import os
import tempfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marquee import jobs
from marquee.streaming import lateness
from marquee.streaming.feed_jobs import FeedRun
from tests.conftest import assert_same_rows, duckdb_views

CASES = [
    ("feed_collector_lag", lateness.FEED_COLLECTOR_LAG_SQL),
    ("stream_window_corrections", lateness.STREAM_WINDOW_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("base", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, base, name, sql):
    base_dir = request.getfixturevalue(base)
    assert_same_rows(getattr(jobs, name)(spark, base_dir), duckdb_views(base_dir).execute(sql).fetchall())


def test_corrections_over_batches_with_a_stop(spark, small_dir, tmp_out):
    log = pq.read_table(f"{small_dir}/feed_log.parquet").sort_by("position")
    feed = spark.read.parquet(f"{small_dir}/rating_feed.parquet")
    folder, work, step = tempfile.mkdtemp(prefix="log-", dir=tmp_out), f"{tmp_out}/work", -(-log.num_rows // 4)
    for i in range(4):
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(log.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files are read in this order
        if i % 2:
            result = lateness.window_corrections(FeedRun(spark, folder, work, max_files_per_trigger=1), feed)
    assert_same_rows(result, duckdb_views(small_dir).execute(lateness.STREAM_WINDOW_CORRECTIONS_SQL).fetchall())


def test_log_files_out_of_order_are_refused(spark, small_dir, tmp_out):
    log = pq.read_table(f"{small_dir}/feed_log.parquet").sort_by("position")
    for i, part in enumerate((log.slice(500), log.slice(0, 500))):
        pq.write_table(part, f"{tmp_out}/part-{i}.parquet")
        os.utime(f"{tmp_out}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    run = FeedRun(spark, tmp_out, f"{tmp_out}-work", max_files_per_trigger=1)
    with pytest.raises(StreamingQueryException, match="must be read in order"):
        lateness.window_corrections(run, spark.read.parquet(f"{small_dir}/rating_feed.parquet"))


def test_newest_line_is_carried_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(lateness, "BLOCK_BITS", 1)
    start = datetime(2026, 3, 6, 18)
    minutes = [3, 1, 2, 5, 4, 4, 9]
    rows = spark.createDataFrame([(i, start + timedelta(minutes=m)) for i, m in enumerate(minutes)], "position long, received_at timestamp")
    got = lateness.with_newest_before(rows).selectExpr("position", "(newest_before - unix_micros(received_at)) / 60000000 as behind")
    assert [r.behind for r in got.orderBy("position").collect()] == [None, 2, 1, -2, 1, 1, -4]
