"""Rules that must hold at their edges: numbers, ids, session settings, iteration caps, schemas and late lines."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators.graph import bfs_distances, connected_components
from marquee.operators.similarity import top_k_jaccard
from marquee.plans.quality import broken_rules, flag_titles
from marquee.streaming import feed_jobs
from marquee.streaming.feed import valid_events

FEED = "received_at timestamp, collector string, seq bigint, line string"


def test_long_ratings_are_numbers_and_infinite_ones_are_not(spark):
    now = datetime(2026, 3, 6, 18)
    lines = ["tt1\t" + "0" * 301 + "7", "tt2\t" + "1" * 305, "tt3\t" + "9" * 400]
    feed = spark.createDataFrame([(now, "c", i, line) for i, line in enumerate(lines)], FEED)
    assert {r.tconst: r.rating for r in valid_events(feed).collect()} == {"tt1": 7.0, "tt2": float("1" * 305)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_similarity_does_not_depend_on_ansi_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        members = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("b", "y")], "group string, member string")
        rows = top_k_jaccard(members).collect()
        assert sorted((r.group, r.other, r.n_shared, r.similarity) for r in rows) == [("a", "b", 2, 1.0), ("b", "a", 2, 1.0)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_unfinished_graph_loops_raise(spark):
    chain = spark.createDataFrame([(f"g{i}", f"m{i + j}") for i in range(8) for j in range(2)], "group string, member string")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_iterations=1)
    with pytest.raises(RuntimeError):
        bfs_distances(chain, spark.createDataFrame([("m0",)], "member string"), max_iterations=3)
    assert bfs_distances(chain, spark.createDataFrame([("m0",)], "member string")).agg(F.max("distance")).first()[0] == 8


def test_size_estimates_stay_bounded_over_many_rounds(spark, capsys):
    chain = spark.createDataFrame([(f"g{i}", f"m{i + j:03}") for i in range(60) for j in range(2)], "group string, member string")
    labels = connected_components(chain)
    assert {r.component for r in labels.collect()} == {"m000"}
    labels.explain("cost")
    out = capsys.readouterr().out
    # Sizes beyond 2 ** 60 bytes are printed in powers of ten.
    assert "sizeInBytes=" in out and "E+" not in out


def test_title_rules_at_line_ends_and_wide_spaces(spark):
    rows = [("tt1234567\n", "a", "Drama", None, None), ("tt1234567", "b", "\u00a0Drama", None, None), ("tt7654321", "c", "Drama", None, None)]
    titles = spark.createDataFrame(rows, "tconst string, primaryTitle string, genres string, startYear int, endYear int")
    assert sorted(map(tuple, broken_rules(flag_titles(titles)).collect())) == [("tt1234567", "bad_genre"), ("tt1234567\n", "bad_id")]


@pytest.mark.parametrize("change", ["type", "missing", "null"])
def test_strict_load_fails(spark, small_dir, tmp_out, change):
    for name in ("title_basics", "title_ratings", "title_principals", "name_basics"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "title_basics":
            df = {"type": df.withColumn("startYear", F.col("startYear").cast("string")), "missing": df.drop("isAdult"),
                  "null": df.withColumn("tconst", F.when(F.col("tconst") > "tt5", F.col("tconst")))}[change]
        df.write.parquet(f"{tmp_out}/{name}.parquet")
    with pytest.raises(Exception, match="title_basics"):
        jobs.table_row_counts(spark, tmp_out).collect()


def test_lines_stored_hours_late_are_kept_and_their_copies_dropped(spark, tmp_out):
    """Each file is a micro-batch of its own; the feed is made up."""
    start = datetime(2026, 3, 6, 18)
    line = lambda hours, seq: (start + timedelta(hours=hours), "c", seq, "tt1\t7")
    for batch in ([line(5, 1), line(5, 2)], [line(9, 3)], [line(0, 4), line(5, 1)], [line(0, 4), line(1, 5)]):
        spark.createDataFrame(batch, FEED).coalesce(1).write.mode("append").parquet(f"{tmp_out}/feed")
    run = feed_jobs.FeedRun(spark, f"{tmp_out}/feed", f"{tmp_out}/work", max_files_per_trigger=1)
    assert sorted(r.seq for r in feed_jobs.dedupe_feed(run).collect()) == [1, 2, 3, 4, 5]
