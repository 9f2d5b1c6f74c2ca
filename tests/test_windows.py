"""Sliding windows built from one-minute buckets equal the same windows computed from raw events."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from marquee.streaming import buckets
from marquee.streaming.feed import read_feed_static, valid_events


def _same(a, b):
    cols = a.columns
    ra = sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in a.select(*cols).collect())
    rb = sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in b.select(*cols).collect())
    return ra == rb


def test_bucket_windows_equal_event_windows(spark, small_dir):
    events = valid_events(read_feed_static(spark, small_dir, "rating_feed.parquet"))
    b = buckets.minute_buckets(events, ["tconst"])
    windows = events.groupBy(F.window("received_at", "10 minutes", "1 minute").alias("w"), "tconst").agg(
        F.count("*").alias("n"), F.sum("rating").alias("s"))
    plain = windows.select(F.col("w.end").alias("window_end"), "tconst", "n", F.col("s") / F.col("n"))
    assert _same(buckets.sliding_means(b, ["tconst"]), plain.toDF("window_end", "tconst", "n_ratings", "avg_rating"))
    # The ten windows that end in the ten minutes up to a time, put together.
    later = windows.select(F.explode(F.sequence(F.lit(0), F.lit(9))).alias("k"), "*").groupBy(
        (F.col("w.end") + F.make_dt_interval(mins=F.col("k"))).alias("window_end"), "tconst")
    stacked = later.agg(F.sum("n").alias("weight_sum"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
    assert _same(buckets.stacked_means(b, ["tconst"]), stacked)


def test_triangular_weights_by_hand(spark):
    # Invented events: one title rated 10 at minute 0 and 2 at minute 5; window ends in minutes.
    rows = [(datetime(2026, 3, 6, 18, 0, 10, tzinfo=timezone.utc), "c", 1, "tt0000001", 10.0),
            (datetime(2026, 3, 6, 18, 5, 0, tzinfo=timezone.utc), "c", 2, "tt0000001", 2.0)]
    events = spark.createDataFrame(rows, "received_at timestamp, collector string, seq long, tconst string, rating double")
    got = {r.window_end.minute + 60 * (r.window_end.hour - 18): (r.weight_sum, r.avg_rating)
           for r in buckets.stacked_means(buckets.minute_buckets(events, ["tconst"]), ["tconst"]).collect()}
    # End 6: ages 5 (minute 0, weight 6) and 0 (minute 5, weight 1): (60 + 2) / 7.
    assert got[6] == (7, 62 / 7)
    # End 11: ages 10 (weight 9) and 5 (weight 6): (90 + 12) / 15.
    assert got[11] == (15, 6.8)
    assert max(got) == 24 and min(got) == 1


def test_labels_and_windows_ignore_session_time_zone(spark, small_dir):
    from marquee.functions.feed import utc_minute_label

    feed = read_feed_static(spark, small_dir, "rating_feed.parquet")
    events = valid_events(feed)

    def snapshot():
        labels = sorted(r[0] for r in feed.select(utc_minute_label("received_at")).distinct().collect())
        ends = sorted(r[0] for r in buckets.sliding_means(buckets.minute_buckets(events, ["tconst"]), ["tconst"])
                      .select(F.unix_seconds("window_end")).distinct().collect())
        return labels, ends

    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        in_other = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert in_utc == in_other
    assert in_utc[0][0].startswith("2026-03-06T18-")


def _made_up_buckets(spark, n=400):
    """Invented ratings of thirty titles in some of sixty minutes; many titles have the same mean."""
    draw = random.Random(7)
    start = datetime(2026, 3, 6, 18, tzinfo=timezone.utc)
    rows = [(start + timedelta(minutes=draw.randrange(60)), f"tt{draw.randrange(30):07}", draw.randint(1, 2)) for _ in range(n)]
    return spark.createDataFrame([(m, t, n, n * draw.choice([4.0, 7.3])) for m, t, n in rows], "minute timestamp, tconst string, n long, s double")


def test_a_bucket_is_sorted_twice_however_long_the_windows_are(spark):
    b = _made_up_buckets(spark)
    assert buckets.spells(b, ["tconst"], 600, n=F.sum("n")).count() <= 2 * b.count()


def test_distinct_titles_of_windows(spark):
    b = _made_up_buckets(spark, 60)
    want = buckets.expand(b, 10).groupBy("window_end").agg(F.sum("n").alias("n_events"), F.count_distinct("tconst").alias("n_titles"))
    assert _same(buckets.sliding_distinct(b), want)


def test_best_titles_of_windows_with_ties(spark):
    b = _made_up_buckets(spark)
    for by in ("avg_rating", "n_ratings"):
        want = buckets.rank_windows(buckets.sliding_means(b, ["tconst"]), 3, by)
        assert _same(buckets.rank_sliding_means(b, 3, by).select(want.columns), want)


def test_best_titles_by_stacked_means_with_ties(spark):
    b = _made_up_buckets(spark)
    want = buckets.rank_windows(buckets.stacked_means(b, ["tconst"]), 3)
    for share in (1, 2, 1000):
        assert _same(buckets.rank_stacked_means(b, 3, share).select(want.columns), want)


def test_means_below_the_least_are_left_out_before_they_are_ranked(spark):
    b = _made_up_buckets(spark)
    means = buckets.stacked_means(b, ["tconst"])
    least = means.select("window_end", F.lit(7.0).alias("least")).distinct()
    assert _same(buckets.stacked_means(b, ["tconst"], least=least), means.where("avg_rating >= 7.0"))


def test_windows_are_made_only_of_titles_with_a_minute_that_reaches_the_least_mean(spark):
    # Made-up means: one title reaches 7 in a minute, one never does; windows that end after 90 minutes have no least mean.
    start = datetime(2026, 3, 6, 18, tzinfo=timezone.utc)
    rows = [(30, "high", 9.0), (31, "high", 1.0), (31, "low", 6.9), (89, "late", 1.0)]
    b = spark.createDataFrame([(start + timedelta(minutes=m), t, 1, s) for m, t, s in rows], "minute timestamp, tconst string, n long, s double")
    least = spark.createDataFrame([(start + timedelta(minutes=m), 7.0) for m in range(91)], "window_end timestamp, least double")
    assert sorted(r.tconst for r in buckets._reaching(b, least, 19).collect()) == ["high", "high", "late"]


def test_lines_numbered_in_a_row_are_counted_together(spark):
    # Made-up lines: 640 numbers in a row, each received twice, and three lines without a number.
    at = datetime(2026, 3, 6, 18, tzinfo=timezone.utc)
    rows = [(at, "c", n, None if n % 2 else "bad_rating") for n in range(640)] * 2 + [(at, "c", None, None)] * 3
    lines = buckets.minute_lines(spark.createDataFrame(rows, "received_at timestamp, collector string, seq long, reason string"))
    assert lines.count() == 11
    got = buckets.minute_quality(lines.unionByName(lines.where("block is not null"))).first()
    assert (got.n_lines, got.n_valid, got.n_rejected, got.n_distinct) == (2563, 1283, 1280, 643)


def test_corrected_means_with_few_rows_for_each_bucket(spark):
    b = _made_up_buckets(spark).withColumn("n_late", F.pmod(F.xxhash64("minute", "tconst"), F.lit(11)))
    on_time = F.col("age") >= F.col("n_late")
    first_n, first_s = F.sum(F.when(on_time, F.col("n"))), F.sum(F.when(on_time, F.col("s")))
    want = buckets.expand(b, 10).groupBy("window_end", "tconst").agg(
        F.coalesce(first_n, F.lit(0)).alias("first_n"), F.coalesce(first_s / first_n, F.lit(-1.0)).alias("first_avg"),
        F.sum("n").alias("final_n"), (F.sum("s") / F.sum("n")).alias("final_avg"))
    assert _same(buckets.corrected_means(b).fillna(-1.0, ["first_avg"]), want)
    assert buckets.spells(b, ["tconst"], 10, late=F.max("n_late")).count() <= 2 * b.count()
