"""How late the feed's lines were stored, and what that changed.

``feed_log`` says in which order lines were stored; each of its rows is one delivery of a line.  A line is late if a
line that arrived after it was stored before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.schemas import FEED_LOG
from marquee.streaming import buckets
from marquee.streaming.feed import classify
from marquee.streaming.feed_jobs import PARSE_RATING_FEED_SQL, FeedRun
from marquee.streaming.runner import MergedBatches, emit_windows, emitted_windows

#: Lines are put in stored order within blocks of 2 ** 20 positions; between blocks, only one row for each is.
BLOCK_BITS = 20


def deliveries(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Each delivery in the log with its line; deliveries of unknown lines are left out."""
    return log.join(feed.dropDuplicates(["collector", "seq"]), ["collector", "seq"])


def with_newest_before(rows: DataFrame, earlier: int | None = None) -> DataFrame:
    """Adds ``newest_before``: the latest arrival, in microseconds, at all lower positions, or null.

    ``earlier`` is the latest arrival of rows that were stored before all of these.
    """
    rows = rows.withColumn("block", F.shiftright("position", BLOCK_BITS)).withColumn("arrived", F.unix_micros("received_at"))
    above = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.max("arrived").alias("newest")).select("block", F.max("newest").over(above).alias("carried"))
    inside = Window.partitionBy("block").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("carried", F.max("arrived").over(inside), F.lit(earlier).cast("bigint"))
    return rows.join(blocks, "block").withColumn("newest_before", newest).drop("block", "arrived", "carried")


def collector_lag(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Per collector and minute of arrival: deliveries, late ones, and the greatest lag behind the newest line stored before.

    A watermark as long as the greatest lag of all loses no line.
    """
    lag = F.greatest(F.col("newest_before") - F.unix_micros("received_at"), F.lit(0))
    rows = with_newest_before(deliveries(log, feed)).select("collector", F.date_trunc("minute", "received_at").alias("minute_start"), lag.alias("lag"))
    return rows.groupBy("collector", "minute_start").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("lag") > 0).alias("n_late"),
        (F.max("lag") / 1_000_000).alias("max_lag_seconds"))


def window_corrections(run: FeedRun, feed: DataFrame) -> DataFrame:
    """Ten-minute means per title that late lines changed after the window was published: first and final count and mean.

    ``run`` streams the feed's log, whose files must come in the order of their positions; the run fails if they don't.  A window is published when the
    first line arrives that isn't older than its end.  Each batch writes the means of newly published windows, and
    replaces those of earlier windows that its lines belong to.
    """
    work, spark = run.path("window-corrections"), run.spark

    def per_minute(log: DataFrame, earlier: int | None = None) -> DataFrame:
        return buckets.minute_lateness(classify(with_newest_before(deliveries(log, feed), earlier), ["newest_before"]))

    schema = per_minute(spark.createDataFrame([], FEED_LOG)).schema
    minutes = MergedBatches(spark, f"{work}/minutes", schema, buckets.merge_buckets, by_hour=True)

    def store(log: DataFrame, batch_id: int) -> None:
        earlier = position = None
        if batch_id:
            earlier, position = spark.read.schema("newest long, position long").parquet(f"{work}/seen/batch_id={batch_id - 1}").first()
        first, last = log.agg(F.min("position"), F.max("position")).first()
        if None not in (first, position) and first < position:
            raise ValueError(f"the log's position {first} comes after {position}: its files must be read in order")
        minutes.write(per_minute(log, earlier), batch_id)
        newest = minutes.batch(batch_id).agg(F.max("newest")).first()[0]
        seen = [max((x for x in pair if x is not None), default=None) for pair in ((newest, earlier), (last, position))]
        spark.createDataFrame([seen], "newest long, position long").write.mode("overwrite").parquet(f"{work}/seen/batch_id={batch_id}")
        emit_windows(minutes, work, batch_id, buckets.corrected_means, 10, 0)

    run.start("window-corrections", run.stream(FEED_LOG).writeStream.foreachBatch(store))
    published = emitted_windows(spark, work, buckets.corrected_means(spark.createDataFrame([], schema)).schema)
    return published.where(F.col("final_n") > F.col("first_n"))


# ---- reference SQL (DuckDB dialect) over views named after the tables ----

_DELIVERIES_SQL = "SELECT * FROM feed_log JOIN (SELECT DISTINCT * FROM rating_feed) USING (collector, seq)"

FEED_COLLECTOR_LAG_SQL = f"""
WITH d AS (SELECT *, epoch_us(max(received_at) OVER (ORDER BY position)) - epoch_us(received_at) AS lag FROM ({_DELIVERIES_SQL}))
SELECT collector, date_trunc('minute', received_at) AS minute_start, count(*) AS n_lines, count(*) FILTER (WHERE lag > 0) AS n_late,
       max(lag) / 1e6 AS max_lag_seconds
FROM d GROUP BY ALL
"""

STREAM_WINDOW_CORRECTIONS_SQL = f"""
WITH d AS (SELECT position, collector, seq, received_at FROM ({_DELIVERIES_SQL})),
     e AS (SELECT d.position, v.tconst, v.rating, date_trunc('minute', d.received_at) + to_minutes(k + 1) AS window_end
           FROM d JOIN (SELECT DISTINCT * FROM ({PARSE_RATING_FEED_SQL})) v USING (collector, seq), range(0, 10) AS t(k)),
     p AS (SELECT w.window_end, min(d.position) AS published
           FROM (SELECT DISTINCT window_end FROM e) w JOIN d ON d.received_at >= w.window_end GROUP BY ALL)
SELECT window_end, tconst, count(*) FILTER (WHERE position < published) AS first_n, avg(rating) FILTER (WHERE position < published) AS first_avg,
       count(*) AS final_n, avg(rating) AS final_avg
FROM e JOIN p USING (window_end) GROUP BY ALL HAVING count(*) FILTER (WHERE position > published) > 0
"""
