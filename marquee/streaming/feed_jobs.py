"""Feed jobs: each runs one Structured Streaming query over the feed files and returns its output read back.

A job reads the stored input to its end, in batches of a bounded size, with its checkpoint in the run's work folder.
A rerun with the same work folder goes on from the checkpoint: files already processed are skipped, and what earlier
batches wrote counts along with the new ones.  Every line counts, however late it is stored.

With ``live_trigger`` a job's query keeps running instead.  The job then returns what is there so far; call it again,
with the same run, to read what has come since.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.functions.feed import utc_minute_label
from marquee.functions.text import list_elements
from marquee.schemas import RATING_FEED
from marquee.sources.files import path_exists
from marquee.streaming import buckets
from marquee.streaming import feed as feedmod
from marquee.streaming.runner import MergedBatches, emit_windows, emitted_windows, read_batches

#: Text files that a batch writes for one minute, at most.
FILES_A_MINUTE = 4
#: Lines of a feed that numbers none, as :func:`store_lines` keeps them.
STORED_LINES = T.StructType([*RATING_FEED.fields, T.StructField("line_id", T.StringType())])

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
IN_HEAP_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    De-duplication keeps the key of every line; the default provider holds all of them, for several versions, on
    the JVM heap.  RocksDB keeps them off-heap and on local disk, and the state is still checkpointed to the
    query's checkpoint folder.  The provider is fixed when a checkpoint is first
    created, so a resumed query keeps the provider it started with.
    """
    if spark.conf.get(STATE_STORE_CONF, IN_HEAP_STATE) == IN_HEAP_STATE:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE)


@dataclass
class FeedRun:
    """Where the feed files are, where this run keeps its outputs and checkpoints, and its stream settings.

    A live run first writes a window when a line ``emit_delay`` minutes younger has arrived, and again whenever later
    lines change it.
    """

    spark: SparkSession
    folder: str
    work_dir: str
    file_glob: str | None = None
    emit_delay: int = 0
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int = 16 << 30
    live_trigger: str | None = None
    socket: tuple[str, int] | None = None
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    def __post_init__(self) -> None:
        use_rocksdb_state(self.spark)

    def stream(self, schema: T.StructType = RATING_FEED) -> DataFrame:
        if self.socket:
            return feedmod.read_socket_lines(self.spark, *self.socket)
        return feedmod.read_feed_stream(
            self.spark, self.folder, self.file_glob, self.max_files_per_trigger, self.max_bytes_per_trigger, schema)

    def no_lines(self) -> DataFrame:
        """The feed without its rows, for the schemas of what is made from it."""
        return self.spark.createDataFrame([], RATING_FEED)

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Run a query to the end of the stored input, or leave it running if the run is live."""
        if name in self.queries:
            return
        writer = writer.option("checkpointLocation", self.path(f"{name}-checkpoint"))
        if self.live_trigger:
            self.queries[name] = writer.trigger(processingTime=self.live_trigger).start()
        else:
            writer.trigger(availableNow=True).start().awaitTermination()

    def stop(self) -> None:
        """Stop the live queries this run started."""
        for query in self.queries.values():
            query.stop()

    def path(self, name: str) -> str:
        return f"{self.work_dir.rstrip('/')}/{name}"


_CURRENT: ContextVar[FeedRun | None] = ContextVar("current feed run", default=None)


@contextmanager
def live(run: FeedRun) -> Iterator[FeedRun]:
    """Until the block ends, jobs by name take the feed from this run; then its queries stop."""
    token = _CURRENT.set(run)
    try:
        yield run
    finally:
        _CURRENT.reset(token)
        run.stop()


def current_run() -> FeedRun | None:
    return _CURRENT.get()


# ---- line-level jobs -------------------------------------------------------------------------------------

def parse_feed(run: FeedRun, redelivered: bool = True, ids: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split the feed into typed events and quarantined lines in one pass; returns both, read back.

    Without ``redelivered`` lines, only the first copy of each line counts.  With ``ids``, both keep the ``line_id`` that
    :func:`store_lines` gave a line, and events keep the line.
    """
    def split(rows: DataFrame) -> dict[str, DataFrame]:
        return {"events": feedmod.valid_events(rows, ["line_id", "line"] if ids else []),
                "rejects": feedmod.rejected_lines(rows, ["line_id"] if ids else [])}

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, rows in split(batch).items():
                rows.write.mode("overwrite").parquet(run.path(f"{name}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    schema = STORED_LINES if ids else RATING_FEED
    lines = run.stream(schema)
    run.start("parse", (lines if redelivered or run.socket else feedmod.dedupe(lines)).writeStream.foreachBatch(route))
    events, rejects = (read_batches(run.spark, run.path(name), rows.schema) for name, rows in split(run.spark.createDataFrame([], schema)).items())
    return events, rejects


def dedupe_feed(run: FeedRun) -> DataFrame:
    """Feed rows without redelivered copies, written by an exactly-once file sink and read back.

    A socket's lines have no numbers by which to tell a copy, so all of them stay.
    """
    out = run.path("deduped")
    lines = run.stream() if run.socket else feedmod.dedupe(run.stream())
    run.start("dedupe", lines.writeStream.format("parquet").option("path", out))
    if not path_exists(run.spark, out):
        return run.no_lines().select("collector", "seq", "received_at", "line")
    return run.spark.read.schema(RATING_FEED).parquet(out).select("collector", "seq", "received_at", "line")


def archive_by_minute(run: FeedRun) -> DataFrame:
    """Every raw line, unparsed, in one text folder per UTC arrival minute; returns the archive read back.

    A minute's lines are gathered before they are written, busy minutes in a few parts, so the number of files doesn't
    grow with the number of tasks.
    """
    out = run.path("archive")
    part = F.pmod(F.xxhash64("received_at", "seq"), F.lit(FILES_A_MINUTE))
    lines = run.stream().select(F.col("line").alias("value"), utc_minute_label("received_at").alias("minute"), part.alias("part"))
    gathered = lines.repartition("minute", "part").drop("part")
    run.start("archive", gathered.writeStream.format("text").partitionBy("minute").option("path", out))
    if not path_exists(run.spark, out):
        return run.spark.createDataFrame([], "minute string, line string")
    back = run.spark.read.schema("value string, minute string").option("lineSep", "\n").text(out)
    return back.select("minute", F.col("value").alias("line"))


def store_lines(run: FeedRun) -> FeedRun:
    """Keep the lines of a feed that doesn't number them, such as a socket's, and return a run over what is kept.

    Each line gets a ``line_id`` that no other line has, so equal lines stay apart.  Only one query reads the source, which
    may be unable to send a line again; others read the stored lines, each exactly once.
    """
    stored = run.path("lines")
    lines = run.stream(T.StructType([RATING_FEED["received_at"], RATING_FEED["line"]]))
    run.start("lines", lines.select(F.expr("uuid()").alias("line_id"), "received_at", "line").writeStream.format("parquet").option("path", stored))
    return replace(run, folder=stored, file_glob=None, socket=None)


def ingest_lines(run: FeedRun) -> DataFrame:
    """Archive every line of an unnumbered feed by minute, and store each as a rating event or a rejected line.

    Returns a row for each line received: ``received_at``, ``line``, ``outcome`` (``event`` or why it was rejected) and an
    event's title and rating.  The run's folder holds the ``lines`` with their ids, the ``archive``, the ``events`` and the
    ``rejects``.
    """
    stored = store_lines(run)
    archive_by_minute(stored)
    events, rejects = parse_feed(stored, ids=True)
    outcomes = events.withColumn("outcome", F.lit("event")).unionByName(rejects.withColumnRenamed("reason", "outcome"), allowMissingColumns=True)
    return outcomes.select("received_at", "line", "outcome", "tconst", "rating")


def ingest_feed(run: FeedRun) -> DataFrame:
    """Archive every raw line by minute, and store each line once, as a rating event or a rejected line.

    Returns one row for each (collector, seq): its minute, its ``outcome`` (``event`` or why it was rejected) and an
    event's title and rating.  The run's folder holds the ``archive``, the ``events`` and the ``rejects``.  Both streams
    go on from their checkpoints after a stop; with ``live_trigger="1 minute"`` they take in new lines every minute.  A
    socket's lines have no numbers: each counts, and ``seq`` is null.
    """
    numbered = run.socket is None
    run = run if numbered else store_lines(run)
    archive_by_minute(run)
    events, rejects = parse_feed(run, redelivered=not numbered)
    stored = events.withColumn("outcome", F.lit("event")).unionByName(
        rejects.withColumnRenamed("reason", "outcome"), allowMissingColumns=True)
    return stored.select("collector", "seq", utc_minute_label("received_at").alias("minute"), "outcome", "tconst", "rating")


# ---- window jobs -----------------------------------------------------------------------------------------

def _windows(run: FeedRun, name: str, windows_from: Callable[[DataFrame], DataFrame], span: int,
             per_minute: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Windows of ``span`` minutes, made by ``windows_from`` from what the stream stored ``per_minute`` (ratings per title).

    A live run returns the windows emitted so far.
    """
    work = run.path(name)
    summarise = per_minute or (lambda feed: buckets.minute_buckets(feedmod.valid_events(feed), ["tconst"]))
    minutes = MergedBatches(run.spark, f"{work}/minutes", summarise(run.no_lines()).schema, buckets.merge_buckets, by_hour=True)

    def store(batch: DataFrame, batch_id: int) -> None:
        minutes.write(summarise(batch), batch_id)
        if run.live_trigger:
            emit_windows(minutes, work, batch_id, windows_from, span, run.emit_delay)

    run.start(name, run.stream().writeStream.foreachBatch(store))
    if run.live_trigger:
        return emitted_windows(run.spark, work, windows_from(summarise(run.no_lines())).schema)
    return windows_from(minutes.read())


def window_means(run: FeedRun) -> DataFrame:
    """Per ten-minute window (sliding by a minute) and title: number of ratings and their plain mean."""
    return _windows(run, "window-means", lambda b: buckets.sliding_means(b, ["tconst"]), 10
                    ).select("window_end", "tconst", "n_ratings", "avg_rating")


def stacked_window_means(run: FeedRun) -> DataFrame:
    """The mean of ten-minute means taken again over ten minutes: a triangular-weighted mean over 19 minutes,
    with the total weight, per window end and title."""
    return _windows(run, "stacked-means", lambda b: buckets.stacked_means(b, ["tconst"]), 19
                    ).select("window_end", "tconst", "weight_sum", "avg_rating")


def _best(minutes: DataFrame, stacked: bool, k: int) -> DataFrame:
    return buckets.rank_stacked_means(minutes, k) if stacked else buckets.rank_sliding_means(minutes, k)


def top_rated(run: FeedRun, stacked: bool = False, k: int = 3) -> DataFrame:
    """Each minute, the k titles with the highest windowed mean rating (plain or stacked), ties by id.

    No minimum number of ratings; ids that are not catalogued compete too.
    """
    ranked = _windows(run, "top-rated-stacked" if stacked else "top-rated", lambda b: _best(b, stacked, k), 19 if stacked else 10)
    return ranked.select("window_end", "rank", "tconst", "avg_rating")


def top_rated_titles(run: FeedRun, basics: DataFrame, stacked: bool = False, k: int = 3) -> DataFrame:
    """Top titles per window among catalogued ids only (unknown ids are removed before ranking), named."""
    catalogued = basics.select("tconst")
    ranked = _windows(run, "top-titles-stacked" if stacked else "top-titles",
                      lambda b: _best(b.join(catalogued, "tconst", "left_semi"), stacked, k), 19 if stacked else 10)
    named = ranked.join(basics.select("tconst", "primaryTitle"), "tconst")
    return named.select("window_end", "rank", "tconst", "primaryTitle", "avg_rating")


def trending_titles(run: FeedRun, k: int = 5) -> DataFrame:
    """Each minute, the k titles with the most ratings over the last ten minutes, ties by id."""
    ranked = _windows(run, "trending", lambda b: buckets.rank_sliding_means(b, k, "n_ratings"), 10)
    return ranked.select("window_end", "rank", "tconst", "n_ratings")


def window_unique_titles(run: FeedRun) -> DataFrame:
    """Per ten-minute window: events and distinct titles (exact)."""
    return _windows(run, "unique-titles", buckets.sliding_distinct, 10).select("window_end", "n_events", "n_titles")


def approx_window_unique_titles(run: FeedRun) -> DataFrame:
    """Per ten-minute window: an estimate of the distinct titles, from one HyperLogLog sketch for each minute."""
    return _windows(run, "approx-unique-titles", buckets.sliding_estimates, 10,
                    lambda feed: buckets.minute_sketches(feedmod.valid_events(feed))).select("window_end", "est_titles")


def genre_window_stats(run: FeedRun, basics: DataFrame) -> DataFrame:
    """Per ten-minute window and genre of catalogued titles: number and mean of ratings (once per element)."""
    genres = basics.select("tconst", F.explode(list_elements("genres")).alias("genre"))

    def by_genre(minutes: DataFrame) -> DataFrame:
        per_genre = minutes.join(genres, "tconst").groupBy("minute", "genre").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        return buckets.sliding_means(per_genre, ["genre"])

    return _windows(run, "genre-windows", by_genre, 10).select("window_end", "genre", "n_ratings", "avg_rating")


def feed_quality_per_minute(run: FeedRun) -> DataFrame:
    """Per arrival minute: lines received, valid and rejected lines, and distinct (collector, seq) keys."""
    return _windows(run, "feed-quality", buckets.minute_quality, 1, lambda feed: buckets.minute_lines(feedmod.classify(feed))
                    ).select("minute_start", "n_lines", "n_valid", "n_rejected", "n_distinct")


# ---- totals over the whole feed --------------------------------------------------------------------------

def _totals(run: FeedRun, name: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``summarise`` makes of the feed, added up over all batches."""
    stored = MergedBatches(run.spark, run.path(name), summarise(run.no_lines()).schema, buckets.merge_buckets)
    run.start(name, run.stream().writeStream.foreachBatch(lambda batch, batch_id: stored.write(summarise(batch), batch_id)))
    return buckets.merge_buckets(stored.read())


def running_title_totals(run: FeedRun, name: str = "running-totals") -> DataFrame:
    """Per title over the whole feed so far: ratings, mean, first and last arrival."""
    def totals(feed: DataFrame) -> DataFrame:
        return feedmod.valid_events(feed).groupBy("tconst").agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
            F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))

    return _totals(run, name, totals).select(
        "tconst", F.col("n").alias("n_ratings"), (F.col("s") / F.col("n")).alias("avg_rating"), "first_seen", "last_seen")


def unknown_titles(run: FeedRun, basics: DataFrame) -> DataFrame:
    """Valid events whose title id is not catalogued, counted per id with its first arrival."""
    totals = running_title_totals(run, "unknown-titles")
    return totals.join(basics.select("tconst"), "tconst", "left_anti").select("tconst", "n_ratings", "first_seen")


def rating_bursts(run: FeedRun, gap_minutes: int = 10) -> DataFrame:
    """Each title's bursts of ratings: events with less than ``gap_minutes`` between one and the next.

    Batches add up events per title and slot of that length.  Events of one slot are always of one burst, so only slots
    are put in order, not events, and a late event can join two bursts.
    """
    gap = gap_minutes * 60_000_000

    def slots(feed: DataFrame) -> DataFrame:
        return feedmod.valid_events(feed).groupBy("tconst", F.floor(F.unix_micros("received_at") / gap).alias("slot")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
            F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))

    in_order = Window.partitionBy("tconst").orderBy("slot")
    quiet = F.unix_micros("first_seen") - F.unix_micros(F.lag("last_seen").over(in_order)) >= gap
    numbered = _totals(run, "bursts", slots).withColumn("starts", quiet.cast("int")).withColumn("burst", F.coalesce(F.sum("starts").over(in_order), F.lit(0)))
    return numbered.groupBy("tconst", "burst").agg(
        F.min("first_seen").alias("started_at"), F.max("last_seen").alias("ended_at"), F.sum("n").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating")).drop("burst")


# ---- reference SQL (DuckDB dialect) over views named after the tables; tests compare the jobs with it ----

_CLASSIFIED_SQL = r"""
WITH f AS (SELECT *, string_split(line, chr(9)) AS fl FROM rating_feed),
     c AS (SELECT *, regexp_replace(fl[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rt FROM f)
SELECT received_at, collector, seq, line, fl[1] AS tconst,
       CASE WHEN fl[1] = 'tconst' THEN 'header'
            WHEN len(fl) < 2 THEN 'missing_field'
            WHEN NOT regexp_full_match(coalesce(rt, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_rating' END AS reason,
       CASE WHEN regexp_full_match(coalesce(rt, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(rt AS DOUBLE) END AS rating
FROM c
"""

_EVENTS_SQL = f"SELECT received_at, collector, seq, tconst, rating FROM ({_CLASSIFIED_SQL}) WHERE reason IS NULL"

PARSE_RATING_FEED_SQL = _EVENTS_SQL

RATING_FEED_REJECTS_SQL = f"SELECT received_at, collector, seq, line, reason FROM ({_CLASSIFIED_SQL}) WHERE reason IS NOT NULL"

SOCKET_FEED_INGEST_SQL = f"""
SELECT received_at, line, coalesce(reason, 'event') AS outcome, CASE WHEN reason IS NULL THEN tconst END AS tconst,
       CASE WHEN reason IS NULL THEN rating END AS rating
FROM ({_CLASSIFIED_SQL})
"""

DEDUPE_RATING_FEED_SQL = "SELECT DISTINCT collector, seq, received_at, line FROM rating_feed"

LIVE_FEED_INGEST_SQL = f"""
SELECT DISTINCT collector, seq, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H-%M') AS minute, coalesce(reason, 'event') AS outcome,
       CASE WHEN reason IS NULL THEN tconst END AS tconst, CASE WHEN reason IS NULL THEN rating END AS rating
FROM ({_CLASSIFIED_SQL})
"""

STREAM_RATING_BURSTS_SQL = f"""
WITH e AS (SELECT tconst, rating, received_at,
                  received_at - lag(received_at) OVER (PARTITION BY tconst ORDER BY received_at) >= INTERVAL 10 MINUTE AS starts
           FROM ({_EVENTS_SQL})),
     b AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY tconst ORDER BY received_at) AS burst FROM e)
SELECT tconst, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM b GROUP BY tconst, burst
"""

STREAM_ARCHIVE_BY_MINUTE_SQL = "SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H-%M') AS minute, line FROM rating_feed"

_WINDOWED_EVENTS_SQL = f"""
SELECT e.tconst, e.rating, e.received_at, date_trunc('minute', e.received_at AT TIME ZONE 'UTC') AS m, k
FROM ({_EVENTS_SQL}) e, range(0, {{span}}) AS t(k)
"""

STREAM_WINDOW_MEANS_SQL = f"""
SELECT (m + to_minutes(k + 1)) AT TIME ZONE 'UTC' AS window_end, tconst, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ({_WINDOWED_EVENTS_SQL.format(span=10)}) GROUP BY ALL
"""

STREAM_WINDOW_MEANS_STACKED_SQL = f"""
SELECT (m + to_minutes(k + 1)) AT TIME ZONE 'UTC' AS window_end, tconst,
       sum(least(k + 1, 19 - k)) AS weight_sum, sum(least(k + 1, 19 - k) * rating) / sum(least(k + 1, 19 - k)) AS avg_rating
FROM ({_WINDOWED_EVENTS_SQL.format(span=19)}) GROUP BY ALL
"""


def _top_sql(means_sql: str, k: int, by: str, cols: str) -> str:
    return f"""
SELECT {cols} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY {by} DESC, tconst) AS INT) AS rank FROM ({means_sql}))
WHERE rank <= {k}
"""


STREAM_TOP_RATED_SQL = _top_sql(STREAM_WINDOW_MEANS_SQL, 3, "avg_rating", "window_end, rank, tconst, avg_rating")
STREAM_TOP_RATED_STACKED_SQL = _top_sql(STREAM_WINDOW_MEANS_STACKED_SQL, 3, "avg_rating", "window_end, rank, tconst, avg_rating")
STREAM_TRENDING_TITLES_SQL = _top_sql(STREAM_WINDOW_MEANS_SQL, 5, "n_ratings", "window_end, rank, tconst, n_ratings")


def _named_top_sql(means_sql: str) -> str:
    catalogued = f"SELECT * FROM ({means_sql}) WHERE tconst IN (SELECT tconst FROM title_basics)"
    top = _top_sql(catalogued, 3, "avg_rating", "window_end, rank, tconst, avg_rating")
    return f"""
SELECT t.window_end, t.rank, t.tconst, b.primaryTitle, t.avg_rating FROM ({top}) t JOIN title_basics b ON b.tconst = t.tconst
"""


STREAM_TOP_RATED_TITLES_SQL = _named_top_sql(STREAM_WINDOW_MEANS_SQL)
STREAM_TOP_RATED_TITLES_STACKED_SQL = _named_top_sql(STREAM_WINDOW_MEANS_STACKED_SQL)

STREAM_WINDOW_UNIQUE_TITLES_SQL = f"""
SELECT (m + to_minutes(k + 1)) AT TIME ZONE 'UTC' AS window_end, count(*) AS n_events, count(DISTINCT tconst) AS n_titles
FROM ({_WINDOWED_EVENTS_SQL.format(span=10)}) GROUP BY ALL
"""

STREAM_GENRE_WINDOW_STATS_SQL = f"""
WITH g AS (SELECT tconst, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre FROM title_basics)
SELECT (w.m + to_minutes(w.k + 1)) AT TIME ZONE 'UTC' AS window_end, g.genre, count(*) AS n_ratings, avg(w.rating) AS avg_rating
FROM ({_WINDOWED_EVENTS_SQL.format(span=10)}) w JOIN g ON g.tconst = w.tconst GROUP BY ALL
"""

STREAM_FEED_QUALITY_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute_start,
       count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected, count(DISTINCT (collector, seq)) AS n_distinct
FROM ({_CLASSIFIED_SQL}) GROUP BY ALL
"""

STREAM_RUNNING_TITLE_TOTALS_SQL = f"""
SELECT tconst, count(*) AS n_ratings, avg(rating) AS avg_rating, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM ({_EVENTS_SQL}) GROUP BY tconst
"""

STREAM_UNKNOWN_TITLES_SQL = f"""
SELECT tconst, count(*) AS n_ratings, min(received_at) AS first_seen FROM ({_EVENTS_SQL})
WHERE tconst NOT IN (SELECT tconst FROM title_basics) GROUP BY tconst
"""

MERGE_FEED_INTO_RATINGS_SQL = f"""
WITH v AS (SELECT DISTINCT ON (collector, seq) collector, seq, tconst, rating FROM ({_EVENTS_SQL})
           WHERE rating BETWEEN 1 AND 10),
     p AS (SELECT tconst, count(*) AS n, sum(rating) AS s FROM v GROUP BY tconst)
SELECT r.tconst,
       CASE WHEN p.n IS NULL THEN r.averageRating ELSE (r.averageRating * r.numVotes + p.s) / (r.numVotes + p.n) END AS averageRating,
       r.numVotes + coalesce(p.n, 0) AS numVotes
FROM title_ratings r LEFT JOIN p ON p.tconst = r.tconst
UNION ALL
SELECT p.tconst, p.s / p.n, p.n FROM p
WHERE p.tconst IN (SELECT tconst FROM title_basics) AND p.tconst NOT IN (SELECT tconst FROM title_ratings)
"""
