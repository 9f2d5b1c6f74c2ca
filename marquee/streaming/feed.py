"""The ratings feed as a stream (or a static table) and its typed events.

The same functions accept streaming and static DataFrames, so a replay of stored feed files and a batch
run over the table give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.feed import line_fields, rating_value, reason_for
from marquee.schemas import RATING_FEED

FEED_COLUMNS = ["received_at", "collector", "seq", "line"]


def read_feed_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 16 << 30, schema: T.StructType = RATING_FEED,
) -> DataFrame:
    """Parquet files of feed lines (or of another table) arriving in ``folder``, read as a stream with the declared schema.

    A batch holds so many files, or if that isn't given, files of so many bytes (at least one file).
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def read_feed_static(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    reader = spark.read.schema(RATING_FEED)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Live lines from a text socket, stamped with their arrival time, shaped like the stored feed.

    A socket sends bare lines: they have no number, so each is a line of its own, whatever it says.  It cannot send a line
    again after a failure; ``feed_jobs.store_lines`` keeps what has arrived.
    """
    lines = (
        spark.readStream.format("socket").option("host", host).option("port", str(port))
        .option("includeTimestamp", "true").load()
    )
    return lines.select(
        F.col("timestamp").alias("received_at"),
        F.lit(f"{host}:{port}").alias("collector"),
        F.lit(None).cast("bigint").alias("seq"),
        F.col("value").alias("line"),
    )


def classify(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Feed rows with ``reason`` (null for a valid event), ``tconst`` and ``rating`` added, and the columns to ``keep``.

    Spark may compute the fields once for the filter and again for the columns, so they take no regular expression.
    """
    first, second = line_fields("line")
    keep = [c for c in keep if c not in FEED_COLUMNS]
    parts = feed.select(*FEED_COLUMNS, *keep, first.alias("tconst"), second.alias("__second"), rating_value(second).alias("rating"))
    return parts.select(
        *FEED_COLUMNS, *keep, reason_for(F.col("tconst"), F.col("__second"), F.col("rating")).alias("reason"), "tconst", "rating"
    )


def valid_events(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rating events: one per valid line, repeats kept; tconst exactly as written."""
    return classify(feed, keep).where(F.col("reason").isNull()).select("received_at", "collector", "seq", "tconst", "rating", *keep)


def rejected_lines(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lines that are not rating events, with the first reason that rejects them."""
    return classify(feed, keep).where(F.col("reason").isNotNull()).select("received_at", "collector", "seq", "line", "reason", *keep)


def dedupe(feed: DataFrame) -> DataFrame:
    """One row per (collector, seq); a redelivered copy is identical in every column.

    On a stream every key seen so far stays in the state store, so that a line counts however late it is stored
    and a copy is dropped however late it comes; the state grows by one key for each line.
    """
    return feed.dropDuplicates(["collector", "seq"])
