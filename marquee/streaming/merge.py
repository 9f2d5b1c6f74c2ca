"""Upsert the ratings table with votes from the feed, each delivered line counted once.

The table lives in a folder of numbered snapshots, ``<table>/version=<n>/``, each holding ``ratings/`` and
``ledger/`` (the (collector, seq) keys merged so far).  A merge writes the next snapshot (ledger first,
ratings last) and a snapshot counts only once its ``ratings/_SUCCESS`` marker exists, so readers switch from
one complete table to the next at once and a failed merge leaves the previous snapshot in force.  Votes
whose key is already in the ledger are skipped, so rerunning a merge over the same feed adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import TITLE_RATINGS
from marquee.streaming.feed import valid_events

LEDGER_SCHEMA = "collector string, seq bigint"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Snapshot numbers whose ratings were written completely, ascending."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and name[len("version="):].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(f"{status.getPath().toString()}/ratings/_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len("version="):]))
    return sorted(found)


def _version_dir(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/version={version:08d}"


def current_ratings(spark: SparkSession, table_dir: str, initial: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The latest complete snapshot (ratings, ledger, number), or ``initial`` with an empty ledger as version 0."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return initial.select("tconst", "averageRating", "numVotes"), spark.createDataFrame([], LEDGER_SCHEMA), 0
    v = versions[-1]
    base = _version_dir(table_dir, v)
    ratings = spark.read.schema(TITLE_RATINGS).parquet(f"{base}/ratings")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{base}/ledger")
    return ratings, ledger, v


def feed_votes(feed: DataFrame) -> DataFrame:
    """Valid events on the 1..10 scale, one per distinct (collector, seq)."""
    return (
        valid_events(feed)
        .where((F.col("rating") >= 1) & (F.col("rating") <= 10))
        .dropDuplicates(["collector", "seq"])
        .select("collector", "seq", "tconst", "rating")
    )


def merged_ratings(ratings: DataFrame, votes: DataFrame, basics: DataFrame) -> DataFrame:
    """Old rows updated with their votes, plus new rows for voted catalogued titles without a rating."""
    per_title = votes.groupBy("tconst").agg(F.count(F.lit(1)).alias("__n"), F.sum("rating").alias("__s"))
    updated = ratings.join(per_title, "tconst", "left").select(
        "tconst",
        F.when(F.col("__n").isNull(), F.col("averageRating"))
        .otherwise((F.col("averageRating") * F.col("numVotes") + F.col("__s")) / (F.col("numVotes") + F.col("__n")))
        .alias("averageRating"),
        (F.col("numVotes") + F.coalesce(F.col("__n"), F.lit(0))).cast("bigint").alias("numVotes"),
    )
    new = (
        per_title.join(ratings.select("tconst"), "tconst", "left_anti")
        .join(basics.select("tconst"), "tconst", "left_semi")
        .select("tconst", (F.col("__s") / F.col("__n")).alias("averageRating"), F.col("__n").cast("bigint").alias("numVotes"))
    )
    return updated.unionByName(new)


def merge_feed(spark: SparkSession, table_dir: str, initial: DataFrame, feed: DataFrame, basics: DataFrame) -> DataFrame:
    """Merge the feed's not-yet-merged votes into the next snapshot; returns the current ratings afterwards."""
    ratings, ledger, version = current_ratings(spark, table_dir, initial)
    fresh = feed_votes(feed).join(ledger, ["collector", "seq"], "left_anti").checkpoint(eager=True)
    if fresh.isEmpty():
        return ratings
    target = _version_dir(table_dir, version + 1)
    ledger.unionByName(fresh.select("collector", "seq")).write.mode("overwrite").parquet(f"{target}/ledger")
    merged_ratings(ratings, fresh, basics).write.mode("overwrite").parquet(f"{target}/ratings")
    return spark.read.schema(TITLE_RATINGS).parquet(f"{target}/ratings")
