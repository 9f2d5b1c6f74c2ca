"""Nested Parquet records: each title with its genre list, and title documents with rating and credit list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import list_elements_or_empty
from marquee.sources.tables import enforce_schema

NESTED_TITLES = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("genres", T.ArrayType(T.StringType(), False), False),
    ]
)

CREDIT = T.StructType(
    [
        T.StructField("ordering", T.IntegerType()),
        T.StructField("nconst", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)


def nested_titles(basics: DataFrame) -> DataFrame:
    """(tconst, genres list in written order, [] when missing), both fields required.

    A missing id fails the job first; the coalesce after that check only tells the writer the field is
    required, it never replaces a value.
    """
    checked = enforce_schema(basics.select("tconst", "genres"), T.StructType(NESTED_TITLES.fields[:1]), "title_basics")
    return checked.select(
        F.coalesce(F.col("tconst"), F.lit("")).alias("tconst"),
        list_elements_or_empty("genres").alias("genres"),
    )


def write_nested_titles(basics: DataFrame, path: str) -> None:
    nested_titles(basics).write.parquet(path)


def read_genre_lists(spark: SparkSession, path: str) -> DataFrame:
    """Only the ``genres`` column of the nested files (the scan's read schema holds nothing else)."""
    return spark.read.parquet(path).select("genres")


def genre_counts_from_lists(genre_lists: DataFrame) -> DataFrame:
    return genre_lists.select(F.explode("genres").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("n_titles"))


def title_documents(basics: DataFrame, ratings: DataFrame, principals: DataFrame) -> DataFrame:
    """One record per title: genres, rating (null when unrated) and its credit rows sorted by ordering.

    Credits are grouped by tconst before the join, so the grouped side arrives hash-partitioned on the join
    key and the join reuses that partitioning.  A title's credit list is bounded by its credit rows.
    """
    credits = principals.groupBy("tconst").agg(
        F.sort_array(F.collect_list(F.struct("ordering", "nconst", "category"))).alias("credits")
    )
    return (
        basics.select("tconst", "primaryTitle", list_elements_or_empty("genres").alias("genres"))
        .join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")
        .join(credits, "tconst", "left")
        .select(
            "tconst", "primaryTitle", "genres", "averageRating", "numVotes",
            F.coalesce("credits", F.array().cast(T.ArrayType(CREDIT))).alias("credits"),
        )
    )


# ---- reference SQL (DuckDB dialect) over views named after the tables ----

TITLES_TO_NESTED_PARQUET_SQL = """
SELECT tconst, list_filter(string_split(coalesce(genres, ''), ','), lambda x: x <> '') AS genres FROM title_basics
"""

NESTED_TITLE_DOCUMENTS_SQL = """
WITH c AS (SELECT tconst, list(struct_pack(ordering := ordering, nconst := nconst, category := category)
                               ORDER BY ordering, nconst, category) AS credits
           FROM title_principals GROUP BY tconst)
SELECT b.tconst, b.primaryTitle, list_filter(string_split(coalesce(b.genres, ''), ','), lambda x: x <> '') AS genres,
       r.averageRating, r.numVotes, coalesce(c.credits, []) AS credits
FROM title_basics b LEFT JOIN title_ratings r ON r.tconst = b.tconst LEFT JOIN c ON c.tconst = b.tconst
"""
