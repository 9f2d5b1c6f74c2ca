"""Catalogue reports over title_basics: genre counts, rankings and yearly counts.

A title's genre elements are its ``genres`` value split at commas with empty elements dropped, compared
exactly (case, spaces and accents matter).  An element written twice in one row counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import list_elements
from marquee.operators.ranking import number_small


def genre_elements(basics: DataFrame, *extra: str) -> DataFrame:
    """One row per genre element of every title (titles without elements give no row)."""
    return basics.select(*extra, F.explode(list_elements("genres")).alias("genre"))


def genre_counts(basics: DataFrame) -> DataFrame:
    """Number of genre elements equal to each genre over all titles of every type."""
    return genre_elements(basics).groupBy("genre").agg(F.count(F.lit(1)).alias("n_titles"))


def distinct_genres(basics: DataFrame) -> DataFrame:
    """Every genre element used by any title."""
    return genre_elements(basics).distinct()


def _counts_with_missing(basics: DataFrame) -> DataFrame:
    # explode_outer keeps titles without elements as one null element: that is the missing-genre bucket.
    # An empty list (e.g. genres ',') explodes to one null too, so both cases land in the bucket.
    elems = basics.select(F.explode_outer(list_elements("genres")).alias("genre"))
    return elems.groupBy("genre").agg(F.count(F.lit(1)).alias("n_titles"))


def genre_counts_with_missing(basics: DataFrame) -> DataFrame:
    """Genre counts plus one null bucket for titles with no element, numbered in byte order, null last."""
    counts = _counts_with_missing(basics)
    # The result has one row per distinct genre: tiny after aggregation, so one window numbers it.
    numbered = number_small(counts, [F.asc_nulls_last("genre")], "position")
    return numbered.select("position", "genre", "n_titles")


def genre_ranking(basics: DataFrame) -> DataFrame:
    """Every genre and the missing bucket ranked 1..n by descending count, ties by genre, null bucket last."""
    counts = _counts_with_missing(basics)
    ranked = number_small(counts, [F.desc("n_titles"), F.asc_nulls_last("genre")], "rank")
    return ranked.select("rank", "genre", "n_titles")


def genre_counts_per_year(basics: DataFrame) -> DataFrame:
    """Genre elements per (startYear, genre); the unknown year is its own group."""
    return (
        genre_elements(basics, "startYear")
        .groupBy("startYear", "genre")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )


def title_type_year_counts(basics: DataFrame) -> DataFrame:
    """Titles per (titleType, startYear), null years kept as a group."""
    return basics.groupBy("titleType", "startYear").agg(F.count(F.lit(1)).alias("n_titles"))


# Movies per start year, written as SQL over a view named title_basics.  The same text runs in Spark and
# in DuckDB, which makes it its own cross-engine check.
MOVIES_PER_YEAR_SQL = """
SELECT CAST(row_number() OVER (ORDER BY startYear ASC NULLS LAST) AS INT) AS position,
       startYear,
       n_movies
FROM (
    SELECT startYear, count(*) AS n_movies
    FROM title_basics
    WHERE titleType = '{title_type}'
    GROUP BY startYear
) AS per_year
"""


def movies_per_year(spark: SparkSession, basics: DataFrame, title_type: str = "movie") -> DataFrame:
    """Movies per start year as SQL over a named view; the unknown year is a group, placed last."""
    if "'" in title_type:
        raise ValueError("title_type must not contain a quote")
    basics.createOrReplaceTempView("title_basics")
    return spark.sql(MOVIES_PER_YEAR_SQL.format(title_type=title_type))


def runtime_stats_per_type(basics: DataFrame) -> DataFrame:
    """Per title type: all titles, titles with a runtime, and min / max / mean runtime (absurd values kept)."""
    return basics.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count("runtimeMinutes").alias("n_with_runtime"),
        F.min("runtimeMinutes").alias("min_runtime"),
        F.max("runtimeMinutes").alias("max_runtime"),
        F.avg("runtimeMinutes").alias("mean_runtime"),
    )


def duplicate_title_names(basics: DataFrame) -> DataFrame:
    """Names held by two or more titles, with the sorted list of their ids (one shuffle of name, id)."""
    return (
        basics.where(F.col("primaryTitle").isNotNull())
        .groupBy("primaryTitle")
        .agg(F.count(F.lit(1)).alias("n_titles"), F.sort_array(F.collect_list("tconst")).alias("tconsts"))
        .where(F.col("n_titles") > 1)
    )


# ---- reference SQL (DuckDB dialect) over views named after the tables; tests compare the queries with it ----

_GENRE_ELEMENTS_SQL = "SELECT startYear, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre FROM title_basics"

GENRE_COUNTS_SQL = f"SELECT genre, count(*) AS n_titles FROM ({_GENRE_ELEMENTS_SQL}) GROUP BY genre"

DISTINCT_GENRES_SQL = f"SELECT DISTINCT genre FROM ({_GENRE_ELEMENTS_SQL})"

_GENRE_BUCKETS_SQL = """
SELECT genre, count(*) AS n_titles FROM (
    SELECT unnest(CASE WHEN len(list_filter(string_split(genres, ','), lambda x: x <> '')) > 0
                       THEN list_filter(string_split(genres, ','), lambda x: x <> '')
                       ELSE [NULL] END) AS genre
    FROM title_basics)
GROUP BY genre
"""

GENRE_COUNTS_WITH_MISSING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY genre ASC NULLS LAST) AS INT) AS position, genre, n_titles
FROM ({_GENRE_BUCKETS_SQL})
"""

GENRE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_titles DESC, genre ASC NULLS LAST) AS INT) AS rank, genre, n_titles
FROM ({_GENRE_BUCKETS_SQL})
"""

GENRE_COUNTS_PER_YEAR_SQL = f"SELECT startYear, genre, count(*) AS n_titles FROM ({_GENRE_ELEMENTS_SQL}) GROUP BY ALL"

TITLE_TYPE_YEAR_COUNTS_SQL = "SELECT titleType, startYear, count(*) AS n_titles FROM title_basics GROUP BY ALL"

RUNTIME_STATS_PER_TYPE_SQL = """
SELECT titleType, count(*) AS n_titles, count(runtimeMinutes) AS n_with_runtime,
       min(runtimeMinutes) AS min_runtime, max(runtimeMinutes) AS max_runtime, avg(runtimeMinutes) AS mean_runtime
FROM title_basics GROUP BY titleType
"""

DUPLICATE_TITLE_NAMES_SQL = """
SELECT primaryTitle, count(*) AS n_titles, list_sort(list(tconst)) AS tconsts
FROM title_basics WHERE primaryTitle IS NOT NULL GROUP BY primaryTitle HAVING count(*) > 1
"""

MOVIES_PER_YEAR_DUCKDB_SQL = MOVIES_PER_YEAR_SQL.format(title_type="movie")


def genre_pair_counts(basics: DataFrame) -> DataFrame:
    """How many titles list each unordered pair of different genres (genre_a < genre_b by bytes).

    Pairs are formed inside one title's own distinct genre list, so their number per title is bounded by
    that short list; they are counted with a partial aggregate.
    """
    genres = F.array_sort(F.array_distinct(list_elements("genres")))
    pairs = F.filter(
        F.flatten(F.transform(genres, lambda a: F.transform(genres, lambda b: F.struct(a.alias("a"), b.alias("b"))))),
        lambda p: p["a"] < p["b"],
    )
    return (
        basics.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )


GENRE_PAIR_COUNTS_SQL = """
WITH g AS (SELECT DISTINCT tconst, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre FROM title_basics)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_titles
FROM g a JOIN g b ON a.tconst = b.tconst AND a.genre < b.genre GROUP BY ALL
"""


CUBE = ["titleType", "genre", "startYear"]


def catalogue_cube(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles, rated titles, votes and mean rating by every subset of type, genre and start year, the empty one included.

    ``by_type``, ``by_genre`` and ``by_year`` tell which columns form a row's group; the others are null.  A title counts
    once in a row, however many genres it lists.  The finest groups are added up first, so subtotals cost little.
    """
    rated = basics.join(ratings, "tconst", "left")
    genres = F.explode_outer(F.array_distinct(list_elements("genres")))
    sums = {"n_titles": F.count(F.lit(1)), "n_rated": F.count("averageRating"), "total_votes": F.sum("numVotes"), "rating_sum": F.sum("averageRating")}

    def subtotals(titles: DataFrame, keys: list[str], sets: list[list[str]]) -> DataFrame:
        finest = titles.groupBy(*keys).agg(*(total.alias(name) for name, total in sums.items()))
        has = lambda c: (F.grouping(c) == 0) if c in keys else F.lit(False)
        groups = finest.groupingSets([[F.col(c) for c in own] for own in sets], *map(F.col, keys)).agg(
            *(has(c).alias(f"by_{name}") for name, c in zip(("type", "genre", "year"), CUBE, strict=True)), *(F.sum(name).alias(name) for name in sums))
        return groups.withColumns({c: F.lit(None).cast("string") for c in CUBE if c not in keys})

    with_genre = subtotals(rated.select("titleType", "startYear", genres.alias("genre"), "averageRating", "numVotes"), CUBE,
                           [CUBE, ["titleType", "genre"], ["genre", "startYear"], ["genre"]])
    without = subtotals(rated, ["titleType", "startYear"], [["titleType", "startYear"], ["titleType"], ["startYear"], []])
    return with_genre.unionByName(without).where("n_titles > 0").select(
        "by_type", "by_genre", "by_year", *CUBE, "n_titles", "n_rated", F.coalesce("total_votes", F.lit(0)).alias("total_votes"),
        (F.col("rating_sum") / F.col("n_rated")).alias("mean_rating"))


CATALOGUE_CUBE_SQL = """
WITH t AS (SELECT b.tconst, titleType, startYear, averageRating, numVotes,
                  CASE WHEN len(l) > 0 THEN list_distinct(l) ELSE [NULL] END AS genres
           FROM (SELECT *, list_filter(string_split(genres, ','), lambda x: x <> '') AS l FROM title_basics) b LEFT JOIN title_ratings USING (tconst)),
     g AS (SELECT * EXCLUDE genres, unnest(genres) AS genre FROM t)
SELECT grouping(titleType) = 0 AS by_type, true AS by_genre, grouping(startYear) = 0 AS by_year, titleType, genre, startYear,
       count(*) AS n_titles, count(averageRating) AS n_rated, coalesce(sum(numVotes), 0) AS total_votes, avg(averageRating) AS mean_rating
FROM g GROUP BY GROUPING SETS ((titleType, genre, startYear), (titleType, genre), (genre, startYear), (genre))
UNION ALL
SELECT grouping(titleType) = 0, false, grouping(startYear) = 0, titleType, NULL, startYear,
       count(*), count(averageRating), coalesce(sum(numVotes), 0), avg(averageRating)
FROM t GROUP BY GROUPING SETS ((titleType, startYear), (titleType), (startYear), ())
"""
