"""Rating reports: lookups, threshold lists, best movie per year and per-genre rating summaries.

Joins are left to the planner: with adaptive execution a side that turns out small at run time (measured
shuffle size) becomes a broadcast, and a skewed join key is split.  No side is broadcast on a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import list_elements, rating_as_text
from marquee.operators.ranking import best_per_group, number_rows, top_k_per_group


def title_rating_lookup(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rating of every catalogued title that has one (ids unique in both tables)."""
    return ratings.join(basics.select("tconst"), "tconst", "left_semi").select("tconst", "averageRating")


def title_rating_lookup_with_default(basics: DataFrame, ratings: DataFrame, default: float = 0.0) -> DataFrame:
    """Every catalogued title with its rating, or ``default`` when it has none."""
    return (
        basics.select("tconst")
        .join(ratings.select("tconst", "averageRating"), "tconst", "left")
        .select("tconst", F.coalesce("averageRating", F.lit(float(default))).alias("averageRating"))
    )


def high_ratings_ascending(basics: DataFrame, ratings: DataFrame, min_rating: float = 9.0) -> DataFrame:
    """Every rating at or above ``min_rating``, numbered ascending (ties by id); the title table plays no part.

    ``basics`` is accepted for symmetry with the other rating reports: a rating counts whether or not its
    id is catalogued, so the title table can neither add nor remove rows.
    """
    high = ratings.where(F.col("averageRating") >= F.lit(min_rating)).select("tconst", "averageRating")
    numbered = number_rows(high, [F.asc("averageRating"), F.asc("tconst")], "position")
    return numbered.select("position", "tconst", "averageRating")


def top_rated_titles(basics: DataFrame, ratings: DataFrame, min_rating: float = 9.0) -> DataFrame:
    """Catalogued titles rated at or above ``min_rating`` with their names, best first, ties by id."""
    high = ratings.where(F.col("averageRating") >= F.lit(min_rating)).select("tconst", "averageRating")
    named = high.join(basics.select("tconst", "primaryTitle"), "tconst")
    numbered = number_rows(named, [F.desc("averageRating"), F.asc("tconst")], "position")
    return numbered.select("position", "tconst", "primaryTitle", "averageRating")


def _rated_movies(basics: DataFrame, ratings: DataFrame, title_type: str) -> DataFrame:
    movies = basics.where(F.col("titleType") == title_type).select("tconst", "startYear", "primaryTitle")
    return movies.join(ratings.select("tconst", "averageRating"), "tconst")


def best_movies_per_year(
    basics: DataFrame, ratings: DataFrame, title_type: str = "movie", compare: str = "numeric"
) -> DataFrame:
    """Every rated movie tied for its start year's highest rating; the unknown year is one group.

    ``compare="text"`` ranks on the rating written with one decimal and compared as text, where ``'9.5'``
    beats ``'10.0'``.
    """
    rated = _rated_movies(basics, ratings, title_type)
    if compare == "numeric":
        best = best_per_group(rated, ["startYear"], "averageRating")
    elif compare == "text":
        best = best_per_group(rated.withColumn("__text", rating_as_text("averageRating")), ["startYear"], "__text")
        best = best.drop("__text")
    else:
        raise ValueError(f"compare must be 'numeric' or 'text', not {compare!r}")
    return best.select("startYear", "averageRating", "primaryTitle", "tconst")


def rated_genre_elements(basics: DataFrame, ratings: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per (rated title, genre element); ``distinct`` counts a repeated element once."""
    elems = list_elements("genres")
    if distinct:
        elems = F.array_distinct(elems)
    exploded = basics.select("tconst", F.explode(elems).alias("genre"))
    return exploded.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst")


def genre_rating_summary(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: rated element occurrences, their mean rating and total votes."""
    return rated_genre_elements(basics, ratings).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.avg("averageRating").alias("mean_rating"),
        F.sum("numVotes").alias("total_votes"),
    )


def top_titles_per_genre(basics: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """The k best-rated titles of each genre (by rating, then votes, then id)."""
    rated = rated_genre_elements(basics, ratings, distinct=True)
    top = top_k_per_group(
        rated, ["genre"], [F.desc("averageRating"), F.desc("numVotes"), F.asc("tconst")], k, "rank"
    )
    return top.select("genre", "rank", "tconst", "averageRating", "numVotes")


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rated titles and their votes at each average rating value."""
    return ratings.groupBy("averageRating").agg(
        F.count(F.lit(1)).alias("n_titles"), F.sum("numVotes").alias("total_votes")
    )


def orphan_ratings(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings whose id is not catalogued."""
    return ratings.join(basics.select("tconst"), "tconst", "left_anti").select("tconst", "averageRating", "numVotes")


def unrated_titles_by_type(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title type, titles without a rating row and all titles; types with none unrated are left out."""
    flagged = basics.select("tconst", "titleType").join(
        ratings.select("tconst", F.lit(True).alias("__rated")), "tconst", "left"
    )
    return (
        flagged.groupBy("titleType")
        .agg(
            F.count(F.when(F.col("__rated").isNull(), 1)).alias("n_unrated"),
            F.count(F.lit(1)).alias("n_titles"),
        )
        .where(F.col("n_unrated") > 0)
    )


# ---- reference SQL (DuckDB dialect) over views named after the tables ----

TITLE_RATING_LOOKUP_SQL = """
SELECT r.tconst, r.averageRating FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst
"""

TITLE_RATING_LOOKUP_WITH_DEFAULT_SQL = """
SELECT b.tconst, coalesce(r.averageRating, 0.0) AS averageRating
FROM title_basics b LEFT JOIN title_ratings r ON r.tconst = b.tconst
"""

HIGH_RATINGS_ASCENDING_SQL = """
SELECT row_number() OVER (ORDER BY averageRating, tconst) AS position, tconst, averageRating
FROM title_ratings WHERE averageRating >= 9.0
"""

TOP_RATED_TITLES_SQL = """
SELECT row_number() OVER (ORDER BY r.averageRating DESC, r.tconst) AS position, r.tconst, b.primaryTitle, r.averageRating
FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst WHERE r.averageRating >= 9.0
"""

BEST_MOVIES_PER_YEAR_SQL = """
WITH m AS (
    SELECT b.startYear, r.averageRating, b.primaryTitle, b.tconst
    FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst WHERE b.titleType = 'movie')
SELECT m.* FROM m JOIN (SELECT startYear, max(averageRating) AS best FROM m GROUP BY startYear) g
  ON m.startYear IS NOT DISTINCT FROM g.startYear AND m.averageRating = g.best
"""

BEST_MOVIES_PER_YEAR_TEXT_SQL = """
WITH m AS (
    SELECT b.startYear, r.averageRating, b.primaryTitle, b.tconst, printf('%.1f', r.averageRating) AS txt
    FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst WHERE b.titleType = 'movie')
SELECT m.startYear, m.averageRating, m.primaryTitle, m.tconst
FROM m JOIN (SELECT startYear, max(txt) AS best FROM m GROUP BY startYear) g
  ON m.startYear IS NOT DISTINCT FROM g.startYear AND m.txt = g.best
"""

_RATED_ELEMENTS_SQL = """
SELECT e.genre, r.tconst, r.averageRating, r.numVotes
FROM (SELECT tconst, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre FROM title_basics) e
JOIN title_ratings r ON r.tconst = e.tconst
"""

GENRE_RATING_SUMMARY_SQL = f"""
SELECT genre, count(*) AS n_titles, avg(averageRating) AS mean_rating, sum(numVotes) AS total_votes
FROM ({_RATED_ELEMENTS_SQL}) GROUP BY genre
"""

TOP_TITLES_PER_GENRE_SQL = """
SELECT genre, rank, tconst, averageRating, numVotes FROM (
  SELECT e.genre, r.tconst, r.averageRating, r.numVotes,
         CAST(row_number() OVER (PARTITION BY e.genre ORDER BY r.averageRating DESC, r.numVotes DESC, r.tconst) AS INT) AS rank
  FROM (SELECT DISTINCT tconst, unnest(list_filter(string_split(genres, ','), lambda x: x <> '')) AS genre FROM title_basics) e
  JOIN title_ratings r ON r.tconst = e.tconst)
WHERE rank <= 3
"""

RATING_HISTOGRAM_SQL = """
SELECT averageRating, count(*) AS n_titles, sum(numVotes) AS total_votes FROM title_ratings GROUP BY averageRating
"""

ORPHAN_RATINGS_SQL = """
SELECT * FROM title_ratings r WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.tconst)
"""

UNRATED_TITLES_BY_TYPE_SQL = """
SELECT titleType, count(*) FILTER (WHERE r.tconst IS NULL) AS n_unrated, count(*) AS n_titles
FROM title_basics b LEFT JOIN title_ratings r ON r.tconst = b.tconst
GROUP BY titleType HAVING count(*) FILTER (WHERE r.tconst IS NULL) > 0
"""


def rating_trend_per_year(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per start year (unknown year as a group): rated titles, plain and vote-weighted mean rating, votes."""
    rated = basics.select("tconst", "startYear").join(ratings.select("tconst", "averageRating", "numVotes"), "tconst")
    return rated.groupBy("startYear").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.avg("averageRating").alias("mean_rating"),
        (F.sum(F.col("averageRating") * F.col("numVotes")) / F.sum("numVotes")).alias("vote_weighted_rating"),
        F.sum("numVotes").alias("total_votes"),
    )


RATING_TREND_PER_YEAR_SQL = """
SELECT b.startYear, count(*) AS n_titles, avg(r.averageRating) AS mean_rating,
       sum(r.averageRating * r.numVotes) / sum(r.numVotes) AS vote_weighted_rating, sum(r.numVotes) AS total_votes
FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst GROUP BY b.startYear
"""
