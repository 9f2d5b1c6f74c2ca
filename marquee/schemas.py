"""Declared schemas of the catalogue tables and the ratings feed.

Every reader applies these instead of inferring types, so a file whose columns do not fit fails the scan.
Columns declared ``nullable=False`` are also checked row by row where a job asks for strict loading.
"""

from pyspark.sql import types as T

TITLE_BASICS = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("titleType", T.StringType(), False),
        T.StructField("primaryTitle", T.StringType(), True),
        T.StructField("originalTitle", T.StringType(), True),
        T.StructField("isAdult", T.IntegerType(), True),
        T.StructField("startYear", T.IntegerType(), True),
        T.StructField("endYear", T.IntegerType(), True),
        T.StructField("runtimeMinutes", T.IntegerType(), True),
        T.StructField("genres", T.StringType(), True),
    ]
)

TITLE_RATINGS = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("averageRating", T.DoubleType(), False),
        T.StructField("numVotes", T.LongType(), False),
    ]
)

TITLE_PRINCIPALS = T.StructType(
    [
        T.StructField("tconst", T.StringType(), False),
        T.StructField("ordering", T.IntegerType(), False),
        T.StructField("nconst", T.StringType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("job", T.StringType(), True),
        T.StructField("characters", T.StringType(), True),
    ]
)

NAME_BASICS = T.StructType(
    [
        T.StructField("nconst", T.StringType(), False),
        T.StructField("primaryName", T.StringType(), True),
        T.StructField("birthYear", T.IntegerType(), True),
        T.StructField("deathYear", T.IntegerType(), True),
        T.StructField("primaryProfession", T.StringType(), True),
        T.StructField("knownForTitles", T.StringType(), True),
    ]
)

RATING_FEED = T.StructType(
    [
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("collector", T.StringType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# The order in which the feed's lines were stored; a line delivered twice has two positions.
FEED_LOG = T.StructType(
    [
        T.StructField("position", T.LongType(), False),
        T.StructField("collector", T.StringType(), False),
        T.StructField("seq", T.LongType(), False),
    ]
)

CRITIC_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType(), False),
        T.StructField("tconst", T.StringType(), False),
        T.StructField("outlet", T.StringType(), False),
        T.StructField("score", T.IntegerType(), True),
    ]
)

# The four catalogue dumps, in the order reports list them.
CATALOGUE = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_principals": TITLE_PRINCIPALS,
    "name_basics": NAME_BASICS,
}

ALL_TABLES = {**CATALOGUE, "critic_reviews": CRITIC_REVIEWS, "rating_feed": RATING_FEED, "feed_log": FEED_LOG}
