"""A consistent release of the catalogue: rows that refer to nothing, or break a rule, stay out and are accounted for.

A release is one folder, ``<folder>/release=<n>``, with a folder for each table and in it one for each outcome of its rows.
The counts are written last.  Readers take the newest release that has them, so they see a release as a whole or not at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.quality import flag_titles
from marquee.sources.files import folder_names, path_exists

RELEASED = "released"
COUNTS = "row_counts"


def _known(rows: DataFrame, ids: DataFrame, column: str, flag: str) -> DataFrame:
    """Adds ``flag``: whether the row's id is among ``ids``."""
    return rows.join(ids.select(column).distinct().withColumn(flag, F.lit(True)), column, "left").withColumn(flag, F.col(flag).isNotNull())


def outcomes(basics: DataFrame, ratings: DataFrame, principals: DataFrame, names: DataFrame) -> dict[str, DataFrame]:
    """Every row of the four tables with its ``outcome``: the first of these that applies.

    ``invalid``: a title that breaks a validation rule.  ``repeated``: a credit that equals another in all columns; one of
    them stays.  ``missing_title``: the title isn't released.  ``missing_person``: nobody has the id.  ``released``.
    """
    def first_of(*reasons: tuple[str, Column]) -> Column:
        return F.coalesce(*(F.when(applies, F.lit(reason)) for reason, applies in reasons), F.lit(RELEASED))

    titles = flag_titles(basics).withColumn("outcome", first_of(("invalid", F.size("broken_rules") > 0))).drop("broken_rules")
    valid = titles.where(F.col("outcome") == RELEASED)
    # Equal credits are counted, not gathered, so a credit may be repeated without end.
    counted = principals.groupBy(*principals.columns).agg(F.count(F.lit(1)).alias("copies"))
    credits = counted.select(*principals.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    credits = _known(_known(credits, valid, "tconst", "has_title"), names, "nconst", "has_person")
    reasons = [("repeated", F.col("copy") > 1), ("missing_title", ~F.col("has_title")), ("missing_person", ~F.col("has_person"))]
    return {
        "title_basics": titles,
        "title_ratings": _known(ratings, valid, "tconst", "has_title").select(*ratings.columns, first_of(reasons[1]).alias("outcome")),
        "title_principals": credits.select(*principals.columns, first_of(*reasons).alias("outcome")),
        "name_basics": names.withColumn("outcome", F.lit(RELEASED)),
    }


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write a new release of rows with their outcomes; returns the number of rows of each table and outcome."""
    release = f"{folder}/release={1 + max(_releases(spark, folder), default=0)}"
    counts = []
    for name, rows in tables.items():
        rows.write.partitionBy("outcome").parquet(f"{release}/{name}")
        written = spark.read.schema(rows.schema).parquet(f"{release}/{name}")
        counts.append(written.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "outcome", "n_rows"))
    reduce(DataFrame.union, counts).coalesce(1).write.parquet(f"{release}/{COUNTS}")
    return spark.read.parquet(f"{release}/{COUNTS}")


def _releases(spark: SparkSession, folder: str) -> list[int]:
    return [int(name.partition("=")[2]) for name in folder_names(spark, folder) if name.startswith("release=")]


def read_release(spark: SparkSession, folder: str, table: str, left_out: bool = False) -> DataFrame:
    """A table of the newest complete release, with its own columns; or the rows it leaves out, with their outcomes."""
    for n in sorted(_releases(spark, folder), reverse=True):
        if path_exists(spark, f"{folder}/release={n}/{COUNTS}/_SUCCESS"):
            path = f"{folder}/release={n}/{table}"
            return spark.read.parquet(path).where(F.col("outcome") != RELEASED) if left_out else spark.read.parquet(f"{path}/outcome={RELEASED}")
    raise FileNotFoundError(f"{folder} holds no complete release")


# ---- reference SQL (DuckDB dialect) over views named after the tables ----

_BROKEN_SQL = r"""
NOT coalesce(regexp_full_match(tconst, 'tt[0-9]{7,}'), false) OR primaryTitle IS NULL OR coalesce(endYear < startYear, false)
OR coalesce(len(list_filter(string_split(genres, ','), lambda x: x = '' OR regexp_matches(x, '^[\s\p{Z}]|[\s\p{Z}]$'))) > 0, false)
"""

CATALOGUE_RELEASE_SQL = f"""
WITH t AS (SELECT tconst, CASE WHEN {_BROKEN_SQL} THEN 'invalid' ELSE 'released' END AS outcome FROM title_basics),
     v AS (SELECT DISTINCT tconst FROM t WHERE outcome = 'released'),
     c AS (SELECT *, row_number() OVER (PARTITION BY tconst, ordering, nconst, category, job, characters) AS copy FROM title_principals),
     o AS (SELECT 'title_basics' AS table_name, outcome FROM t
           UNION ALL SELECT 'title_ratings', CASE WHEN tconst IN (FROM v) THEN 'released' ELSE 'missing_title' END FROM title_ratings
           UNION ALL SELECT 'title_principals', CASE WHEN copy > 1 THEN 'repeated' WHEN tconst NOT IN (FROM v) THEN 'missing_title'
                                                     WHEN nconst NOT IN (SELECT nconst FROM name_basics) THEN 'missing_person' ELSE 'released' END FROM c
           UNION ALL SELECT 'name_basics', 'released' FROM name_basics)
SELECT table_name, outcome, count(*) AS n_rows FROM o GROUP BY ALL
"""
