"""What people do over their careers, against what they say they do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import list_elements


def career_moves(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """How many people entered one category of work in an earlier year than another, and the mean years between.

    A person enters a category in the first year of any title that credits them in it; titles without a year don't count.
    A person's entries are one for each category, so their pairs are few however many credits they have.
    """
    years = basics.where(F.col("startYear").isNotNull()).select("tconst", "startYear")
    entries = principals.select("tconst", "nconst", "category").join(years, "tconst").groupBy("nconst", "category").agg(
        F.min("startYear").alias("year"))
    people = entries.groupBy("nconst").agg(F.collect_list(F.struct("category", "year")).alias("entries"))
    pairs = people.select("entries", F.explode("entries").alias("a")).select("a", F.explode("entries").alias("b"))
    return pairs.where("a.year < b.year").groupBy(
        F.col("a.category").alias("from_category"), F.col("b.category").alias("to_category")
    ).agg(F.count(F.lit(1)).alias("n_persons"), F.avg(F.col("b.year") - F.col("a.year")).alias("mean_years"))


def profession_mismatches(principals: DataFrame, names: DataFrame) -> DataFrame:
    """People none of whose credited categories is among the professions they list, with both lists."""
    credited = principals.groupBy("nconst").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    listed = names.select("nconst", list_elements("primaryProfession").alias("professions")).where(F.size("professions") > 0)
    return listed.join(credited, "nconst").where(~F.arrays_overlap("professions", "categories")).select(
        "nconst", "professions", "categories")


# ---- reference SQL (DuckDB dialect) over views named after the tables ----

CAREER_MOVES_SQL = """
WITH e AS (SELECT nconst, category, min(startYear) AS year FROM title_principals JOIN title_basics USING (tconst)
           WHERE startYear IS NOT NULL GROUP BY ALL)
SELECT a.category AS from_category, b.category AS to_category, count(*) AS n_persons, avg(b.year - a.year) AS mean_years
FROM e a JOIN e b ON a.nconst = b.nconst AND a.year < b.year GROUP BY ALL
"""

PERSON_PROFESSION_CONSISTENCY_SQL = """
WITH p AS (SELECT nconst, list_filter(string_split(primaryProfession, ','), lambda x: x <> '') AS professions FROM name_basics),
     c AS (SELECT nconst, list_sort(list(DISTINCT category)) AS categories FROM title_principals GROUP BY nconst)
SELECT nconst, professions, categories FROM p JOIN c USING (nconst)
WHERE len(professions) > 0 AND NOT list_has_any(professions, categories)
"""
