"""Person and credit reports over title_principals: counts, rankings, collaborators and referential checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import list_elements, person_number
from marquee.operators.pairs import (
    ACTING,
    both_directions,
    cast_rows,
    credits_of,
    ordered_pairs,
    pair_title_counts,
)
from marquee.operators.ranking import number_rows, number_small, top_k_per_group


def credits_by_person(principals: DataFrame) -> DataFrame:
    """Every credit row numbered by the number inside the person id, then every column (nulls last)."""
    keyed = principals.withColumn("person_number", person_number("nconst"))
    order = [F.asc_nulls_last(c) for c in
             ("person_number", "nconst", "tconst", "ordering", "category", "job", "characters")]
    numbered = number_rows(keyed, order, "position")
    return numbered.select("position", "person_number", "nconst", "tconst", "ordering", "category", "job", "characters")


def actor_credit_counts(principals: DataFrame) -> DataFrame:
    """Acting credit rows per person, repeats counted."""
    return credits_of(principals).groupBy("nconst").agg(F.count(F.lit(1)).alias("n_credits"))


def top_actors(principals: DataFrame, k: int = 10) -> DataFrame:
    """The k persons with the most acting credit rows, ties by id (a top-k report: the limit is the feature)."""
    top = actor_credit_counts(principals).orderBy(F.desc("n_credits"), F.asc("nconst")).limit(k)
    return number_small(top, [F.desc("n_credits"), F.asc("nconst")], "rank").select("rank", "nconst", "n_credits")


def top_titles_per_person(
    principals: DataFrame, ratings: DataFrame, categories=ACTING, k: int = 3
) -> DataFrame:
    """Each person's k best-rated credit rows of the given categories; a repeated credit takes two places."""
    rated = credits_of(principals, categories).select("nconst", "tconst").join(
        ratings.select("tconst", "averageRating"), "tconst"
    )
    top = top_k_per_group(rated, ["nconst"], [F.desc("averageRating"), F.asc("tconst")], k, "rank")
    return top.select("nconst", "rank", "tconst", "averageRating")


def top_titles_per_actor(principals: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    return top_titles_per_person(principals, ratings, ACTING, k)


def top_titles_per_director(principals: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    return top_titles_per_person(principals, ratings, ("director",), k)


def collaborators(principals: DataFrame) -> DataFrame:
    """For each actor, the sorted list of co-credited persons, one entry per pair of credit rows.

    Pairs are counted per (a, b) before the lists are built, so a list entry repeated m times travels as one
    (b, m) record and is expanded only when the final list is assembled.
    """
    weighted = (
        ordered_pairs(cast_rows(credits_of(principals)))
        .groupBy("a", "b")
        .agg(F.sum("n_row_pairs").alias("m"))
    )
    lists = weighted.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("b", "m"))).alias("entries"))
    return lists.select(
        F.col("a").alias("nconst"),
        F.flatten(F.transform("entries", lambda e: F.array_repeat(e["b"], e["m"].cast("int")))).alias("collaborators"),
    )


def collaborator_pair_counts(principals: DataFrame) -> DataFrame:
    """Distinct shared titles for each unordered pair of co-credited actors."""
    return pair_title_counts(cast_rows(credits_of(principals)))


def distinct_collaborator_counts(principals: DataFrame) -> DataFrame:
    """Distinct co-stars per actor and the number of titles on which the actor has one.

    The title count needs no pairs: a title gives a co-star exactly when its cast has two or more persons.
    """
    cast = cast_rows(credits_of(principals))
    n_collab = both_directions(pair_title_counts(cast)).groupBy("nconst").agg(
        F.count(F.lit(1)).alias("n_collaborators")
    )
    shared_titles = (
        cast.groupBy("tconst").agg(F.count(F.lit(1)).alias("__cast")).where(F.col("__cast") > 1).select("tconst")
    )
    n_titles = cast.join(shared_titles, "tconst", "left_semi").groupBy("nconst").agg(
        F.count(F.lit(1)).alias("n_shared_titles")
    )
    return n_collab.join(n_titles, "nconst")


def top_collaborator_per_actor(principals: DataFrame) -> DataFrame:
    """Each actor's co-star with the most shared titles, ties to the first id by bytes."""
    directed = both_directions(pair_title_counts(cast_rows(credits_of(principals))))
    top = top_k_per_group(directed, ["nconst"], [F.desc("n_titles"), F.asc("other")], 1, "__r")
    return top.select("nconst", F.col("other").alias("collaborator"), "n_titles")


def credit_counts_by_category(principals: DataFrame) -> DataFrame:
    """Credit rows, distinct persons and distinct titles per category."""
    return principals.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.countDistinct("nconst").alias("n_persons"),
        F.countDistinct("tconst").alias("n_titles"),
    )


def actor_director_pairs(principals: DataFrame) -> DataFrame:
    """Distinct titles shared by each (actor, director) pair of different persons."""
    actors = credits_of(principals).select("tconst", F.col("nconst").alias("actor")).distinct()
    directors = credits_of(principals, ("director",)).select("tconst", F.col("nconst").alias("director")).distinct()
    return (
        actors.join(directors, "tconst")
        .where(F.col("actor") != F.col("director"))
        .groupBy("actor", "director")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )


def person_career_span(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """First and last credited start year and distinct credited titles per person (catalogued titles only)."""
    credited = principals.select("nconst", "tconst").distinct()
    joined = credited.join(basics.select("tconst", "startYear"), "tconst")
    return joined.groupBy("nconst").agg(
        F.min("startYear").alias("first_year"),
        F.max("startYear").alias("last_year"),
        F.count(F.lit(1)).alias("n_titles"),
    )


def active_actors_per_year(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """Distinct acting persons and acting credit rows per start year of the credited title."""
    joined = credits_of(principals).select("nconst", "tconst").join(basics.select("tconst", "startYear"), "tconst")
    return joined.groupBy("startYear").agg(
        F.countDistinct("nconst").alias("n_persons"), F.count(F.lit(1)).alias("n_credits")
    )


def credits_with_names(principals: DataFrame, names: DataFrame, basics: DataFrame) -> DataFrame:
    """Every credit row with the person's and the title's names; missing references give null names."""
    return (
        principals.select("tconst", "ordering", "nconst", "category")
        .join(names.select("nconst", "primaryName"), "nconst", "left")
        .join(basics.select("tconst", "primaryTitle"), "tconst", "left")
        .select("tconst", "ordering", "nconst", "category", "primaryName", "primaryTitle")
    )


def dangling_credits(principals: DataFrame, names: DataFrame, basics: DataFrame) -> DataFrame:
    """Credit rows whose person or title does not exist, one row per broken reference."""
    cols = ["tconst", "ordering", "nconst"]
    missing_person = principals.select(*cols).join(names.select("nconst"), "nconst", "left_anti")
    missing_title = principals.select(*cols).join(basics.select("tconst"), "tconst", "left_anti")
    return missing_person.select(*cols, F.lit("missing_person").alias("problem")).unionByName(
        missing_title.select(*cols, F.lit("missing_title").alias("problem"))
    )


def known_for_titles(names: DataFrame, basics: DataFrame) -> DataFrame:
    """One row per listed known-for title of each person, with its place in the list and its name."""
    listed = names.select("nconst", F.posexplode(list_elements("knownForTitles")).alias("pos", "tconst"))
    return listed.join(basics.select("tconst", "primaryTitle"), "tconst", "left").select(
        "nconst", (F.col("pos") + 1).cast("int").alias("position"), "tconst", "primaryTitle"
    )


def profession_counts(names: DataFrame) -> DataFrame:
    """Persons listing each profession (a profession listed twice by one person counts once)."""
    return (
        names.select(F.explode(F.array_distinct(list_elements("primaryProfession"))).alias("profession"))
        .groupBy("profession")
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )


def cast_size_distribution(principals: DataFrame) -> DataFrame:
    """How many titles have each number of credit rows."""
    per_title = principals.groupBy("tconst").agg(F.count(F.lit(1)).alias("n_credits"))
    return per_title.groupBy("n_credits").agg(F.count(F.lit(1)).alias("n_titles"))


def person_category_counts(principals: DataFrame, names: DataFrame) -> DataFrame:
    """Credit rows per (person, category) with the person's stored name."""
    counts = principals.groupBy("nconst", "category").agg(F.count(F.lit(1)).alias("n_credits"))
    return counts.join(names.select("nconst", "primaryName"), "nconst", "left").select(
        "nconst", "category", "primaryName", "n_credits"
    )


# ---- reference SQL (DuckDB dialect) over views named after the tables ----

_ACTING_SQL = "SELECT * FROM title_principals WHERE category IN ('actor', 'actress')"

CREDITS_BY_PERSON_SQL = """
WITH k AS (
  SELECT *, CASE WHEN regexp_matches(nconst, 'm[0-9]+$') AND NOT regexp_matches(regexp_extract(nconst, 'm([^m]*)$', 1), '[^0-9]')
                 THEN TRY_CAST(regexp_extract(nconst, 'm([0-9]+)$', 1) AS BIGINT) END AS person_number
  FROM title_principals)
SELECT row_number() OVER (ORDER BY person_number NULLS LAST, nconst NULLS LAST, tconst NULLS LAST, ordering NULLS LAST,
                          category NULLS LAST, job NULLS LAST, characters NULLS LAST) AS position,
       person_number, nconst, tconst, ordering, category, job, characters
FROM k
"""

ACTOR_CREDIT_COUNTS_SQL = f"SELECT nconst, count(*) AS n_credits FROM ({_ACTING_SQL}) GROUP BY nconst"

TOP_ACTORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_credits DESC, nconst) AS INT) AS rank, nconst, n_credits
FROM ({ACTOR_CREDIT_COUNTS_SQL}) ORDER BY n_credits DESC, nconst LIMIT 10
"""

_TOP_PER_PERSON_SQL = """
SELECT nconst, rank, tconst, averageRating FROM (
  SELECT p.nconst, p.tconst, r.averageRating,
         CAST(row_number() OVER (PARTITION BY p.nconst ORDER BY r.averageRating DESC, p.tconst) AS INT) AS rank
  FROM title_principals p JOIN title_ratings r ON r.tconst = p.tconst WHERE p.category IN ({cats}))
WHERE rank <= 3
"""
TOP_TITLES_PER_ACTOR_SQL = _TOP_PER_PERSON_SQL.format(cats="'actor', 'actress'")
TOP_TITLES_PER_DIRECTOR_SQL = _TOP_PER_PERSON_SQL.format(cats="'director'")

COLLABORATORS_SQL = f"""
SELECT a.nconst, list_sort(list(b.nconst)) AS collaborators
FROM ({_ACTING_SQL}) a JOIN ({_ACTING_SQL}) b ON a.tconst = b.tconst AND a.nconst <> b.nconst
GROUP BY a.nconst
"""

_PAIRS_SQL = f"""
SELECT DISTINCT a.tconst, a.nconst AS person_a, b.nconst AS person_b
FROM ({_ACTING_SQL}) a JOIN ({_ACTING_SQL}) b ON a.tconst = b.tconst AND a.nconst < b.nconst
"""

COLLABORATOR_PAIR_COUNTS_SQL = f"SELECT person_a, person_b, count(*) AS n_titles FROM ({_PAIRS_SQL}) GROUP BY ALL"

DISTINCT_COLLABORATOR_COUNTS_SQL = f"""
WITH d AS (SELECT tconst, person_a AS nconst, person_b AS other FROM ({_PAIRS_SQL})
           UNION ALL SELECT tconst, person_b, person_a FROM ({_PAIRS_SQL}))
SELECT nconst, count(DISTINCT other) AS n_collaborators, count(DISTINCT tconst) AS n_shared_titles FROM d GROUP BY nconst
"""

TOP_COLLABORATOR_PER_ACTOR_SQL = f"""
WITH c AS ({COLLABORATOR_PAIR_COUNTS_SQL}),
     d AS (SELECT person_a AS nconst, person_b AS collaborator, n_titles FROM c
           UNION ALL SELECT person_b, person_a, n_titles FROM c)
SELECT nconst, collaborator, n_titles FROM (
  SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY n_titles DESC, collaborator) AS r FROM d) WHERE r = 1
"""

CREDIT_COUNTS_BY_CATEGORY_SQL = """
SELECT category, count(*) AS n_credits, count(DISTINCT nconst) AS n_persons, count(DISTINCT tconst) AS n_titles
FROM title_principals GROUP BY category
"""

ACTOR_DIRECTOR_PAIRS_SQL = f"""
SELECT a.nconst AS actor, d.nconst AS director, count(DISTINCT a.tconst) AS n_titles
FROM ({_ACTING_SQL}) a JOIN (SELECT * FROM title_principals WHERE category = 'director') d
  ON a.tconst = d.tconst AND a.nconst <> d.nconst
GROUP BY ALL
"""

PERSON_CAREER_SPAN_SQL = """
SELECT p.nconst, min(b.startYear) AS first_year, max(b.startYear) AS last_year, count(DISTINCT p.tconst) AS n_titles
FROM title_principals p JOIN title_basics b ON b.tconst = p.tconst GROUP BY p.nconst
"""

ACTIVE_ACTORS_PER_YEAR_SQL = f"""
SELECT b.startYear, count(DISTINCT a.nconst) AS n_persons, count(*) AS n_credits
FROM ({_ACTING_SQL}) a JOIN title_basics b ON b.tconst = a.tconst GROUP BY b.startYear
"""

CREDITS_WITH_NAMES_SQL = """
SELECT p.tconst, p.ordering, p.nconst, p.category, n.primaryName, b.primaryTitle
FROM title_principals p LEFT JOIN name_basics n ON n.nconst = p.nconst LEFT JOIN title_basics b ON b.tconst = p.tconst
"""

DANGLING_CREDITS_SQL = """
SELECT tconst, ordering, nconst, 'missing_person' AS problem FROM title_principals p
WHERE NOT EXISTS (SELECT 1 FROM name_basics n WHERE n.nconst = p.nconst)
UNION ALL
SELECT tconst, ordering, nconst, 'missing_title' FROM title_principals p
WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = p.tconst)
"""

KNOWN_FOR_TITLES_SQL = """
WITH k AS (SELECT nconst, list_filter(string_split(knownForTitles, ','), lambda x: x <> '') AS l FROM name_basics),
     e AS (SELECT nconst, CAST(generate_subscripts(l, 1) AS INT) AS position, unnest(l) AS tconst FROM k)
SELECT e.nconst, e.position, e.tconst, b.primaryTitle FROM e LEFT JOIN title_basics b ON b.tconst = e.tconst
"""

PROFESSION_COUNTS_SQL = """
SELECT profession, count(*) AS n_persons FROM (
  SELECT nconst, unnest(list_distinct(list_filter(string_split(primaryProfession, ','), lambda x: x <> ''))) AS profession
  FROM name_basics) GROUP BY profession
"""

CAST_SIZE_DISTRIBUTION_SQL = """
SELECT n_credits, count(*) AS n_titles FROM (SELECT tconst, count(*) AS n_credits FROM title_principals GROUP BY tconst)
GROUP BY n_credits
"""

PERSON_CATEGORY_COUNTS_SQL = """
SELECT c.nconst, c.category, n.primaryName, c.n_credits
FROM (SELECT nconst, category, count(*) AS n_credits FROM title_principals GROUP BY ALL) c
LEFT JOIN name_basics n ON n.nconst = c.nconst
"""


def similar_titles_by_cast(principals: DataFrame, k: int = 5, heavy_degree: int = 100) -> DataFrame:
    """For each title, the k titles whose acting casts overlap it most (Jaccard), ties by title id."""
    from marquee.operators.similarity import top_k_jaccard

    members = credits_of(principals).select(F.col("tconst").alias("group"), F.col("nconst").alias("member"))
    top = top_k_jaccard(members, k, heavy_degree)
    return top.select(F.col("group").alias("tconst"), "rank", F.col("other").alias("similar_tconst"), "n_shared", "similarity")


SIMILAR_TITLES_BY_CAST_SQL = """
WITH c AS (SELECT DISTINCT tconst, nconst FROM title_principals WHERE category IN ('actor', 'actress')),
     s AS (SELECT tconst, count(*) AS size FROM c GROUP BY tconst),
     p AS (SELECT a.tconst, b.tconst AS other, count(*) AS n_shared FROM c a JOIN c b ON a.nconst = b.nconst AND a.tconst <> b.tconst
           GROUP BY ALL),
     j AS (SELECT p.tconst, p.other, p.n_shared, p.n_shared / (s1.size + s2.size - p.n_shared) AS similarity
           FROM p JOIN s s1 ON s1.tconst = p.tconst JOIN s s2 ON s2.tconst = p.other)
SELECT tconst, rank, other AS similar_tconst, n_shared, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, other) AS INT) AS rank FROM j)
WHERE rank <= 5
"""
