"""Rating and credit reports checked against DuckDB SQL over the same tables, plus order and law checks."""

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import catalog, people, ratings
from tests.conftest import assert_same_rows, duckdb_views

CASES = [
    ("genre_counts_with_missing", catalog.GENRE_COUNTS_WITH_MISSING_SQL),
    ("title_rating_lookup", ratings.TITLE_RATING_LOOKUP_SQL),
    ("title_rating_lookup_with_default", ratings.TITLE_RATING_LOOKUP_WITH_DEFAULT_SQL),
    ("high_ratings_ascending", ratings.HIGH_RATINGS_ASCENDING_SQL),
    ("top_rated_titles", ratings.TOP_RATED_TITLES_SQL),
    ("best_movies_per_year", ratings.BEST_MOVIES_PER_YEAR_SQL),
    ("best_movies_per_year_text", ratings.BEST_MOVIES_PER_YEAR_TEXT_SQL),
    ("genre_rating_summary", ratings.GENRE_RATING_SUMMARY_SQL),
    ("top_titles_per_genre", ratings.TOP_TITLES_PER_GENRE_SQL),
    ("rating_histogram", ratings.RATING_HISTOGRAM_SQL),
    ("rating_trend_per_year", ratings.RATING_TREND_PER_YEAR_SQL),
    ("orphan_ratings", ratings.ORPHAN_RATINGS_SQL),
    ("unrated_titles_by_type", ratings.UNRATED_TITLES_BY_TYPE_SQL),
    ("credits_by_person", people.CREDITS_BY_PERSON_SQL),
    ("actor_credit_counts", people.ACTOR_CREDIT_COUNTS_SQL),
    ("top_actors", people.TOP_ACTORS_SQL),
    ("top_titles_per_actor", people.TOP_TITLES_PER_ACTOR_SQL),
    ("top_titles_per_director", people.TOP_TITLES_PER_DIRECTOR_SQL),
    ("collaborators", people.COLLABORATORS_SQL),
    ("collaborator_pair_counts", people.COLLABORATOR_PAIR_COUNTS_SQL),
    ("distinct_collaborator_counts", people.DISTINCT_COLLABORATOR_COUNTS_SQL),
    ("top_collaborator_per_actor", people.TOP_COLLABORATOR_PER_ACTOR_SQL),
    ("credit_counts_by_category", people.CREDIT_COUNTS_BY_CATEGORY_SQL),
    ("actor_director_pairs", people.ACTOR_DIRECTOR_PAIRS_SQL),
    ("person_career_span", people.PERSON_CAREER_SPAN_SQL),
    ("active_actors_per_year", people.ACTIVE_ACTORS_PER_YEAR_SQL),
    ("credits_with_names", people.CREDITS_WITH_NAMES_SQL),
    ("dangling_credits", people.DANGLING_CREDITS_SQL),
    ("known_for_titles", people.KNOWN_FOR_TITLES_SQL),
    ("profession_counts", people.PROFESSION_COUNTS_SQL),
    ("cast_size_distribution", people.CAST_SIZE_DISTRIBUTION_SQL),
    ("person_category_counts", people.PERSON_CATEGORY_COUNTS_SQL),
]


@pytest.mark.parametrize("base", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, base, name, sql):
    base_dir = request.getfixturevalue(base)
    df = getattr(jobs, name)(spark, base_dir)
    assert_same_rows(df, duckdb_views(base_dir).execute(sql).fetchall())


def test_numbering_is_dense_and_ordered(spark, sf_dir):
    df = jobs.credits_by_person(spark, sf_dir)
    rows = df.orderBy("position").select("position", "person_number").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    nums = [r.person_number for r in rows if r.person_number is not None]
    assert nums == sorted(nums)


def test_high_ratings_superset_of_top_rated(spark, sf_dir):
    high = jobs.high_ratings_ascending(spark, sf_dir).select("tconst")
    top = jobs.top_rated_titles(spark, sf_dir).select("tconst")
    assert top.exceptAll(high).isEmpty()


def test_collaborators_symmetric(spark, sf_dir):
    entries = jobs.collaborators(spark, sf_dir).select("nconst", F.explode("collaborators").alias("other"))
    flipped = entries.select(F.col("other").alias("nconst"), F.col("nconst").alias("other"))
    assert entries.exceptAll(flipped).isEmpty() and flipped.exceptAll(entries).isEmpty()
