"""Catalogue reports checked against DuckDB SQL over the same tables, plus order and law checks."""

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import catalog, tables
from tests.conftest import assert_same_rows, duckdb_views

CASES = [
    ("table_row_counts", tables.TABLE_ROW_COUNTS_SQL),
    ("genre_counts", catalog.GENRE_COUNTS_SQL),
    ("distinct_genres", catalog.DISTINCT_GENRES_SQL),
    ("genre_counts_per_year", catalog.GENRE_COUNTS_PER_YEAR_SQL),
    ("title_type_year_counts", catalog.TITLE_TYPE_YEAR_COUNTS_SQL),
    ("runtime_stats_per_type", catalog.RUNTIME_STATS_PER_TYPE_SQL),
    ("duplicate_title_names", catalog.DUPLICATE_TITLE_NAMES_SQL),
    ("genre_ranking", catalog.GENRE_RANKING_SQL),
    ("movies_per_year", catalog.MOVIES_PER_YEAR_DUCKDB_SQL),
    ("genre_pair_counts", catalog.GENRE_PAIR_COUNTS_SQL),
]


@pytest.mark.parametrize("base", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, base, name, sql):
    base_dir = request.getfixturevalue(base)
    df = getattr(jobs, name)(spark, base_dir)
    assert_same_rows(df, duckdb_views(base_dir).execute(sql).fetchall())


def test_genre_edge_cases(spark):
    # Invented rows covering empty elements, case, spaces, repeats and a null list.
    basics = spark.createDataFrame(
        [("tt0000001", "Drama,,Drama"), ("tt0000002", " Drama,drama,"), ("tt0000003", None), ("tt0000004", ",")],
        "tconst string, genres string",
    )
    counts = {r.genre: r.n_titles for r in catalog.genre_counts(basics).collect()}
    assert counts == {"Drama": 2, " Drama": 1, "drama": 1}
    with_missing = catalog.genre_counts_with_missing(basics).orderBy("position").collect()
    assert [(r.position, r.genre, r.n_titles) for r in with_missing] == [
        (1, " Drama", 1), (2, "Drama", 2), (3, "drama", 1), (4, None, 2)]
    ranking = catalog.genre_ranking(basics).orderBy("rank").collect()
    assert [(r.genre, r.n_titles) for r in ranking] == [("Drama", 2), (None, 2), (" Drama", 1), ("drama", 1)]


def test_laws(spark, sf_dir):
    counts = jobs.genre_counts(spark, sf_dir)
    per_year = jobs.genre_counts_per_year(spark, sf_dir).groupBy("genre").agg(F.sum("n_titles").alias("n_titles"))
    assert counts.exceptAll(per_year).isEmpty() and per_year.exceptAll(counts).isEmpty()
    movies = jobs.movies_per_year(spark, sf_dir)
    tty = jobs.title_type_year_counts(spark, sf_dir).where("titleType = 'movie'")
    assert movies.select("startYear", "n_movies").exceptAll(tty.select("startYear", "n_titles")).isEmpty()
    positions = [r.startYear for r in movies.orderBy("position").collect()]
    assert positions[-1] is None and positions[:-1] == sorted(positions[:-1])
