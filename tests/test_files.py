"""Nested Parquet, validation and TSV dump jobs: SQL cross-checks, required fields, pruned scans and round trips."""

import pyarrow.parquet as pq
import pytest

from marquee import jobs
from marquee.plans import catalog, documents, people, profile, quality, ratings
from marquee.schemas import TITLE_BASICS
from marquee.sources import files
from marquee.sources.tables import read_table
from tests.conftest import assert_same_rows, duckdb_views

CASES = [
    ("titles_to_nested_parquet", documents.TITLES_TO_NESTED_PARQUET_SQL),
    ("genre_counts_from_parquet", catalog.GENRE_COUNTS_SQL),
    ("nested_title_documents", documents.NESTED_TITLE_DOCUMENTS_SQL),
    ("validate_title_basics", quality.VALIDATE_TITLE_BASICS_SQL),
    ("ingest_tsv_dumps", quality.INGEST_TSV_DUMPS_SQL),
]


@pytest.mark.parametrize("base", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, base, name, sql):
    base_dir = request.getfixturevalue(base)
    df = getattr(jobs, name)(spark, base_dir)
    assert_same_rows(df, duckdb_views(base_dir).execute(sql).fetchall())


def test_nested_fields_are_required(spark, sf_dir, tmp_out):
    jobs.titles_to_nested_parquet(spark, sf_dir, out_dir=tmp_out + "/nested")
    part = next(p for p in __import__("glob").glob(tmp_out + "/nested/*.parquet"))
    schema = pq.read_schema(part)
    assert not schema.field("tconst").nullable and not schema.field("genres").nullable


def test_genre_scan_reads_only_genres(spark, sf_dir, tmp_out):
    documents.write_nested_titles(spark.read.parquet(sf_dir + "/title_basics.parquet"), tmp_out + "/n")
    plan = documents.genre_counts_from_lists(documents.read_genre_lists(spark, tmp_out + "/n"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<genres:array<string>>" in plan


def test_validation_splits_clean_and_quarantine(spark, odd_dir, tmp_out):
    basics = spark.read.parquet(odd_dir + "/title_basics.parquet")
    quality.write_validated(basics, tmp_out + "/v")
    back = spark.read.parquet(tmp_out + "/v")
    assert back.count() == basics.count()
    bad = back.where("status = 'quarantine'").select("tconst").distinct().count()
    assert bad == jobs.validate_title_basics(spark, odd_dir).select("tconst").distinct().count()


def test_tsv_round_trip_keeps_odd_values(spark, tmp_out):
    # Invented rows: quotes, outer spaces, an empty string, accents, a backslash and nulls.
    rows = [("tt0000001", "movie", '"Quoted', " spaced ", 0, 1999, None, 90, "Drama,"),
            ("tt0000002", "short", "", "Ünïcødé \\ back", 1, None, None, None, None)]
    df = spark.createDataFrame(rows, TITLE_BASICS)
    for codec in (None, "gzip", "bzip2"):
        path = f"{tmp_out}/tsv-{codec}"
        files.write_tsv(df, path, compression=codec)
        back = files.read_tsv(spark, path, TITLE_BASICS)
        assert sorted(back.collect()) == sorted(df.collect())
    assert quality.compare_tables("t", df, back).first().equal


def test_round_trip_detects_a_change(spark):
    df = spark.createDataFrame([("a", None), ("b", "x")], "k string, v string")
    changed = spark.createDataFrame([("a", ""), ("b", "x")], "k string, v string")
    assert not quality.compare_tables("t", df, changed).first().equal
    moved = spark.createDataFrame([(None, "a"), ("x", "b")], "k string, v string")
    assert not quality.compare_tables("t", spark.createDataFrame([("a", None), ("x", "b")], "k string, v string"), moved).first().equal


def test_tsv_row_that_does_not_fit_fails(spark, tmp_out):
    from pyspark.sql.types import StructField, StructType, IntegerType, StringType

    schema = StructType([StructField("a", StringType()), StructField("b", IntegerType())])
    path = tmp_out + "/bad"
    spark.createDataFrame([("x\t1",), ("short",)], "value string").write.text(path)
    with pytest.raises(Exception):
        files.read_tsv(spark, path, schema, header=False).collect()
    path2 = tmp_out + "/bad2"
    spark.createDataFrame([("x\tnot-a-number",)], "value string").write.text(path2)
    with pytest.raises(Exception):
        files.read_tsv(spark, path2, schema, header=False).collect()


@pytest.mark.parametrize("end,codec", [(".tsv", None), (".tsv.gz", "gzip"), (".tsv.bz2", "bzip2")])
def test_reports_run_on_dumps(spark, small_dir, tmp_out, end, codec):
    for name in ("title_basics", "title_ratings", "title_principals", "name_basics"):
        files.write_tsv(spark.read.parquet(f"{small_dir}/{name}.parquet"), f"{tmp_out}/{name}{end}", compression=codec)
    for job in (jobs.table_row_counts, jobs.genre_ranking, jobs.top_rated_titles):
        assert sorted(job(spark, tmp_out).collect()) == sorted(job(spark, small_dir).collect())


@pytest.mark.parametrize("base", ["small_dir", "odd_dir"])
def test_dumps_under_published_names(spark, request, base, tmp_out):
    """Reports and the column profile read dumps whose columns stand in another order than the tables'."""
    base_dir = request.getfixturevalue(base)
    for name, end, codec in (("title_basics", "gz", "gzip"), ("title_ratings", "gz", "gzip"), ("title_principals", "bz2", "bzip2"), ("name_basics", "bz2", "bzip2")):
        table = read_table(spark, base_dir, name)
        files.write_tsv(table.select(table.columns[::-1]), f"{tmp_out}/{name.replace('_', '.')}.tsv.{end}", compression=codec)
    views = duckdb_views(base_dir)
    assert_same_rows(profile.dump_column_profile(spark, tmp_out), views.execute(profile.DUMP_COLUMN_PROFILE_SQL).fetchall())
    for job, sql in ((jobs.genre_counts, catalog.GENRE_COUNTS_SQL), (jobs.top_titles_per_actor, people.TOP_TITLES_PER_ACTOR_SQL),
                     (jobs.best_movies_per_year, ratings.BEST_MOVIES_PER_YEAR_SQL), (jobs.credits_with_names, people.CREDITS_WITH_NAMES_SQL)):
        assert_same_rows(job(spark, tmp_out), views.execute(sql).fetchall())


def test_dump_without_a_declared_column(spark, small_dir, tmp_out):
    files.write_tsv(read_table(spark, small_dir, "title_basics").drop("genres"), f"{tmp_out}/title.basics.tsv")
    with pytest.raises(ValueError, match="genres"):
        jobs.genre_counts(spark, tmp_out)
