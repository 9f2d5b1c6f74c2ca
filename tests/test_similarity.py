"""Top-k Jaccard neighbours: the split by member degree must not change the exact answer."""

import random

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators import similarity
from marquee.operators.similarity import top_k_jaccard
from marquee.plans import people
from tests.conftest import assert_same_rows, duckdb_views


@pytest.mark.parametrize("heavy_degree", [1, 3, 10**9])
def test_degree_split_is_exact(spark, small_dir, heavy_degree):
    p = spark.read.parquet(small_dir + "/title_principals.parquet")
    got = people.similar_titles_by_cast(p, heavy_degree=heavy_degree)
    assert_same_rows(got, duckdb_views(small_dir).execute(people.SIMILAR_TITLES_BY_CAST_SQL).fetchall())


def test_job_matches_sql(spark, sf_dir):
    assert_same_rows(jobs.similar_titles_by_cast(spark, sf_dir),
                     duckdb_views(sf_dir).execute(people.SIMILAR_TITLES_BY_CAST_SQL).fetchall())


def test_hot_member_and_ties(spark):
    # Invented sets: member "h" is in every group, so with heavy_degree=2 all pairs go through the heavy path.
    rows = [("g1", "h"), ("g1", "a"), ("g2", "h"), ("g3", "h"), ("g3", "b"), ("g3", "c"), ("g4", "h"), ("g4", "a"),
            ("g5", "h"), ("g6", "x")]
    members = spark.createDataFrame(rows, "group string, member string")
    got = {(r.group, r.rank): (r.other, r.n_shared, round(r.similarity, 9))
           for r in top_k_jaccard(members, k=2, heavy_degree=2).collect()}
    assert got[("g1", 1)] == ("g4", 2, 1.0)
    assert got[("g1", 2)] == ("g2", 1, 0.5)
    assert got[("g2", 1)] == ("g5", 1, 1.0)
    assert got[("g2", 2)] == ("g1", 1, 0.5)
    assert ("g6", 1) not in got


def test_prolific_members_in_many_combinations(spark):
    # Invented sets: each holds some of eight members, all of whom are in many groups.
    draw = random.Random(3)
    rows = [(f"g{g:03}", f"m{m}") for g in range(150) for m in draw.sample(range(8), draw.randint(1, 5))]
    rows += [(f"g{g:03}", f"own{draw.randrange(90)}") for g in range(150)]
    members = spark.createDataFrame(rows, "group string, member string")
    want = sorted(top_k_jaccard(members, heavy_degree=10**9).collect())
    for longest in (0, 2, 8):
        assert sorted(top_k_jaccard(members, heavy_degree=20, long_signature=longest).collect()) == want
    signed = members.where("member like 'm%'").groupBy("group").agg(
        F.count("*").cast("int").alias("size"), F.sort_array(F.collect_list("member")).alias("sig"))
    counts = similarity._signature_candidates(signed, 5, 8).groupBy("sig", "heavy").count()
    assert counts.agg(F.max("count")).first()[0] == 6
