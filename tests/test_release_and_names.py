"""The catalogue's release, its cube and near names, against SQL and a plain comparison of all names."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import catalog, release
from marquee.plans.name_neighbours import name_neighbours
from marquee.sources.tables import read_table
from tests.conftest import assert_same_rows, duckdb_views


@pytest.mark.parametrize("base", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", [("catalogue_cube", catalog.CATALOGUE_CUBE_SQL), ("catalogue_release", release.CATALOGUE_RELEASE_SQL)])
def test_matches_sql(spark, request, base, name, sql):
    base_dir = request.getfixturevalue(base)
    assert_same_rows(getattr(jobs, name)(spark, base_dir), duckdb_views(base_dir).execute(sql).fetchall())


def test_release_is_consistent_and_replaced_as_a_whole(spark, small_dir, tmp_out):
    jobs.catalogue_release(spark, small_dir, tmp_out)
    tables = {name: release.read_release(spark, tmp_out, name) for name in ("title_basics", "title_ratings", "title_principals", "name_basics")}
    assert all(tables[name].columns == read_table(spark, small_dir, name).columns for name in tables)
    assert tables["title_ratings"].join(tables["title_basics"], "tconst", "left_anti").count() == 0
    assert tables["title_principals"].join(tables["name_basics"], "nconst", "left_anti").count() == 0
    left_out = release.read_release(spark, tmp_out, "title_principals", left_out=True)
    assert left_out.count() + tables["title_principals"].count() == read_table(spark, small_dir, "title_principals").count()
    # A second release that broke off before its counts were written isn't seen.
    tables["title_basics"].limit(1).withColumn("outcome", F.lit("released")).write.partitionBy("outcome").parquet(f"{tmp_out}/release=2/title_basics")
    assert release.read_release(spark, tmp_out, "title_basics").count() == tables["title_basics"].count() > 1
    release.publish(spark, tmp_out, {name: rows.limit(1).withColumn("outcome", F.lit("released")) for name, rows in tables.items()})
    assert release.read_release(spark, tmp_out, "title_basics").count() == 1


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_name_neighbours_equal_all_comparisons(spark):
    """Made-up names of all lengths, many of them edited copies of others."""
    draw = random.Random(4)
    names = ["", "a", "7", "ab", "Part 1", "Part 2", "Part 12", "Part 1 2", "Épisode", "Episode", "日本", "日本語"]
    for length in (3, 5, 12, 21, 22, 23, 24, 25, 26, 27, 60, 300):
        for _ in range(4):
            name = "".join(draw.choices("abcdé 1", k=length))
            names.append(name)
            for n_edits in (1, 2, 2, 2, 3):
                new = list(name)
                for _ in range(n_edits):
                    at = draw.randrange(len(new))
                    new[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "é", "a"])
                names.append("".join(new))
    numbers = lambda name: "".join(c if c in "0123456789" else " " for c in name).split()
    count = Counter(names)
    want = {(a, b, n, count[a], count[b]) for a in count for b in count if a.encode() < b.encode() and abs(len(a) - len(b)) < 3
            and numbers(a) == numbers(b) and (n := edits(a, b)) <= 2}
    got = name_neighbours(spark.createDataFrame([(name,) for name in [*names, None]], "primaryTitle string")).collect()
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want


def test_names_under_all_their_keys_are_not_broadcast(spark, capsys):
    titles = spark.createDataFrame([("The Long Road",), ("The Lone Road",)], "primaryTitle string")
    pairs = name_neighbours(titles)
    assert [r.n_edits for r in pairs.collect()] == [1]
    pairs.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
