"""Career, critic and dump reports against SQL, and the history of names over several dumps."""

import pytest

from marquee import jobs
from marquee.plans import careers, critics, history
from tests.conftest import assert_same_rows, duckdb_views

CASES = [
    ("career_moves", careers.CAREER_MOVES_SQL),
    ("person_profession_consistency", careers.PERSON_PROFESSION_CONSISTENCY_SQL),
    ("critic_public_gap", critics.CRITIC_PUBLIC_GAP_SQL),
    ("outlet_severity", critics.OUTLET_SEVERITY_SQL),
    ("reports_from_dumps", jobs.REPORTS_FROM_DUMPS_SQL),
]


@pytest.mark.parametrize("base", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, base, name, sql):
    base_dir = request.getfixturevalue(base)
    assert_same_rows(getattr(jobs, name)(spark, base_dir), duckdb_views(base_dir).execute(sql).fetchall())


def test_names_over_three_dumps(spark, tmp_out):
    """The dumps are made up."""
    folder = f"{tmp_out}/history"
    dump = lambda **names: spark.createDataFrame(list(names.items()), "tconst string, name string")
    changes = lambda label, **names: sorted(map(tuple, history.apply_dump(spark, folder, dump(**names), label).collect()))
    assert changes("1", a="A", b=None, c="C") == [("a", "added", None, "A"), ("b", "added", None, None), ("c", "added", None, "C")]
    second = [("a", "renamed", "A", "a"), ("c", "removed", "C", None)]
    assert changes("2", a="a", b=None) == second
    table = history.name_history(spark, folder).collect()
    assert changes("2", a="a", b=None) == second and changes("3", a="a", b=None) == []
    assert sorted(history.name_history(spark, folder).collect(), key=str) == sorted(table, key=str)
    assert changes("4", a="a", b="B", c="C") == [("b", "renamed", None, "B"), ("c", "added", None, "C")]
    rows = {tuple(r) for r in history.name_history(spark, folder).collect()}
    assert rows == {("a", "A", "1", "2"), ("a", "a", "2", None), ("b", None, "1", "4"), ("b", "B", "4", None),
                    ("c", "C", "1", "2"), ("c", "C", "4", None)}
    with pytest.raises(ValueError):
        changes("35", a="a")


def test_dump_row_that_does_not_fit_fails_reports_that_do_not_read_it(spark, tmp_out):
    # A made-up dump whose second title has text for its runtime.
    rows = ["tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres",
            "tt0000001\tmovie\tA\tA\t0\t1999\t\\N\t90\tDrama", "tt0000002\tmovie\tB\tB\t0\t1999\t\\N\tlong\tDrama"]
    for name, lines in (("good", rows[:2]), ("bad", rows)):
        spark.createDataFrame([(r,) for r in lines], "value string").coalesce(1).write.text(f"{tmp_out}/{name}/title_basics.tsv")
    assert [tuple(r) for r in jobs.genre_counts(spark, f"{tmp_out}/good").collect()] == [("Drama", 1)]
    with pytest.raises(Exception, match="runtimeMinutes"):
        jobs.genre_counts(spark, f"{tmp_out}/bad").collect()
