"""Approximate reports checked against exact answers within their stated error bounds."""

import pandas as pd

from marquee import jobs
from marquee.operators.sketches import heavy_hitters
from marquee.plans import ratings
from marquee.streaming import feed_jobs as fj
from tests.conftest import duckdb_views


def test_distinct_collaborators_within_bounds(spark, sf_dir):
    est = jobs.approx_distinct_collaborators(spark, sf_dir)
    exact = jobs.distinct_collaborator_counts(spark, sf_dir)
    j = est.join(exact, "nconst", "full").toPandas()
    assert j.est_collaborators.notna().all() and j.n_collaborators.notna().all()
    small = j[j.n_collaborators < 100]
    assert (small.est_collaborators == small.n_collaborators).all()
    rel = (j.est_collaborators / j.n_collaborators - 1).abs()
    assert (rel <= 0.15).all() and (rel <= 0.05).mean() >= 0.95


def test_rating_quantiles_within_rank_bounds(spark, sf_dir):
    got = jobs.approx_rating_quantiles_per_genre(spark, sf_dir).toPandas().set_index("genre")
    con = duckdb_views(sf_dir)
    elems = con.execute(ratings._RATED_ELEMENTS_SQL).df()
    for genre, grp in elems.groupby("genre"):
        values = sorted(grp.averageRating)
        n = len(values)
        assert got.loc[genre, "n_titles"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got.loc[genre, col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_feed_heavy_hitters(spark, sf_dir):
    got = {r.tconst: r.est_count for r in jobs.approx_feed_heavy_hitters(spark, sf_dir).collect()}
    events = duckdb_views(sf_dir).execute(fj.PARSE_RATING_FEED_SQL).df()
    n = len(events)
    counts = events.tconst.value_counts()
    for t, c in counts.items():
        if c > 0.01 * n:
            assert t in got
        if c < 0.009 * n:
            assert t not in got
    for t, e in got.items():
        assert abs(e - counts[t]) <= 0.001 * n


def test_heavy_hitters_across_many_partitions(spark):
    # Invented keys: one hot key with a third of the rows spread over 16 partitions, plus a long tail.
    rows = [("hot",)] * 3000 + [("warm",)] * 200 + [(f"k{i}",) for i in range(5800)]
    df = spark.createDataFrame(rows, "k string").repartition(16)
    got = {r.key: r.est_count for r in heavy_hitters(df, 0.01).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.001 * 9000 and abs(got["warm"] - 200) <= 0.001 * 9000


def test_window_unique_titles_within_bounds(spark, sf_dir):
    est = jobs.approx_window_unique_titles(spark, sf_dir)
    exact = duckdb_views(sf_dir).execute(fj.STREAM_WINDOW_UNIQUE_TITLES_SQL).df()
    got = est.toPandas()
    got["window_end"] = pd.to_datetime(got.window_end).dt.tz_localize(None)
    exact["window_end"] = pd.to_datetime(exact.window_end).dt.tz_localize(None)
    j = got.merge(exact, on="window_end", how="outer")
    assert j.est_titles.notna().all() and j.n_titles.notna().all()
    rel = (j.est_titles / j.n_titles - 1).abs()
    assert (rel <= 0.15).all() and (rel <= 0.05).mean() >= 0.95
