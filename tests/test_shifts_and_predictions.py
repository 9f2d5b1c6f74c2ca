"""Shifts of ratings against a plain replay, and predicted scores against held-out ones."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marquee import jobs
from marquee.plans.critics import outlet_score_predictions
from marquee.streaming import feed
from marquee.streaming.feed_jobs import FeedRun
from marquee.streaming.shifts import rating_shifts


def brute_shifts(events):
    """All shifts of (tconst, received_at, collector, seq, rating) rows, each title's ratings gone through again after each."""
    titles, out = defaultdict(list), Counter()
    for tconst, *rest in sorted(events, key=lambda e: (e[0], e[1], e[2].encode(), e[3])):
        titles[tconst].append(rest)
    for tconst, rows in titles.items():
        n = 0
        while len(rows) > 16:
            level, up, down, zero = sum(r[3] for r in rows[:16]) / 16, 0, 0, {"up": 16, "down": 16}
            for i, (at, _, _, x) in enumerate(rows[16:], 16):
                up, down = max(0, up + x - level - 1), max(0, down + level - x - 1)
                if up > 12 or down > 12:
                    break
                zero = {"up": zero["up"] if up else i + 1, "down": zero["down"] if down else i + 1}
            else:
                break
            n, way = n + 1, "up" if up > 12 else "down"
            out[tconst, n, way, level, rows[zero[way]][0], at] += 1
            rows = rows[i + 1 :]
    return out


@pytest.mark.parametrize("base", ["small_dir", "odd_dir"])
def test_shifts_equal_a_replay(spark, request, base, tmp_out):
    """The feed comes in four files, in the order in which it was stored, with a stop after the second."""
    table = pq.read_table(f"{request.getfixturevalue(base)}/rating_feed.parquet")
    step = -(-table.num_rows // 4)
    for i in range(4):
        pq.write_table(table.slice(i * step, step), f"{tmp_out}/part-{i}.parquet")
        if i % 2:
            found = rating_shifts(FeedRun(spark, tmp_out, f"{tmp_out}-work", max_files_per_trigger=1))
    events = feed.valid_events(spark.read.parquet(tmp_out)).where("rating between 1 and 10")
    want = brute_shifts([tuple(r) for r in events.select("tconst", "received_at", "collector", "seq", "rating").collect()])
    assert Counter(tuple(r) for r in found.collect()) == want and want


def test_predicted_scores(spark, sf_dir):
    """A tenth of the scored pairs is held out; predictions must beat the outlets' means by far."""
    reviews = pq.read_table(f"{sf_dir}/critic_reviews.parquet").to_pandas().dropna(subset=["score"])
    pairs = reviews[["outlet", "tconst"]].drop_duplicates().sample(1000, random_state=1).assign(held_out=True)
    marked = reviews.merge(pairs, how="left", on=["outlet", "tconst"])
    known, held_out = marked[marked.held_out.isna()], marked[marked.held_out.notna()]
    rows = spark.createDataFrame(pa.Table.from_pandas(known[["outlet", "tconst", "score"]], preserve_index=False))
    got = outlet_score_predictions(rows).toPandas()
    assert len(got) == known.outlet.nunique() * known.tconst.nunique() - len(known[["outlet", "tconst"]].drop_duplicates())
    assert not got.duplicated(["outlet", "tconst"]).any() and got.predicted_score.between(0, 100).all()
    judged = held_out.merge(got, on=["outlet", "tconst"])
    error = lambda guess: np.sqrt(((judged.score - guess) ** 2).mean())
    assert len(judged) > 500
    assert error(judged.predicted_score) <= 0.7 * error(judged.outlet.map(known.groupby("outlet").score.mean()))


def test_no_scores(spark, odd_dir):
    assert jobs.outlet_score_predictions(spark, odd_dir).count() > 0
    assert outlet_score_predictions(spark.createDataFrame([("o", "t", None)], "outlet string, tconst string, score int")).count() == 0
