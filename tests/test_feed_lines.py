"""Feed-line rules on invented lines (made up for the test), one case per kind of dirty line."""

from datetime import datetime, timezone

from marquee.streaming.feed import classify, dedupe, valid_events

T0 = datetime(2026, 3, 6, 18, 0, tzinfo=timezone.utc)

CASES = [
    ("tt0000001\t7", None, "tt0000001", 7.0),
    ("tt0000001\t7.0", None, "tt0000001", 7.0),
    ("tt0000001\t6.5", None, "tt0000001", 6.5),
    ("tt0000001\t8\r", None, "tt0000001", 8.0),
    ("tt0000001 \t 9", None, "tt0000001 ", 9.0),
    ("tt0000001\t7\tmobile", None, "tt0000001", 7.0),
    ("TT0000001\t5", None, "TT0000001", 5.0),
    ("tt0000001\t42", None, "tt0000001", 42.0),
    ("tt0000001\t-3", None, "tt0000001", -3.0),
    ("tconst\trating", "header", "tconst", None),
    ("tconst", "header", "tconst", None),
    ("", "missing_field", "", None),
    ("tt0000001", "missing_field", "tt0000001", None),
    ("tt0000001\t", "bad_rating", "tt0000001", None),
    ("tt0000001\tten", "bad_rating", "tt0000001", None),
    ("tt0000001\t7,5", "bad_rating", "tt0000001", None),
    ("tt0000001\tNaN", "bad_rating", "tt0000001", None),
    ("tt0000001\t1e3", "bad_rating", "tt0000001", None),
    ("tt0000001\t" + "9" * 400, "bad_rating", "tt0000001", None),
]


def test_reasons_and_values(spark):
    rows = [(T0, "c1", i, line) for i, (line, *_rest) in enumerate(CASES)]
    feed = spark.createDataFrame(rows, "received_at timestamp, collector string, seq long, line string")
    got = {r.seq: (r.reason, r.tconst, r.rating) for r in classify(feed).collect()}
    for i, (line, reason, tconst, rating) in enumerate(CASES):
        assert got[i] == (reason, tconst, rating), line


def test_only_plain_decimal_numbers_are_ratings(spark):
    # Made-up fields, most of which a cast to a number would take.
    fields = {"+5": 5.0, "-.5 ": -0.5, "5.": 5.0, "\x005\x1f": 5.0, "5d": None, "0x1p3": None, "Infinity": None, "1 2": None, "+ 5": None, ".": None, "\xa05": None}
    feed = spark.createDataFrame([(T0, "c", i, f"tt0000001\t{f}") for i, f in enumerate(fields)] + [(T0, "c", 99, None)],
                                 "received_at timestamp, collector string, seq long, line string")
    got = {r.seq: (r.reason, r.rating) for r in classify(feed).collect()}
    assert got.pop(99) == ("bad_rating", None)
    assert got == {i: ("bad_rating" if n is None else None, n) for i, n in enumerate(fields.values())}
    plan = valid_events(feed)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan and "split(" not in plan


def test_dedupe_keeps_one_copy_per_key(spark):
    rows = [(T0, "c1", 1, "tt0000001\t7"), (T0, "c1", 1, "tt0000001\t7"), (T0, "c2", 1, "tt0000001\t7"),
            (T0, "c1", 2, "")]
    feed = spark.createDataFrame(rows, "received_at timestamp, collector string, seq long, line string")
    assert sorted((r.collector, r.seq) for r in dedupe(feed).collect()) == [("c1", 1), ("c1", 2), ("c2", 1)]
