"""Sliding windows from one-minute buckets.

A sliding window of n one-minute slides is the sum of n consecutive one-minute buckets, so the stream only has to
store sums per (minute, key), and the expansion into windows happens on aggregated rows.  A minute may have several
buckets of one key, from different batches.  Means are exact: a window's mean is the sum of its buckets' rating sums
over the sum of their counts, and the triangular-weighted mean weights each bucket by its age.  Minutes are whole UTC
minutes of ``received_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group

#: Microseconds of a minute.
MINUTE = 60_000_000

#: 2 ** 13 registers: a standard error of about 1.2%.
SKETCH_SIZE = 13


def _per_minute(events: DataFrame, keys: Sequence[str], *sums: Column) -> DataFrame:
    minutes = events.groupBy(F.window("received_at", "1 minute").alias("w"), *keys).agg(*sums)
    return minutes.select(F.col("w.start").alias("minute"), *minutes.columns[1:])


def minute_buckets(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(minute, *keys, n, s): events and rating sum per minute and key."""
    return _per_minute(events, keys, F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))


#: How several rows of one key become one, by what a column holds.  All other columns are the key.
MERGES = {"n": F.sum, "s": F.sum, "n_valid": F.sum, "numbers": F.bit_or, "first_seen": F.min, "last_seen": F.max, "newest": F.max, "titles": F.hll_union_agg}


def merge_buckets(buckets: DataFrame) -> DataFrame:
    """One bucket for each key: sums, extremes and sketches of several batches are added up."""
    keys = [c for c in buckets.columns if c not in MERGES]
    return buckets.groupBy(*keys).agg(*(MERGES[c](c).alias(c) for c in buckets.columns if c in MERGES)).select(buckets.columns)


def minute_sketches(events: DataFrame) -> DataFrame:
    """(minute, titles): a HyperLogLog sketch of each minute's titles."""
    return _per_minute(events, [], F.hll_sketch_agg("tconst", SKETCH_SIZE).alias("titles"))


def minute_lateness(classified: DataFrame, slides: int = 10) -> DataFrame:
    """(minute, tconst, n_late, n, s, newest) from lines with ``newest_before``, the latest arrival stored before them.

    ``n_late`` is how many of the windows that hold the line had ended by then.  Rejected lines have no title.
    """
    ended = F.floor(F.col("newest_before") / MINUTE) - F.floor(F.unix_micros("received_at") / MINUTE)
    lines = classified.withColumn("tconst", F.when(F.col("reason").isNull(), F.col("tconst"))).withColumn(
        "n_late", F.least(F.greatest(ended, F.lit(0)), F.lit(slides)))
    return _per_minute(lines, ["tconst", "n_late"], F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
                       F.max(F.unix_micros("received_at")).alias("newest"))


def corrected_means(buckets: DataFrame, slides: int = 10) -> DataFrame:
    """(window_end, tconst, first_n, first_avg, final_n, final_avg): a window's mean as first published, and with late lines."""
    bucket = F.when(F.col("n").isNotNull(), F.struct("first_end", "n", "s", "n_late"))
    held = each_window(spells(buckets.where(F.col("tconst").isNotNull()), ["tconst"], slides, inside=F.collect_list(bucket),
                              late=F.max("n_late"), final_n=F.sum("n"), final_s=F.sum("s")))

    def first(column: str) -> Column:
        on_time = F.filter("inside", lambda b: F.col("__end") - b["first_end"] >= b["n_late"])
        total = F.aggregate(on_time, F.lit(0).cast(buckets.schema[column].dataType), lambda total, b: total + b[column])
        return F.when(F.col("late") > 0, total).otherwise(F.col(f"final_{column}")).alias(f"first_{column}")

    sums = held.select("window_end", "tconst", first("n"), first("s"), "final_n", "final_s")
    first_avg = F.when(F.col("first_n") > 0, F.col("first_s") / F.col("first_n"))
    return sums.select("window_end", "tconst", "first_n", first_avg.alias("first_avg"), "final_n",
                       (F.col("final_s") / F.col("final_n")).alias("final_avg"))


def minute_lines(classified: DataFrame) -> DataFrame:
    """(minute, collector, block, n, n_valid, numbers): lines received, copies included, and how many of them are valid events.

    Collectors number their lines in a row, so 64 numbers share a block, in which each is a bit of ``numbers``.
    """
    blocks = classified.withColumn("block", F.shiftright("seq", 6))
    number = F.expr("shiftleft(1L, int(seq & 63))")
    return _per_minute(blocks, ["collector", "block"], F.count(F.lit(1)).alias("n"),
                       F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"), F.bit_or(number).alias("numbers"))


def expand(buckets: DataFrame, span: int) -> DataFrame:
    """Each bucket once per window end it belongs to, with its age a (0 = the window's last minute)."""
    return buckets.select("*", F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("age")).withColumn(
        "window_end", F.col("minute") + F.make_dt_interval(mins=F.col("age") + 1)
    )


def spells(buckets: DataFrame, keys: Sequence[str], span: int, **held: Column) -> DataFrame:
    """(*keys, first_end, next_end, *held): aggregates of the buckets that a key's windows of ``span`` minutes hold.

    They stay the same for all window ends from ``first_end`` until before ``next_end``, both in minutes since 1970: until a
    bucket comes in or falls out.  So a bucket is sorted twice, however long the windows are.
    """
    enters = F.floor(F.unix_seconds("minute") / 60) + 1
    values = [c for c in buckets.columns if c not in ("minute", *keys)]
    points = buckets.select(*keys, *values, F.posexplode(F.array(enters, enters + span)).alias("out", "first_end"))
    points = points.select(*keys, "first_end", *(F.when(F.col("out") == 0, F.col(c)).alias(c) for c in values))
    order = Window.partitionBy(*keys).orderBy("first_end")
    inside = order.rangeBetween(1 - span, 0)
    rows = points.select(*keys, "first_end", F.lead("first_end").over(order).alias("next_end"), F.count("n").over(inside).alias("__n"),
                         *(column.over(inside).alias(name) for name, column in held.items()))
    return rows.where("next_end > first_end and __n > 0").drop("__n")


def each_window(rows: DataFrame) -> DataFrame:
    """A row of :func:`spells` for each of its window ends, as ``window_end``."""
    ends = F.explode(F.sequence("first_end", F.col("next_end") - 1))
    return rows.select("*", ends.alias("__end")).withColumn("window_end", F.timestamp_seconds(F.col("__end") * 60)).drop("first_end", "next_end")


def _sliding_spells(buckets: DataFrame, keys: Sequence[str], slides: int) -> DataFrame:
    rows = spells(buckets, keys, slides, n_ratings=F.sum("n"), total=F.sum("s"))
    return rows.select(*keys, "first_end", "next_end", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("avg_rating"))


def sliding_means(buckets: DataFrame, keys: Sequence[str], slides: int = 10) -> DataFrame:
    """(window_end, *keys, n_ratings, avg_rating) over windows of ``slides`` minutes ending at each minute."""
    return each_window(_sliding_spells(buckets, keys, slides)).select("window_end", *keys, "n_ratings", "avg_rating")


def stacked_means(buckets: DataFrame, keys: Sequence[str], slides: int = 10, least: DataFrame | None = None) -> DataFrame:
    """(window_end, *keys, weight_sum, avg_rating): the mean of ``slides``-minute means taken again over
    ``slides`` minutes, i.e. a bucket of age a (0 .. 2n-2) weighted min(a + 1, 2n - 1 - a).

    With ``least`` (window_end, least), only means that reach their window's least one are returned.
    """
    span = 2 * slides - 1
    bucket = F.when(F.col("n").isNotNull(), F.struct("first_end", "n", "s"))
    held = each_window(spells(buckets, keys, span, inside=F.collect_list(bucket), highest=F.max(F.col("s") / F.col("n"))))
    if least is not None:
        # No mean is above its highest minute.
        held = held.join(F.broadcast(least), "window_end", "left").where("least is null or highest >= least")

    def weighted(column: str) -> Column:
        def add(total: Column, b: Column) -> Column:
            age = F.col("__end") - b["first_end"]
            return total + F.least(age + 1, F.lit(span) - age) * b[column]
        return F.aggregate("inside", F.lit(0).cast(buckets.schema[column].dataType), add)

    kept = [] if least is None else ["least"]
    sums = held.select("window_end", *keys, *kept, weighted("n").alias("weight_sum"), weighted("s").alias("total"))
    means = sums.select("window_end", *keys, *kept, "weight_sum", (F.col("total") / F.col("weight_sum")).alias("avg_rating"))
    return means if least is None else means.where("least is null or avg_rating >= least").drop("least")


def sliding_distinct(buckets: DataFrame, slides: int = 10) -> DataFrame:
    """(window_end, n_events, n_titles) from per-(minute, tconst) buckets."""
    alike = _sliding_spells(buckets, ["tconst"], slides).groupBy("first_end", "next_end").agg(
        F.sum("n_ratings").alias("n_events"), F.count("tconst").alias("n_titles"))
    return each_window(alike).groupBy("window_end").agg(F.sum("n_events").alias("n_events"), F.sum("n_titles").alias("n_titles"))


def sliding_estimates(sketches: DataFrame, slides: int = 10) -> DataFrame:
    """(window_end, est_titles): the union of the window's sketches, without its titles."""
    return expand(sketches, slides).groupBy("window_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("est_titles"))


def rank_windows(means: DataFrame, k: int = 3, by: str = "avg_rating") -> DataFrame:
    """The first k titles of each window by descending ``by``, ties by title id, numbered 1..k."""
    return top_k_per_group(means, ["window_end"], [F.desc(by), F.asc("tconst")], k, "rank")


def rank_sliding_means(buckets: DataFrame, k: int = 3, by: str = "avg_rating", slides: int = 10) -> DataFrame:
    """:func:`rank_windows` of :func:`sliding_means` per title.

    Of titles that are in the same windows with the same values throughout, only the first k can be among a window's first k.
    """
    rows = top_k_per_group(_sliding_spells(buckets, ["tconst"], slides), ["first_end", "next_end"], [F.desc(by), F.asc("tconst")], k, "rank")
    return rank_windows(each_window(rows.drop("rank")).drop("__end"), k, by)


def rank_stacked_means(buckets: DataFrame, k: int = 3, share: int = 16) -> DataFrame:
    """:func:`rank_windows` of :func:`stacked_means` per title.

    One in ``share`` titles is looked at first: the best of k groups of them show what a window's first k reach at least.
    Then windows are made only of titles with a minute that reaches it, and of these only those that do are put in order.
    """
    number = F.xxhash64("tconst")
    some = stacked_means(buckets.where(F.pmod(number, F.lit(share)) == 0), ["tconst"])
    group = F.pmod(F.shiftright(number, 32), F.lit(k)).alias("group")
    best = some.groupBy("window_end", group).agg(F.max("avg_rating").alias("best"))
    # A little less, as equal means may differ by rounding.
    reached = (F.min("best") - F.abs(F.min("best")) * 1e-9).alias("least")
    least = best.groupBy("window_end").agg(reached, F.count("best").alias("groups")).where(F.col("groups") == k).drop("groups")
    return rank_windows(stacked_means(_reaching(buckets, least, 19), ["tconst"], least=least), k)


def _reaching(buckets: DataFrame, least: DataFrame, span: int) -> DataFrame:
    """The buckets of titles that have a minute whose mean reaches the least one of a window of ``span`` minutes that holds it.

    No other title's mean can reach it there.  A window without a least mean is reached by all.
    """
    held = least.select("least", F.explode(F.sequence(F.lit(1), F.lit(span))).alias("before"), "window_end")
    minutes = held.groupBy((F.col("window_end") - F.make_dt_interval(mins=F.col("before"))).alias("minute")).agg(
        F.min("least").alias("least"), F.count("least").alias("windows")).where(F.col("windows") == span)
    high = buckets.join(F.broadcast(minutes), "minute", "left").where("least is null or s / n >= least")
    return buckets.join(high.select("tconst").distinct(), "tconst", "left_semi")


def minute_quality(lines: DataFrame) -> DataFrame:
    """Per minute, which is a window of its own: lines, valid and rejected ones (copies included) and different ones.

    Lines without a number all differ.
    """
    blocks = merge_buckets(lines)
    return blocks.groupBy(F.col("minute").alias("minute_start")).agg(
        F.sum("n").alias("n_lines"), F.sum("n_valid").alias("n_valid"),
        (F.sum("n") - F.sum("n_valid")).alias("n_rejected"),
        F.sum(F.when(F.col("block").isNull(), F.col("n")).otherwise(F.bit_count("numbers"))).alias("n_distinct"),
    ).withColumn("window_end", F.col("minute_start") + F.make_dt_interval(mins=F.lit(1)))
