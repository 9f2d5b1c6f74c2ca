"""Ranking operators expressed as window functions.

``top_k_per_group`` uses ``row_number() <= k``, which Spark plans as a partial ``WindowGroupLimit`` before the
shuffle, so a hot group sends at most k rows per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number rows 1..n by a total order, tied rows getting different positions.

    The order must be total (end it with a key) for positions to be deterministic.  The numbering uses a
    global range sort followed by per-partition offsets, so it never gathers the rows into one task.  The
    offsets table has one row per sort partition, which bounds what is broadcast.
    """
    order_cols = _cols(order)
    sorted_df = df.orderBy(*order_cols)
    return _number_sorted(sorted_df, name)


def _number_sorted(sorted_df: DataFrame, name: str) -> DataFrame:
    # After the range-partitioned sort, monotonically_increasing_id() holds the partition index in its upper
    # bits and the row's place inside the partition in the lower 33 bits.  The sorted rows are checkpointed
    # so both uses below see the same partitions; only one count per partition meets in a single place.
    staged = (
        sorted_df.withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__pid", F.shiftright("__mid", 33))
        .withColumn("__local", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("__mid")
        .checkpoint(eager=True)
    )
    sizes = staged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__pid", "__offset")
    out = staged.join(F.broadcast(offsets), "__pid").withColumn(
        name, (F.col("__offset") + F.col("__local") + 1).cast("bigint")
    )
    return out.drop("__pid", "__local", "__offset")


def number_small(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number the rows of an already aggregated, small result (a few hundred rows at most) in one window."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """The first k rows of each group by ``order`` (ties cut by the order's later keys), numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def best_per_group(df: DataFrame, group: Sequence[str], value: Column | str) -> DataFrame:
    """Every row whose value equals its group's maximum; ties are all kept.  Null values never win.

    ``rank() = 1`` is planned with a partial group limit before the shuffle, so from a hot group only the
    rows tied for each partition's local maximum cross the network.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*group).orderBy(v.desc())
    return df.where(v.isNotNull()).withColumn("__rank", F.rank().over(w)).where(F.col("__rank") == 1).drop("__rank")


def join_to_group_max(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows equal to their group's maximum, as a grouped maximum joined back on the group (nulls match).

    Returns the same rows as :func:`best_per_group`; it suits SQL written as a join to a grouped subquery.
    The grouped side has one row per group and is joined with a null-safe equality, so a null group key is
    a group of its own.
    """
    best = df.where(F.col(value).isNotNull()).groupBy(*group).agg(F.max(value).alias("__best"))
    best = best.select(*[F.col(g).alias(f"__g_{g}") for g in group], "__best")
    cond = [df[g].eqNullSafe(best[f"__g_{g}"]) for g in group] + [df[value] == best["__best"]]
    return df.join(best, cond, "inner").select(*df.columns)
