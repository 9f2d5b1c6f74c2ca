"""Mergeable summaries: HyperLogLog unions for distinct counts and Misra-Gries counters for heavy hitters.

Both are built per partition or per group, travel as small fixed-size records, and are merged after the
shuffle, so a hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_over_groups(members: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(member, est_reach): estimated number of distinct *other* members sharing at least one group.

    Each group's members are summarised once in a HyperLogLog sketch; a member's reach is the union of the
    sketches of its groups, minus itself.  Only groups of two or more members are used, so a member without
    any co-member gets no row.  In its exact (coupon) mode, a sketch counts small sets exactly.
    """
    groups = members.groupBy("group").agg(
        F.hll_sketch_agg("member", lg_config_k).alias("sk"), F.count(F.lit(1)).alias("size")
    ).where(F.col("size") >= 2)
    reach = members.join(groups.select("group", "sk"), "group").groupBy("member").agg(
        F.hll_union_agg("sk", True).alias("u")
    )
    return reach.select("member", (F.hll_sketch_estimate("u") - 1).alias("est_reach"))


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, total = pd.Series(dtype="int64"), 0
        for batch in batches:
            seen = batch["key"].value_counts()
            total += int(seen.sum())
            # Back to `counters` entries after every batch: subtract the (counters + 1)-th largest count from the
            # larger ones and keep what stays positive.  In all, a count is too low by total / (counters + 1) at most.
            top = kept.add(seen, fill_value=0).sort_values(ascending=False, kind="stable")
            kept = top.iloc[:counters] - (top.iloc[counters] if len(top) > counters else 0)
            kept = kept[kept > 0]
        if not total:
            return
        yield pd.DataFrame({"key": list(kept.index.astype(str)) + [None],
                            "count": list(kept.astype("int64")) + [total]})

    return summarise


def heavy_hitters(keys: DataFrame, share: float, error: float | None = None) -> DataFrame:
    """(key, est_count) for every key holding more than ``share`` of all rows, from mergeable summaries.

    Each partition sends at most ``1 / error`` counters (error defaults to share / 20); the summed
    estimates undercount by at most ``error * N``.  Keys whose estimate reaches ``(share - error) * N``
    are reported, so every key above ``share * N`` is found and none below ``(share - 2 * error) * N`` is.
    """
    error = error or share / 20.0
    counters = int(1.0 / error) + 1
    summaries = keys.select(F.col(keys.columns[0]).cast("string").alias("key")).mapInPandas(
        _misra_gries(counters), "key string, count long"
    )
    merged = summaries.groupBy("key").agg(F.sum("count").alias("est_count"))
    total = merged.where(F.col("key").isNull()).select(F.col("est_count").alias("__n"), F.lit(1).alias("__j"))
    candidates = merged.where(F.col("key").isNotNull()).withColumn("__j", F.lit(1))
    # The total is one row: broadcasting it is bounded by construction.
    return (
        candidates.join(F.broadcast(total), "__j")
        .where(F.col("est_count") >= F.lit(share - error) * F.col("__n"))
        .select("key", "est_count")
    )
