"""Approximate reports that trade exactness for bounded memory and shuffle at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.pairs import credits_of
from marquee.operators.sketches import distinct_over_groups, heavy_hitters
from marquee.plans.ratings import rated_genre_elements
from marquee.streaming.feed import valid_events


def approx_distinct_collaborators(principals: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct co-stars per actor, from unions of per-title HyperLogLog sketches."""
    members = credits_of(principals).select(F.col("tconst").alias("group"), F.col("nconst").alias("member")).distinct()
    est = distinct_over_groups(members, lg_config_k)
    return est.select(F.col("member").alias("nconst"), F.col("est_reach").cast("bigint").alias("est_collaborators"))


def approx_rating_quantiles_per_genre(basics: DataFrame, ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact rated-element count and approximate median / 90th percentile of the rating per genre."""
    return rated_genre_elements(basics, ratings).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.percentile_approx("averageRating", [0.5, 0.9], accuracy).alias("__q"),
    ).select("genre", "n_titles", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def approx_feed_heavy_hitters(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles with more than ``share`` of all valid feed events, with estimated counts."""
    hits = heavy_hitters(valid_events(feed).select("tconst"), share)
    return hits.select(F.col("key").alias("tconst"), "est_count")
