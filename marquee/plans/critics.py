"""Critics' scores (0 to 100) against the public's ratings (1 to 10)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def critic_public_gap(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per rated title with scored reviews: their number and mean, the public's rating, and the critics' mean above it."""
    scores = reviews.where(F.col("score").isNotNull()).groupBy("tconst").agg(
        F.count(F.lit(1)).alias("n_reviews"), (F.avg("score") / 10).alias("critic_rating"))
    return scores.join(ratings.select("tconst", "averageRating"), "tconst").withColumn(
        "gap", F.col("critic_rating") - F.col("averageRating"))


def outlet_severity(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per outlet: scored reviews of rated titles, and how far they lie above the public's rating on average.

    Sums are taken per outlet and title first, so a title's many reviews meet its rating as a few rows.
    """
    scores = reviews.where(F.col("score").isNotNull()).groupBy("outlet", "tconst").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"))
    rated = scores.join(ratings.select("tconst", "averageRating"), "tconst")
    public = F.sum(F.col("n") * F.col("averageRating").cast("decimal(8,6)"))  # exact in any order
    return rated.groupBy("outlet").agg(
        F.sum("n").alias("n_reviews"), ((F.sum("s") / 10 - public.cast("double")) / F.sum("n")).alias("mean_gap"))


def outlet_score_predictions(reviews: DataFrame, shrinkage: float = 0.3, tolerance: float = 0.01) -> DataFrame:
    """The score that each outlet would give to every title that only others have scored: ``outlet``, ``tconst``,
    ``predicted_score`` from 0 to 100.

    A score is taken as the mean of all scores, plus what the outlet gives above it, plus how much better the title is.  Both
    are fitted in turn by least squares until no outlet's part moves by more than ``tolerance``.  Few reviews say little of a
    title, so its part is drawn towards 0, as if ``shrinkage`` more reviews had found it average.

    The result has a row for nearly every outlet and title.  Reviews without a score play no part.
    """
    scored = reviews.where("score is not null").groupBy("outlet", "tconst").agg(F.sum("score").alias("total"), F.count("score").alias("n")).checkpoint()
    mean = scored.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    above = lambda other: F.sum(F.col("total") - F.col("n") * (mean + F.col(other)))
    outlets, moved = scored.select("outlet", F.lit(0.0).alias("severity")).distinct().checkpoint(), tolerance + 1
    while moved > tolerance:
        titles = scored.join(outlets, "outlet").groupBy("tconst").agg(
            (above("severity") / (F.sum("n") + shrinkage)).alias("quality"), F.collect_set("outlet").alias("scored_by"))
        fitted = scored.join(titles, "tconst").groupBy("outlet").agg((above("quality") / F.sum("n")).alias("fitted"))
        fitted = outlets.join(fitted, "outlet").checkpoint()
        moved = fitted.agg(F.max(F.abs(F.col("fitted") - F.col("severity")))).first()[0] or 0.0
        outlets = fitted.select("outlet", F.col("fitted").alias("severity"))
    score = F.greatest(F.lit(0.0), F.least(F.lit(100.0), mean + F.col("severity") + F.col("quality")))
    pairs = titles.crossJoin(outlets).where(~F.array_contains("scored_by", F.col("outlet")))
    return pairs.select("outlet", "tconst", score.alias("predicted_score"))


# ---- reference SQL (DuckDB dialect) over views named after the tables ----

CRITIC_PUBLIC_GAP_SQL = """
SELECT tconst, count(*) AS n_reviews, avg(score) / 10 AS critic_rating, averageRating, avg(score) / 10 - averageRating AS gap
FROM critic_reviews JOIN title_ratings USING (tconst) WHERE score IS NOT NULL GROUP BY tconst, averageRating
"""

OUTLET_SEVERITY_SQL = """
SELECT outlet, count(*) AS n_reviews, (sum(score) / 10 - CAST(sum(CAST(averageRating AS DECIMAL(8, 6))) AS DOUBLE)) / count(*) AS mean_gap
FROM critic_reviews JOIN title_ratings USING (tconst) WHERE score IS NOT NULL GROUP BY outlet
"""
