"""Co-credit pairs: persons credited on a common title.

Credits are first reduced to one row per (tconst, nconst) carrying the number of rows, so repeated credits
never multiply the self-join; a pair's multiplicity is then the product of the two counts.  The self-join
is an equi-join on tconst, so each title's pairs are built inside one join partition and adaptive skew
handling splits a title whose cast is unusually large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTING = ("actor", "actress")


def credits_of(principals: DataFrame, categories: Sequence[str] = ACTING) -> DataFrame:
    """Credit rows whose category is exactly one of ``categories`` (case matters)."""
    return principals.where(F.col("category").isin(list(categories)))


def cast_rows(credits: DataFrame) -> DataFrame:
    """One row per (tconst, nconst) with ``n_rows``, the number of credit rows it stands for."""
    return credits.groupBy("tconst", "nconst").agg(F.count(F.lit(1)).alias("n_rows"))


def ordered_pairs(cast: DataFrame) -> DataFrame:
    """Every ordered pair (a, b) of different persons on a title, with ``n_row_pairs`` = rows(a) * rows(b)."""
    a = cast.select("tconst", F.col("nconst").alias("a"), F.col("n_rows").alias("n_a"))
    b = cast.select("tconst", F.col("nconst").alias("b"), F.col("n_rows").alias("n_b"))
    return (
        a.join(b, "tconst")
        .where(F.col("a") != F.col("b"))
        .select("tconst", "a", "b", (F.col("n_a") * F.col("n_b")).alias("n_row_pairs"))
    )


def unordered_pairs(cast: DataFrame) -> DataFrame:
    """Every unordered pair a < b (by bytes) of different persons on a title: half the rows of the ordered form."""
    a = cast.select("tconst", F.col("nconst").alias("a"))
    b = cast.select("tconst", F.col("nconst").alias("b"))
    return a.join(b, "tconst").where(F.col("a") < F.col("b"))


def pair_title_counts(cast: DataFrame) -> DataFrame:
    """Distinct shared titles per unordered pair (person_a < person_b)."""
    return (
        unordered_pairs(cast)
        .groupBy(F.col("a").alias("person_a"), F.col("b").alias("person_b"))
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )


def both_directions(pairs: DataFrame) -> DataFrame:
    """Turn unordered pair rows (person_a, person_b, ...) into (nconst, other, ...) rows in both directions."""
    rest = [c for c in pairs.columns if c not in ("person_a", "person_b")]
    fwd = pairs.select(F.col("person_a").alias("nconst"), F.col("person_b").alias("other"), *rest)
    back = pairs.select(F.col("person_b").alias("nconst"), F.col("person_a").alias("other"), *rest)
    return fwd.unionByName(back)
