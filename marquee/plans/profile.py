"""What the columns of published dumps hold, before any of it is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import CATALOGUE
from marquee.sources.files import read_tsv_named_by_header
from marquee.sources.tables import dump_path, published_name


def column_profile(rows: DataFrame) -> DataFrame:
    """Per column of text: rows, missing values, different values, and rows that hold the most frequent one.

    All columns are profiled in one pass.  Values are counted before they are shuffled, so a value that fills a column
    costs no more than a rare one.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in rows.columns))
    counts = rows.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("n_missing"),
        F.count_if(present).alias("n_distinct"), F.coalesce(F.max(F.when(present, F.col("n"))), F.lit(0)).alias("n_top"))


def dump_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of the four catalogue dumps in a folder, their columns found by the header lines.

    A column with few missing and as many different values as rows may be a key; one with a high ``n_top`` is skewed.  A
    dump without rows has no profile.
    """
    profiles = []
    for name in CATALOGUE:
        path = dump_path(spark, folder, name)
        if path is None:
            raise FileNotFoundError(f"{folder} holds no dump of {name}")
        profile = column_profile(read_tsv_named_by_header(spark, path))
        profiles.append(profile.select(F.lit(published_name(name)).alias("dump"), *profile.columns))
    return reduce(DataFrame.union, profiles)


def _profile_sql(name: str, column: str) -> str:
    return f"""
SELECT '{published_name(name)}' AS dump, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_missing,
       count(DISTINCT {column}) AS n_distinct,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {name} WHERE {column} IS NOT NULL GROUP BY {column})), 0) AS n_top
FROM {name} HAVING count(*) > 0
"""


# DuckDB SQL over the tables that the dumps were made from.
DUMP_COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql(name, c) for name, schema in CATALOGUE.items() for c in schema.fieldNames())
