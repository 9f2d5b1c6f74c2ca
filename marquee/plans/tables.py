"""Whole-table reports: row counts of the catalogue dumps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows (repeats and rows with nulls all count).

    Each count is a partial + final aggregate of its own scan; the per-table rows are unioned.
    """
    rows = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
            for name, df in tables.items()]
    return reduce(DataFrame.unionByName, rows)


# Reference SQL (DuckDB dialect) over views named after the tables.
TABLE_ROW_COUNTS_SQL = """
SELECT 'title_basics' AS table_name, count(*) AS n_rows FROM title_basics
UNION ALL SELECT 'title_ratings', count(*) FROM title_ratings
UNION ALL SELECT 'title_principals', count(*) FROM title_principals
UNION ALL SELECT 'name_basics', count(*) FROM name_basics
"""
