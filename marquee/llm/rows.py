"""What tells the rows of a table of texts apart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(id_column: str, text_column: str) -> Column:
    """A row's id with a hash of its text, so that decisions on one text don't reach another that has its id.

    As a struct it also joins rows whose id is null, and orders like the id.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))


def spare_name(rows: DataFrame, name: str) -> str:
    """The name, with underscores before it until no column of the table has it."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name
