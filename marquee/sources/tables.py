"""Typed access to the tables under one base folder.

A table is Parquet (``<name>.parquet``) or else a tab-separated dump, plain or compressed (``<name>.tsv``, ``.tsv.gz`` or
``.tsv.bz2``).  Dumps are also found under the names they are published with: ``title.basics.tsv.gz`` is ``title_basics``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import ALL_TABLES
from marquee.sources.files import path_exists, read_tsv_by_header

DUMPS = (".tsv", ".tsv.gz", ".tsv.bz2")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def published_name(name: str) -> str:
    """``title.basics`` for ``title_basics``."""
    return name.replace("_", ".", 1)


def dump_path(spark: SparkSession, base_dir: str, name: str) -> str | None:
    """The table's dump, if it has one and no Parquet."""
    if path_exists(spark, table_path(base_dir, name)):
        return None
    files = (f"{base_dir.rstrip('/')}/{own}{end}" for own in (name, published_name(name)) for end in DUMPS)
    return next((path for path in files if path_exists(spark, path)), None)


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema.

    A Parquet file whose column types differ fails the scan; so does a dump's row that doesn't fit, whatever columns a
    job uses.
    """
    schema = schema or ALL_TABLES[name]
    if dump := dump_path(spark, base_dir, name):
        rows = read_tsv_by_header(spark, dump, schema)
        # Uses every column, so that values are checked which the job doesn't read.
        rows = rows.where(F.length(F.concat_ws("", *(F.col(c).cast("string") for c in rows.columns))) >= 0)
        return enforce_schema(rows, schema, name)
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def required_columns_check(schema: T.StructType) -> Column | None:
    """A predicate that is true on rows whose non-nullable columns are filled, or None if all are nullable."""
    required = [F.col(f.name).isNotNull() for f in schema.fields if not f.nullable]
    if not required:
        return None
    return reduce(lambda a, b: a & b, required)


def enforce_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Fail the job on the first row whose required columns are missing.

    The check is a filter that raises, so it runs inside the scan stage with no extra pass over the data.
    """
    check = required_columns_check(schema)
    if check is None:
        return df
    return df.where(F.assert_true(check, F.lit(f"{table}: row with a missing required column")).isNull())


def check_stored_schema(stored: T.StructType, schema: T.StructType, table: str) -> None:
    """Raise if a declared column is missing or stored with another type, even one that no query would read."""
    types = {f.name: f.dataType for f in stored.fields}
    for f in schema.fields:
        if f.name not in types:
            raise ValueError(f"{table}: column {f.name} is missing")
        if types[f.name] != f.dataType:
            raise ValueError(f"{table}: column {f.name} is {types[f.name].simpleString()}, not {f.dataType.simpleString()}")


def read_table_strict(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; a missing column, a wrong type in any file or an empty required column fails the job."""
    schema = ALL_TABLES[name]
    if dump_path(spark, base_dir, name):
        return read_table(spark, base_dir, name, schema)
    check_stored_schema(spark.read.option("mergeSchema", "true").parquet(table_path(base_dir, name)).schema, schema, name)
    return enforce_schema(read_table(spark, base_dir, name, schema), schema, name)
