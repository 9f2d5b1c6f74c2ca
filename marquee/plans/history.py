"""A history of titles' names, kept from one dump of the catalogue to the next.

The history folder holds what each dump changed, ``dump=<label>/``, so applying a dump writes only its changes.  Labels
sort in the order of the dumps, as dates do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.files import path_exists

CHANGES = "tconst string, change string, old_name string, new_name string"


def name_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Titles that only one of two dumps has, or that have different names in them; both have ``tconst`` and ``name``."""
    before = old.select("tconst", F.col("name").alias("old_name"), F.lit(True).alias("was"))
    after = new.select("tconst", F.col("name").alias("new_name"), F.lit(True).alias("is"))
    change = (F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed")
              .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "renamed"))
    return before.join(after, "tconst", "full").select("tconst", change.alias("change"), "old_name", "new_name").where("change is not null")


def _changes(spark: SparkSession, history_dir: str) -> DataFrame:
    schema = f"{CHANGES}, dump string"
    return spark.read.schema(schema).parquet(history_dir) if path_exists(spark, history_dir) else spark.createDataFrame([], schema)


def apply_dump(spark: SparkSession, history_dir: str, dump: DataFrame, label: str) -> DataFrame:
    """Add a dump (``tconst``, ``name``) to the history and return what it changed.

    A label that was applied before changes nothing.  Dumps are applied in the order of their labels.
    """
    out = f"{history_dir.rstrip('/')}/dump={label}"
    if not path_exists(spark, f"{out}/_SUCCESS"):
        changes = _changes(spark, history_dir)
        if not changes.where(F.col("dump") > label).isEmpty():
            raise ValueError(f"a dump later than {label} was applied before")
        last = changes.where(F.col("dump") < label).groupBy("tconst").agg(F.max_by(F.struct("change", "new_name"), "dump").alias("last"))
        held = last.where("last.change != 'removed'").select("tconst", F.col("last.new_name").alias("name"))
        name_changes(held, dump).write.mode("overwrite").parquet(out)
    return spark.read.schema(CHANGES).parquet(out)


def name_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """One row for each title and name: the dump that brought it, and the one that ended it (null if it still holds)."""
    following = F.lead("dump").over(Window.partitionBy("tconst").orderBy("dump"))
    return _changes(spark, history_dir).withColumn("held_until", following).where("change != 'removed'").select(
        "tconst", F.col("new_name").alias("name"), F.col("dump").alias("held_from"), "held_until")
