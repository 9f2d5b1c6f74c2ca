"""Title names that differ by a slip of the pen.

Names that one or two edits turn into each other become equal once at most two characters are taken out of each.  So
short names are stored under all they can become that way, and only names that meet there are compared.  Of long names that
are so near, one of three equal parts is the same in both, at most two places apart; they are stored under these parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
#: Code points of the longest name that is stored under what is left of it.  Names near this length are stored in both ways.
SHORT = 24


def name_neighbours(basics: DataFrame) -> DataFrame:
    """Pairs of different names within two edits: ``name_a`` (first in byte order), ``name_b``, ``n_edits``, and how many
    titles have each.

    Numbers must be the same in both names, in order, since parts and episodes are works of their own.
    """
    names = basics.where("primaryTitle is not null").groupBy(F.col("primaryTitle").alias("name")).agg(F.count(F.lit(1)).alias("n_titles"))
    numbers = F.concat_ws(",", F.regexp_extract_all("name", F.lit("[0-9]+"), F.lit(0)))
    names = names.withColumn("numbers", numbers).withColumn("length", F.char_length("name"))
    short = names.where(F.col("length") <= SHORT).select("name", "n_titles", F.explode(_remainders(F.col("name"))).alias("part"), "numbers")
    pairs = _compared(_keyed(short), _keyed(short))
    long = names.where(F.col("length") > SHORT - EDITS)
    stored = long.select("name", "n_titles", F.inline(_thirds()), "numbers")
    sought = long.select("name", "n_titles", F.inline(_places()), "numbers")
    return pairs.union(_compared(_keyed(stored, "length", "third"), _keyed(sought, "length", "third"))).distinct()


def _keyed(parts: DataFrame, *more: str) -> DataFrame:
    return parts.select("name", "n_titles", F.xxhash64("part", "numbers", *more).alias("key"), "numbers")


def _compared(a: DataFrame, b: DataFrame) -> DataFrame:
    """Names that share a key, if they are near.  Each pair once or more often, its names in order.

    A name has up to 300 keys, which the planner's estimates leave out, so it must not choose a broadcast by them.
    """
    b = b.select(F.col("name").alias("other"), F.col("n_titles").alias("n_other"), "key", F.col("numbers").alias("other_numbers"))
    edits = F.levenshtein("name", "other", EDITS)
    met = a.join(b.hint("merge"), "key").where((F.col("name") != F.col("other")) & (F.col("numbers") == F.col("other_numbers"))).withColumn("n_edits", edits)
    first = F.col("name") < F.col("other")
    pick = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    return met.where("n_edits > 0").select(
        pick("name", "other").alias("name_a"), pick("other", "name").alias("name_b"), "n_edits",
        pick("n_titles", "n_other").alias("n_titles_a"), pick("n_other", "n_titles").alias("n_titles_b"))


def _without_one(text: Column) -> Column:
    """The text without each of its characters in turn."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))


def _remainders(text: Column) -> Column:
    once = F.array_distinct(_without_one(text))
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one))))


def _third(length: Column, third: int) -> tuple[Column, Column]:
    """Where a third of a name of some length begins, and how long it is."""
    start = F.floor(length * third / 3).cast("int")
    return start + 1, F.floor(length * (third + 1) / 3).cast("int") - start


def _thirds() -> Column:
    length = F.col("length")
    return F.array(*(F.struct(length.alias("length"), F.lit(i).alias("third"), F.substring("name", *_third(length, i)).alias("part")) for i in range(3)))


def _places() -> Column:
    """What the thirds of a near name can be, for each length it can have."""
    out = []
    for longer in range(-EDITS, EDITS + 1):
        length = F.col("length") + longer
        for i in range(3):
            start, size = _third(length, i)
            out += [F.struct(length.alias("length"), F.lit(i).alias("third"), F.substring("name", F.greatest(start + by, F.lit(1)), size).alias("part"))
                    for by in range(-EDITS, EDITS + 1)]
    return F.array_distinct(F.array(*out))

