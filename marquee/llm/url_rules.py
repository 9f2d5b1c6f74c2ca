"""Verdicts on URLs from a list of hosts and path prefixes, by a blocked Bloom filter and an exact join."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block is four 64-bit words; a key sets one bit in each.
BITS_A_RULE = 16
LARGEST_FILTER = 1 << 21  # blocks, 64 MiB: longer lists only send more false hits to the join


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the first of / ? #, A-Z lower-cased, and from there up to ? or #.

    Both are empty for a null URL and one without ``://``.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """The filter of a ``key`` column, a row of four words for each block."""
    blocks = min(LARGEST_FILTER, 1 + keys.count() * BITS_A_RULE // 256)
    hashed = keys.select(F.xxhash64("key").alias("h"))
    bits = [F.bit_or(F.expr(f"shiftleft(1L, cast((h >> {6 * i}) & 63 as int))")).alias(f"w{i}") for i in range(4)]
    words = hashed.groupBy(F.expr(f"pmod(h >> 24, {blocks})").alias("block")).agg(*bits).toArrow()
    out = np.zeros((blocks, 4), np.int64)
    out[words["block"].to_numpy()] = np.column_stack([words[f"w{i}"].to_numpy() for i in range(4)])
    return out


def may_hold(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each hashed key."""
    own = words[(hashes >> 24) % len(words)]
    return np.logical_and.reduce([own[:, i] >> ((hashes >> (6 * i)) & 63) & 1 for i in range(4)]).astype(bool)


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Every row with the columns ``host``, ``path``, ``rule`` and ``verdict`` added (or replaced).

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``).  A rule fits its host and all
    subdomains, if the URL's path starts with the rule's.  The longest rule wins, then the one with the longer host;
    of equal rules, ``block``.  URLs that no rule fits get a null ``rule`` and the default verdict.

    A URL's possible rules are its host's endings with its path's beginnings, of the sizes that rules have.  The
    filter drops nearly all that aren't listed, and an exact join the rest.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), "host", "path", "verdict").where("key is not null")
    listed = listed.groupBy("key", "host").agg(F.max("verdict").alias("rule_verdict"))
    words = bloom_filter(listed)
    sizes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")).first()

    @F.arrow_udf("array<boolean>")
    def possible(hashes: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(hashes.offsets, pa.array(may_hold(words, hashes.values.to_numpy(zero_copy_only=False))))

    host, path = host_and_path(F.col(url_column))
    labels = F.split("_host", r"\.")
    ends = [F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), ".")) for n in sorted(sizes["labels"])]
    keys = F.array_compact(F.array(*(
        F.when(F.length("_path") >= n, F.concat(end, F.substring("_path", 1, n))) for end in ends for n in sorted(sizes["lengths"]))))
    rows = pages.drop("host", "path", "rule", "verdict")
    rows = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("_row"), host.alias("_host"), path.alias("_path"),
                       F.monotonically_increasing_id().alias("_id"))
    rows = rows.withColumn("_keys", keys.cast("array<string>"))
    rows = rows.withColumn("_maybe", possible(F.transform("_keys", lambda k: F.xxhash64(k))))
    hits = F.filter(F.arrays_zip("_keys", "_maybe"), lambda x: x["_maybe"])["_keys"]
    # Rows without a possible rule get a key of their own, so that they don't meet in one task.
    none = F.array(F.concat(F.lit("\n"), F.col("_id").cast("string")))
    found = rows.withColumn("key", F.explode(F.when(F.size(hits) > 0, hits).otherwise(none))).join(listed, "key", "left")
    best = F.max(F.when(F.col("rule_verdict").isNotNull(), F.struct(
        F.length("key").alias("n"), F.length("host").alias("h"), F.col("key").alias("rule"), F.col("rule_verdict").alias("verdict"))))
    judged = found.groupBy("_id").agg(F.first(F.struct("_row", "_host", "_path")).alias("_page"), best.alias("_best"))
    return judged.select("_page._row.*", F.col("_page._host").alias("host"), F.col("_page._path").alias("path"),
                         F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
