"""Exact top-k Jaccard neighbours of sets, without enumerating every pair through very common members.

Sets are (group, member) rows; a group's set is its distinct members.  Two groups are candidates when they
share a member, and similarity = |shared| / |union|.

A member in m groups would make m * (m - 1) candidate pairs, so members are split by degree:

* **light** members (at most ``heavy_degree`` groups) generate candidate pairs by a self-join; that costs
  at most ``heavy_degree`` pairs per membership row.
* **heavy** members never pair groups directly.  Groups are keyed by their *signature*, the set of heavy
  members they hold.  Of all groups that hold the same heavy members B, only the k + 1 smallest (ties by id) can be
  among the best k of a group with which they share just B.  So these are listed for every subset B of a signature, and a
  signature takes its candidates from the lists of its own subsets.  Signatures of more than ``long_signature``
  members have too many subsets; they are paired with all signatures that share a member.

Both ways give the number of shared heavy members, and the first also counts the light ones, so their sum is exact for
every candidate that shares a light member.  Any candidate missing from the lists ranks below k others whose true
similarity is at least as high, so the top k is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import stored
from marquee.operators.ranking import top_k_per_group

SUBSETS = "explode(transform(sequence(1, shiftleft(1, size(sig)) - 1), bits -> filter(sig, (member, i) -> getbit(bits, i) = 1)))"


def top_k_jaccard(members: DataFrame, k: int = 5, heavy_degree: int = 100, long_signature: int = 8) -> DataFrame:
    """(group, rank, other, n_shared, similarity) for each group's k most similar other groups."""
    sets = members.select("group", "member").distinct()
    degree = sets.groupBy("member").agg(F.count(F.lit(1)).alias("deg"))
    heavy = F.col("deg") > heavy_degree
    groups = stored(sets.join(degree, "member").groupBy("group").agg(
        F.count(F.lit(1)).cast("int").alias("size"), F.sort_array(F.collect_list(F.when(heavy, F.col("member")))).alias("sig"),
        F.collect_list(F.when(~heavy, F.col("member"))).alias("light")))

    light = groups.select("group", "size", "sig", F.explode("light").alias("member"))
    other = light.select("member", F.col("group").alias("other"), F.col("size").alias("size_o"), F.col("sig").alias("sig_o"))
    shared_heavy = F.size(F.array_intersect("sig", "sig_o")).alias("heavy")
    light_pairs = light.join(other, "member").where(F.col("group") != F.col("other")).select(
        "group", "other", (F.col("size") + F.col("size_o")).alias("sizes"), F.lit(1).alias("light"), shared_heavy)

    signed = groups.where(F.size("sig") > 0).select("group", "size", "sig")
    nearest = _signature_candidates(signed, k, long_signature)
    heavy_pairs = signed.join(nearest, "sig").where(F.col("group") != F.col("other")).select(
        "group", "other", (F.col("size") + F.col("size_o")).alias("sizes"), F.lit(0).alias("light"), "heavy")

    # Placed by group, so that neither adding up nor ranking moves the pairs again.
    pairs = light_pairs.unionByName(heavy_pairs).repartition("group").groupBy("group", "other").agg(
        (F.sum("light") + F.max("heavy")).alias("n_shared"), F.max("sizes").alias("sizes"))
    scored = pairs.select("group", "other", "n_shared", (F.col("n_shared") / (F.col("sizes") - F.col("n_shared"))).alias("similarity"))
    return top_k_per_group(scored, ["group"], [F.desc("similarity"), F.asc("other")], k, "rank").select(
        "group", "rank", "other", "n_shared", "similarity")


def _signature_candidates(signed: DataFrame, k: int, long_signature: int) -> DataFrame:
    """(sig, other, size_o, heavy): for each signature and number of shared heavy members, the k + 1 smallest groups."""
    smallest = stored(top_k_per_group(signed, ["sig"], [F.asc("size"), F.asc("group")], k + 1, "r").select(
        "sig", F.col("group").alias("other"), F.col("size").alias("size_o")))
    is_long = F.size("sig") > long_signature
    by_size = [F.asc("size_o"), F.asc("other")]

    listed = top_k_per_group(
        smallest.where(~is_long).select(F.col("sig").alias("sig_o"), "other", "size_o", F.expr(SUBSETS).alias("subset")),
        ["subset"], by_size, k + 1, "r").drop("r")
    signatures = smallest.select("sig").distinct()
    near = signatures.where(~is_long).select("sig", F.expr(SUBSETS).alias("subset")).join(listed, "subset").drop("subset")

    def holding(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.explode("sig").alias("member"))

    def others(rows: DataFrame) -> DataFrame:
        return holding(rows).withColumnRenamed("sig", "sig_o")

    for own, theirs in ((signatures.where(is_long), smallest), (signatures.where(~is_long), smallest.where(is_long))):
        near = near.unionByName(holding(own).join(others(theirs), "member").drop("member"))
    shared = near.select("sig", "other", "size_o", F.size(F.array_intersect("sig", "sig_o")).alias("heavy")).distinct()
    return top_k_per_group(shared, ["sig", "heavy"], by_size, k + 1, "r").drop("r")
