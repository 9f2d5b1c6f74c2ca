"""The collaboration graph of actors: persons with an acting row, linked when they act on a common title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import graph
from marquee.operators.communities import communities
from marquee.operators.pairs import both_directions, cast_rows, credits_of, pair_title_counts
from marquee.operators.ranking import number_rows


def acting_memberships(principals: DataFrame) -> DataFrame:
    """(group = tconst, member = nconst) for every distinct acting credit."""
    return credits_of(principals).select(F.col("tconst").alias("group"), F.col("nconst").alias("member")).distinct()


def collaboration_components(principals: DataFrame) -> DataFrame:
    comps = graph.connected_components(acting_memberships(principals))
    return comps.select(F.col("member").alias("nconst"), "component")


def most_credited_actor(principals: DataFrame) -> DataFrame:
    """One row: the person with the most acting rows, ties to the smallest id by bytes."""
    counts = credits_of(principals).groupBy("nconst").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("nconst")).limit(1).select("nconst")


def collaboration_distance(principals: DataFrame, source: str | None = None) -> DataFrame:
    """Degrees of separation from ``source`` (default: the most credited actor) to every reachable actor."""
    if source is None:
        start = most_credited_actor(principals)
    else:
        start = credits_of(principals).where(F.col("nconst") == source).select("nconst").distinct()
    dist = graph.bfs_distances(acting_memberships(principals), start.select(F.col("nconst").alias("member")))
    return dist.select(F.col("member").alias("nconst"), F.col("distance").cast("int").alias("distance"))


def costar_graph(principals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every actor as (vertex), and one link (src, dst) in both directions for each two who share a title."""
    cast = cast_rows(credits_of(principals))
    vertices = cast.select(F.col("nconst").alias("vertex")).distinct()
    return vertices, both_directions(pair_title_counts(cast)).select(F.col("nconst").alias("src"), F.col("other").alias("dst"))


def collaboration_pagerank(principals: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of each actor over distinct co-star links (unweighted, both directions)."""
    vertices, links = costar_graph(principals)
    ranks = graph.pagerank(vertices, links, damping)
    return ranks.select(F.col("vertex").alias("nconst"), "score")


def collaboration_communities(principals: DataFrame) -> DataFrame:
    """Each actor's community: people who work mostly with one another, named after its smallest id by bytes.

    The graph is made of the people's numbers, in the order of their ids, which are shorter than these.
    """
    people = number_rows(credits_of(principals).select("nconst").distinct(), ["nconst"], "number")
    numbered = principals.join(people, "nconst").select("tconst", "category", F.col("number").alias("nconst"))
    found = communities(*costar_graph(numbered)).withColumnRenamed("vertex", "number")
    names = people.select(F.col("number").alias("community"), F.col("nconst").alias("name"))
    return people.join(found, "number", "left").join(names, "community", "left").select("nconst", F.coalesce("name", "nconst").alias("community"))
