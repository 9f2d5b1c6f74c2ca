"""Communities of a graph: groups whose vertices are linked more with one another than chance would have it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import placed_by, stored


def communities(vertices: DataFrame, links: DataFrame, settled: float = 0.03, least_gain: float = 0.005,
                max_rounds: int = 200) -> DataFrame:
    """(vertex, community) of an undirected graph, where community is the group's smallest vertex.

    ``links`` holds each link once as (src, dst) in both directions, without links from a vertex to itself.  The
    groups aim at a high modularity: the share of links inside groups, less the share that groups with as many links
    would hold by chance.  Vertices start alone and move to the linked group that raises it most; then whole groups
    move in the same way, level by level, until a level adds less than ``least_gain``.  A vertex without links stays
    alone, and no group joins parts of the graph that aren't connected.

    All moves of a round are made at once, from what the groups were before it.  So that neighbours don't just swap
    places, a random half of the vertices rests in each round, and the other half in the next.  A level ends when at most
    the share ``settled`` of its vertices moved in two such rounds, or when the moves no longer become fewer.

    Numbers make better vertices than names: in each round half of all links cross the network, with both ends.
    """
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = stored(links.select("src", "dst", F.lit(1).cast("long").alias("weight")))
    ends = links.count()
    groups = stored(links.select(F.col("src").alias("vertex")).distinct().withColumn("community", F.col("vertex")))
    reached = _modularity(links, ends) if ends else 0.0
    while ends:
        moved, merged = _move_vertices(links, ends, parts, settled, max_rounds)
        quality = _modularity(merged, ends)
        if quality <= reached:
            break
        gain, reached, links = quality - reached, quality, merged
        groups = stored(groups.withColumnRenamed("community", "group").join(
            moved.select(F.col("vertex").alias("group"), "community"), "group").select("vertex", "community"))
        if gain < least_gain:
            break
    names = groups.groupBy("community").agg(F.min("vertex").alias("name"))
    named = groups.join(names, "community").select("vertex", "name")
    return vertices.select("vertex").distinct().join(named, "vertex", "left").select(
        "vertex", F.coalesce("name", "vertex").alias("community"))


def _modularity(links: DataFrame, ends: int) -> float:
    """The modularity of a grouping whose groups are the vertices of these links; inner links lead from a group to itself."""
    inside = F.sum(F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0))
    groups = links.groupBy("src").agg((inside / ends).alias("inside"), (F.sum("weight") / ends).alias("share"))
    return groups.agg(F.sum(F.col("inside") - F.col("share") * F.col("share"))).first()[0]


def _move_vertices(links: DataFrame, ends: int, parts: int, settled: float, max_rounds: int) -> tuple[DataFrame, DataFrame]:
    """(vertex, community) after single vertices have moved between groups until few still do, and the groups' links.

    Links are placed once, by the vertex they lead to, and stay there: a round moves the vertices' groups to them, and
    what they say of these groups, once, to the vertices they come from.  The links of a vertex that has more than one
    partition's share are spread over all partitions.
    """
    degrees = stored(links.groupBy(F.col("src").alias("vertex")).agg(F.sum("weight").alias("degree"), F.count("*").alias("n_links")))
    # At most as many vertices as there are partitions.
    hot = F.broadcast(degrees.where(F.col("n_links") > max(1, links.count() // parts)).select(F.col("vertex").alias("dst"), F.lit(True).alias("hot")))
    state = degrees.select("vertex", "degree", F.col("vertex").alias("community"), F.lit(False).alias("moved"))
    # A link to itself tells each vertex about its own group.
    own = degrees.select(F.col("vertex").alias("src"), F.col("vertex").alias("dst"), F.lit(0).cast("long").alias("weight"))
    placed = placed_by(
        links.unionByName(own).join(degrees.select(F.col("vertex").alias("src"), "degree"), "src").join(hot, "dst", "left")
        .select("src", "dst", "weight", "degree", F.when(F.col("hot"), F.pmod(F.xxhash64("src"), F.lit(parts))).otherwise(0).alias("salt")),
        parts, "dst", "salt")
    every_salt = F.when(F.col("hot"), F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))

    def at_links(rows: DataFrame) -> DataFrame:
        near = rows.withColumnRenamed("vertex", "dst").join(hot, "dst", "left")
        return near.withColumn("salt", F.explode(every_salt)).drop("hot")

    vertices, moves = degrees.count(), []
    for turn in range(max_rounds):
        sizes = state.groupBy("community").agg(F.sum("degree").alias("total"))
        near = at_links(state.join(sizes, "community").select("vertex", "community", "total"))
        ties = (placed.where(_awake(F.col("src"), turn)).join(near, ["dst", "salt"])
                .select(F.col("src").alias("vertex"), "degree", "community", "total", F.when(F.col("src") != F.col("dst"), F.col("weight")).alias("weight"))
                .repartition("vertex").groupBy("vertex", "community")
                .agg(F.max("degree").alias("degree"), F.max("total").alias("total"), F.coalesce(F.sum("weight"), F.lit(0)).alias("weight"),
                     F.max(F.col("weight").isNull()).alias("own")))
        # A group's pull on a vertex: its links there, less those that chance would give it with the group's other members.
        others = F.col("total") - F.when(F.col("own"), F.col("degree")).otherwise(0)
        pull = F.struct((F.col("weight") - F.col("degree") * (others / ends)).alias("pull"), "community")
        best = ties.groupBy("vertex").agg(F.max("degree").alias("degree"), F.max(pull).alias("best"), F.max(F.when(F.col("own"), pull)).alias("stay"))
        goes = F.col("best.pull") > F.col("stay.pull") + 1e-9
        awake = best.select("vertex", "degree", F.when(goes, F.col("best.community")).otherwise(F.col("stay.community")).alias("community"), goes.alias("moved"))
        asleep = state.where(~_awake(F.col("vertex"), turn)).withColumn("moved", F.lit(False))
        state = stored(awake.unionByName(asleep))
        moves.append(state.where("moved").count())
        if turn % 2 and (sum(moves[-2:]) <= settled * vertices or _goes_on_alike(moves)):
            break
    groups = state.select("vertex", "community")
    merged = (placed.join(at_links(groups), ["dst", "salt"]).select(F.col("src").alias("vertex"), F.col("community").alias("dst"), "weight")
              .repartition("vertex").groupBy("vertex", "dst").agg(F.sum("weight").alias("weight"))
              .join(groups, "vertex").groupBy(F.col("community").alias("src"), "dst").agg(F.sum("weight").alias("weight")))
    return groups, stored(merged)


def _goes_on_alike(moves: list[int], rounds: int = 6) -> bool:
    """Whether the last rounds had as many moves as those before them: some vertices then go to and fro for ever."""
    return len(moves) >= 2 * rounds and sum(moves[-rounds:]) >= sum(moves[-2 * rounds : -rounds])


def _awake(vertex: Column, turn: int) -> Column:
    """Whether a vertex may move in this round: a random half in each even one, the other half in the next."""
    return F.pmod(F.xxhash64(vertex, F.lit(turn // 2)), F.lit(2)) == turn % 2
