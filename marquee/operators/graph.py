"""Iterative graph operators written as DataFrame joins and aggregates.

Each iteration's result is stored in the shared work folder, which cuts the lineage (the plan does not grow
with the iteration count) and makes a lost executor recompute one iteration, not all of them.
Loop control reads one aggregated number per iteration; no vertex or edge set passes through the driver.

Connectivity and distances run on the bipartite graph of persons and the titles they share (membership
rows), so their cost is linear in the credits.  Persons who share a title are two hops apart there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import new_work_dir


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared work folder and read again.

    Unlike a checkpoint, a stored table tells the planner its true size.  After a checkpoint it goes on with estimates,
    which multiply with every join: after some rounds these numbers alone fill the driver's memory.
    """
    return _added(rows, new_work_dir(rows.sparkSession, "graph"))


def _added(rows: DataFrame, path: str) -> DataFrame:
    """All rows of a stored table, with these as new ones."""
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def placed_by(rows: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """The rows partitioned by keys and checkpointed, so that later joins on these keys leave them where they are.

    A checkpoint remembers its partitioning only if it was taken without adaptive execution.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.adaptive.enabled"
    adaptive = conf.get(name)
    conf.set(name, "false")
    try:
        return rows.repartition(partitions, *keys).checkpoint(eager=True)
    finally:
        conf.set(name, adaptive)


def connected_components(members: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """(member, component) where component is the smallest member id (by bytes) reachable through groups.

    ``members`` holds (group, member) rows, e.g. (tconst, nconst).  In each round a member points to the smallest one
    in its groups, follows these pointers to their end, and is replaced by what it finds there.  Groups of which one
    member is left drop out, so each round handles far fewer rows than the one before.
    """
    edges = stored(members.select("group", "member").distinct())
    everyone, rounds = edges.select("member").distinct(), []
    for _ in range(max_iterations):
        least = edges.groupBy("group").agg(F.min("member").alias("least"), F.max("member").alias("most")).where("least < most")
        open_edges = edges.join(least.select("group", "least"), "group")
        found = _followed(stored(open_edges.groupBy("member").agg(F.min("least").alias("label"))))
        if found.isEmpty():
            break
        rounds.append(found)
        edges = stored(open_edges.join(found, "member").select("group", F.col("label").alias("member")).distinct())
    else:
        raise RuntimeError(f"components still change after {max_iterations} iterations")
    labels = found
    for found in reversed(rounds):
        later = labels.select(F.col("member").alias("label"), F.col("label").alias("last"))
        labels = stored(found.join(later, "label", "left").select("member", F.coalesce("last", "label").alias("label")))
    return everyone.join(labels, "member", "left").select("member", F.coalesce("label", "member").alias("component"))


def _followed(pointers: DataFrame) -> DataFrame:
    """(member, label) with each label replaced by the end of the pointers that start there, twice as far each time."""
    while True:
        onward = pointers.select(F.col("member").alias("label"), F.col("label").alias("next"))
        further = stored(pointers.select("member", "label").join(onward, "label").select(
            "member", F.col("next").alias("label"), (F.col("next") < F.col("label")).alias("moved")))
        if further.where("moved").isEmpty():
            return pointers.select("member", "label")
        pointers = further


def bfs_distances(members: DataFrame, sources: DataFrame, max_iterations: int = 100000) -> DataFrame:
    """(member, distance): fewest member-to-member hops from the source members (distance 0).

    A hop is two members sharing a group.  Each round expands only the frontier, and a group is expanded
    once; unreachable members get no row.
    """
    edges = stored(members.select("group", "member").distinct())
    work = new_work_dir(members.sparkSession, "distances")
    visited = _added(sources.select("member").distinct().withColumn("distance", F.lit(0)), f"{work}/members")
    used_groups = _added(edges.limit(0).select("group", F.lit(0).alias("distance")), f"{work}/groups")
    for d in range(1, max_iterations + 1):
        last, new = F.col("distance") == d - 1, F.lit(d).alias("distance")
        groups = edges.join(visited.where(last), "member", "left_semi").select("group").distinct()
        used_groups = _added(groups.join(used_groups, "group", "left_anti").select("group", new), f"{work}/groups")
        found = edges.join(used_groups.where(F.col("distance") == d), "group", "left_semi").select("member").distinct()
        visited = _added(found.join(visited, "member", "left_anti").select("member", new), f"{work}/members")
        if visited.where(F.col("distance") == d).isEmpty():
            break
    else:
        raise RuntimeError(f"there are members more than {max_iterations - 1} hops away")
    return visited


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             max_iterations: int = 500, check_every: int = 3, hot_degree: int | None = None) -> DataFrame:
    """(vertex, score): the PageRank fixed point of an undirected graph, scores summing to 1.

    ``edges`` holds each undirected edge once as (src, dst) in both directions.  A vertex without neighbours
    spreads its score evenly over all N vertices.  Iterates until the largest change of any score, relative
    to that score, is below ``tolerance`` (the remaining error is then a fraction of the tolerance).

    Links are hash-partitioned once by (source, salt) and checkpointed with that partitioning, so an
    iteration moves only the vertex-sized shares to them, never the links.  A source whose degree exceeds
    ``hot_degree`` (default: its fair share of one partition) has its links spread over as many salt
    buckets as there are partitions, by destination, and its share row is repeated once per bucket; other
    sources use salt 0.  No task then holds more than about one partition's worth of one vertex's links.
    """
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    nodes = stored(vertices.select("vertex").join(degree.withColumnRenamed("src", "vertex"), "vertex", "left") \
        .select("vertex", F.coalesce("deg", F.lit(0)).alias("deg")))
    counts = nodes.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("deg") == 0, 1)).alias("isolated")).first()
    n, isolated = counts["n"], counts["isolated"]
    if n == 0:
        return nodes.select("vertex", F.lit(0.0).alias("score"))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_links = nodes.agg(F.sum("deg")).first()[0] or 0
    hot = hot_degree if hot_degree is not None else max(1, total_links // parts)
    salted = edges.select("src", "dst").join(
        nodes.select(F.col("vertex").alias("src"), "deg"), "src"
    ).select("src", "dst", F.when(F.col("deg") > hot, F.pmod(F.xxhash64("dst"), F.lit(parts))).otherwise(F.lit(0)).alias("salt"))
    links = placed_by(salted, parts, "src", "salt")
    salts_of = F.when(F.col("deg") > hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    # Start from the fixed point's own split of mass between isolated and linked vertices: every
    # connected component then already holds its final total, and only the fast within-component modes
    # are left to converge (the mass exchange between components otherwise decays only by `damping`).
    dangling = isolated * (1.0 - damping) / (n - damping * isolated)
    linked_start = (1.0 + damping * dangling / (1.0 - damping)) / n
    isolated_start = ((1.0 - damping) + damping * dangling) / n
    ranks = nodes.select(
        "vertex", "deg", F.when(F.col("deg") == 0, F.lit(isolated_start)).otherwise(F.lit(linked_start)).alias("score"))
    # Isolated vertices receive no inflow, so each holds base + damping * S / n at every step: started at
    # the fixed point, their total S stays there and needs no recomputation.  What is left is the affine
    # map x -> G x + c with G = damping * (random walk over links).  The walk on an undirected graph has
    # real eigenvalues in [-1, 1], so G's lie in [-damping, damping], and Chebyshev semi-iteration on that
    # interval converges at about damping / (1 + sqrt(1 - damping^2)) per step instead of damping.
    base = (1.0 - damping) / n
    constant = base + damping * dangling / n
    rho2 = damping * damping
    omega = 1.0
    ranks = ranks.withColumn("prev", F.col("score"))
    for i in range(1, max_iterations + 1):
        omega = 1.0 if i == 1 else (1.0 / (1.0 - rho2 / 2.0) if i == 2 else 1.0 / (1.0 - rho2 * omega / 4.0))
        share = ranks.where("deg > 0").select(
            F.col("vertex").alias("src"), F.explode(salts_of).alias("salt"), (F.col("score") / F.col("deg")).alias("share")
        )
        incoming = links.join(share, ["src", "salt"]).groupBy("dst").agg(F.sum("share").alias("inflow"))
        mapped = F.when(F.col("deg") == 0, F.col("score")).otherwise(
            F.lit(damping) * F.coalesce("inflow", F.lit(0.0)) + F.lit(constant))
        new = stored(
            ranks.join(incoming.withColumnRenamed("dst", "vertex"), "vertex", "left")
            .select("vertex", "deg", F.col("score").alias("prev"),
                    (F.lit(omega) * (mapped - F.col("prev")) + F.col("prev")).alias("score"))
        )
        ranks = new
        if i % check_every == 0 or i == max_iterations:
            change = new.agg(F.max(F.abs(F.col("score") - F.col("prev")) / F.col("score"))).first()[0]
            if change < tolerance:
                break
    else:
        raise RuntimeError(f"scores still change by more than {tolerance} after {max_iterations} iterations")
    return ranks.select("vertex", "score")
