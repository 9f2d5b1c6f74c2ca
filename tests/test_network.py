"""Collaboration graph jobs checked against brute-force computations on the collected test graph."""

from collections import Counter, defaultdict, deque

import numpy as np
import pytest

from marquee import jobs


def acting_graph(small_dir):
    import pyarrow.parquet as pq

    t = pq.read_table(f"{small_dir}/title_principals.parquet", columns=["tconst", "nconst", "category"]).to_pandas()
    t = t[t.category.isin(["actor", "actress"])]
    by_title = t.groupby("tconst").nconst.apply(lambda s: sorted(set(s)))
    persons = sorted(set(t.nconst))
    adj = defaultdict(set)
    for cast in by_title:
        for a in cast:
            for b in cast:
                if a != b:
                    adj[a].add(b)
    counts = t.nconst.value_counts()
    source = sorted(counts[counts == counts.max()].index)[0]
    return persons, adj, source


@pytest.fixture(scope="module")
def graph(small_dir):
    return acting_graph(small_dir)


def test_components(spark, small_dir, graph):
    persons, adj, _ = graph
    comp = {}
    for p in persons:
        if p in comp:
            continue
        seen, queue = {p}, deque([p])
        while queue:
            for q in adj[queue.popleft()]:
                if q not in seen:
                    seen.add(q)
                    queue.append(q)
        label = min(seen)
        for q in seen:
            comp[q] = label
    got = {r.nconst: r.component for r in jobs.collaboration_components(spark, small_dir).collect()}
    assert got == comp


def test_components_of_a_long_chain_take_few_rounds(spark):
    from marquee.operators.graph import connected_components

    # An invented chain in the order of its ids, and one whose ids go up and down.
    chain = [(f"g{i}", f"a{j:03}") for i in range(60) for j in (i, i + 1)]
    zigzag = [(f"h{i}", f"b{j * 37 % 61:03}") for i in range(60) for j in (i, i + 1)]
    members = spark.createDataFrame([*chain, *zigzag, ("alone", "c")], "group string, member string")
    got = {r.member: r.component for r in connected_components(members, max_iterations=5).collect()}
    assert got == {m: {"a": "a000", "b": "b000", "c": "c"}[m[0]] for _, m in [*chain, *zigzag, ("alone", "c")]}


def test_distance(spark, small_dir, graph):
    _, adj, source = graph
    dist, queue = {source: 0}, deque([source])
    while queue:
        p = queue.popleft()
        for q in adj[p]:
            if q not in dist:
                dist[q] = dist[p] + 1
                queue.append(q)
    got = {r.nconst: r.distance for r in jobs.collaboration_distance(spark, small_dir).collect()}
    assert got == dist


def test_pagerank(spark, small_dir, graph):
    persons, adj, _ = graph
    idx = {p: i for i, p in enumerate(persons)}
    n, d = len(persons), 0.85
    m = np.zeros((n, n))
    for p in persons:
        if adj[p]:
            for q in adj[p]:
                m[idx[q], idx[p]] = 1.0 / len(adj[p])
        else:
            m[:, idx[p]] = 1.0 / n
    # Solve x = (1 - d)/n + d M x directly.
    x = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    got = {r.nconst: r.score for r in jobs.collaboration_pagerank(spark, small_dir).collect()}
    assert set(got) == set(persons)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[p] - x[idx[p]]) / x[idx[p]] for p in persons) < 1e-4


def test_pagerank_with_every_source_salted(spark, small_dir, graph):
    from pyspark.sql import functions as F

    from marquee.operators import graph as ops
    from marquee.operators.pairs import both_directions, cast_rows, credits_of, pair_title_counts

    cast = cast_rows(credits_of(spark.read.parquet(small_dir + "/title_principals.parquet")))
    vertices = cast.select(F.col("nconst").alias("vertex")).distinct()
    links = both_directions(pair_title_counts(cast)).select(F.col("nconst").alias("src"), F.col("other").alias("dst"))
    plain = {r.vertex: r.score for r in ops.pagerank(vertices, links).collect()}
    salted = {r.vertex: r.score for r in ops.pagerank(vertices, links, hot_degree=1).collect()}
    assert plain.keys() == salted.keys()
    assert max(abs(plain[v] - salted[v]) / plain[v] for v in plain) < 1e-5


def modularity(adj, group):
    ends = sum(map(len, adj.values()))
    inside, share = defaultdict(int), defaultdict(int)
    for p, near in adj.items():
        share[group[p]] += len(near)
        inside[group[p]] += sum(group[q] == group[p] for q in near)
    return sum(inside[g] / ends - (share[g] / ends) ** 2 for g in share)


def grouped_one_by_one(adj):
    """Groups made by moving single vertices, then whole groups, one after the other while that raises the modularity."""
    ends = sum(map(len, adj.values()))
    ties = {p: {q: 1 for q in near} for p, near in adj.items()}
    group = {p: p for p in adj}
    while True:
        size = {p: sum(near.values()) for p, near in ties.items()}
        own, total, moves, changed = {p: p for p in ties}, dict(size), True, False
        while moves:
            moves = 0
            for p, near in ties.items():
                pull = defaultdict(int, {own[p]: 0})
                for q, n in near.items():
                    if q != p:
                        pull[own[q]] += n
                total[own[p]] -= size[p]
                gain = {g: n - size[p] * total[g] / ends for g, n in pull.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[own[p]] + 1e-9:
                    own[p], moves, changed = best, moves + 1, True
                total[own[p]] += size[p]
        if not changed:
            return group
        group = {p: own[g] for p, g in group.items()}
        merged = defaultdict(lambda: defaultdict(int))
        for p, near in ties.items():
            for q, n in near.items():
                merged[own[p]][own[q]] += n
        ties = merged


def test_communities(spark, small_dir, graph):
    persons, adj, _ = graph
    linked = {p: set(near) for p, near in adj.items() if near}
    got = {r.nconst: r.community for r in jobs.collaboration_communities(spark, small_dir).collect()}
    assert set(got) == set(persons)
    members = defaultdict(set)
    for p, g in got.items():
        members[g].add(p)
    assert all(min(own) == g for g, own in members.items())
    assert all(members[got[p]] == {p} for p in persons if p not in linked)
    component = {r.nconst: r.component for r in jobs.collaboration_components(spark, small_dir).collect()}
    assert all(len({component[p] for p in own}) == 1 for own in members.values())
    assert modularity(linked, got) > modularity(linked, grouped_one_by_one(linked)) - 0.02


def test_communities_of_plain_graphs(spark):
    """A chain of cliques with a vertex apart, and a graph without links."""
    from marquee.operators.communities import communities

    cliques = [[f"{c}{i}" for i in range(5)] for c in "abcd"]
    links = {(a, b) for c in cliques for a in c for b in c if a < b} | {("a0", "b0"), ("b1", "c1"), ("c2", "d2")}
    both = spark.createDataFrame([*links, *((b, a) for a, b in links)], "src string, dst string")
    vertices = spark.createDataFrame([(v,) for c in cliques for v in c] + [("alone",)], "vertex string")
    want = {v: c[0] for c in cliques for v in c} | {"alone": "alone"}
    assert {r.vertex: r.community for r in communities(vertices, both).collect()} == want
    assert {r.vertex: r.community for r in communities(vertices, both.limit(0)).collect()} == {v: v for v in want}


def test_moved_vertices_and_the_links_of_their_groups(spark):
    from marquee.operators.communities import _move_vertices

    ends = [(a, b, 1) for c in (0, 10, 20) for a in range(c, c + 5) for b in range(c, c + 5) if a != b] + [(0, 10, 1), (10, 0, 1), (11, 11, 4)]
    moved, merged = _move_vertices(spark.createDataFrame(ends, "src long, dst long, weight long"), len(ends) + 3, 8, 0.0, 50)
    group = {r.vertex: r.community for r in moved.collect()}
    assert [len({group[v] for v in range(c, c + 5)}) for c in (0, 10, 20)] == [1, 1, 1] and len(set(group.values())) == 3
    want = Counter()
    for a, b, weight in ends:
        want[group[a], group[b]] += weight
    assert {(r.src, r.dst): r.weight for r in merged.collect()} == want


def test_moves_to_and_fro_end():
    from marquee.operators.communities import _goes_on_alike

    assert _goes_on_alike([90, 50, *[7, 8] * 6]) and not _goes_on_alike([7, 8] * 5)
    assert not _goes_on_alike([263, 632, 364, 163, 152, 127, 94, 65, 49, 41, 31, 21])


def test_placed_rows_stay_where_they_are(spark):
    from marquee.operators.graph import placed_by

    links = placed_by(spark.range(100).selectExpr("id % 7 AS src", "id % 2 AS salt", "id AS dst"), 8, "src", "salt")
    shares = spark.range(7).selectExpr("id AS src", "id % 2 AS salt", "1.0D AS share")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = links.join(shares, ["src", "salt"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1, plan  # of the shares
