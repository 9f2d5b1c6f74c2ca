"""Exact search for the largest inner products, by branch and bound over a ball tree for each shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import new_work_dir

LEAF = 64
SHARD_ROWS = 8192
#: Components of the queries that go to all shards at once (32 MB).
PASS_COMPONENTS = 4_000_000
#: Sums of products below this are exact in double precision.
EXACT = float(1 << 53)


class BallTree:
    """Vectors in an order in which each node holds a range of them, with a centre and a radius for each node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.starts, self.ends, self.children = [], [], []
        parts = []
        self._split(vectors, order, parts, 0)
        order = np.concatenate(parts)
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres = np.array([self.vectors[a:b].mean(0) for a, b in zip(self.starts, self.ends, strict=True)])
        self.radii = np.array([np.sqrt(((self.vectors[a:b] - c) ** 2).sum(1).max())
                               for a, b, c in zip(self.starts, self.ends, self.centres, strict=True)])

    def _split(self, vectors: np.ndarray, rows: np.ndarray, parts: list, start: int) -> int:
        """Halve the rows between two far points, until a leaf is small."""
        node = len(self.starts)
        self.starts.append(start)
        self.ends.append(start + len(rows))
        self.children.append(())
        if len(rows) <= LEAF:
            parts.append(rows)
            return node
        own = vectors[rows]
        a = own[((own - own[0]) ** 2).sum(1).argmax()]
        b = own[((own - a) ** 2).sum(1).argmax()]
        order = np.argsort(own @ (b - a), kind="stable")
        half = len(rows) // 2
        left = self._split(vectors, np.sort(rows[order[:half]]), parts, start)
        right = self._split(vectors, np.sort(rows[order[half:]]), parts, start + half)
        self.children[node] = left, right
        return node

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray, probe: bool) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's k best, of what scores at least ``least``; -inf where there are fewer.

        No product of a query q with a vector in a ball exceeds q . centre + |q| radius.  A node is visited by the
        queries for which that bound reaches their kth score so far, the more promising half first.  To ``probe`` is
        to visit only the leaf with the highest bound.
        """
        norms = np.sqrt((queries**2).sum(1))
        bounds = queries @ self.centres.T + norms[:, None] * self.radii
        bounds += 1e-9 * norms[:, None] * (np.sqrt((self.centres**2).sum(1)) + self.radii)  # for rounding
        scores, own = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
        floor = least.copy()

        def take(node: int, active: np.ndarray) -> None:
            at = slice(self.starts[node], self.ends[node])
            found = queries[active] @ self.vectors[at].T
            found[(found < floor[active, None]) | (self.ids[at] == ids[active, None])] = -np.inf
            better = found.max(1, initial=-np.inf) > -np.inf
            active, found = active[better], found[better]
            all_scores = np.hstack([scores[active], found])
            all_ids = np.hstack([own[active], np.broadcast_to(self.ids[at], found.shape)])
            best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
            scores[active], own[active] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
            floor[active] = np.maximum(floor[active], scores[active, -1])

        if probe:
            leaves = np.array([n for n, c in enumerate(self.children) if not c])
            chosen = leaves[bounds[:, leaves].argmax(1)]
            for node in np.unique(chosen):
                take(node, np.flatnonzero(chosen == node))
            return scores, own
        waiting = [(0, np.arange(len(queries)))]
        while waiting:
            node, active = waiting.pop()
            active = active[bounds[active, node] >= floor[active]]
            if len(active) and self.children[node]:
                waiting += [(c, active) for c in sorted(self.children[node], key=lambda c: bounds[active, c].sum())]
            elif len(active):
                take(node, active)
        return scores, own


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are made whole first: floor(scale * x).  Ties go to the smaller id.  A query isn't matched with
    vectors of its own id, and gets fewer rows if there are fewer vectors.  Vectors that are null or hold null or
    non-finite components take no part; shorter ones count as filled up with zeros.  Repeated rows are each ranked.
    Scores must stay below 2^53, where they are exact; greater vectors fail the job.

    Queries go to all shards in passes of a bounded size.  In each, shards first search a few leaves, and the kth
    best score over all of them is where the full search starts.  A pass's results are written to the shared work folder
    before the next begins, so that the driver holds the queries of one pass only.
    """
    found, asked = (df.select(F.col(id_column).cast("long").alias("id"), whole_components(F.col(vector_column), scale).alias("v"))
                    .where("id is not null and v is not null") for df in (vectors, queries))
    facts, asked_facts = (df.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("v")), F.lit(0)).alias("width"), F.coalesce(
        F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)), F.lit(0.0)).alias("square")).first() for df in (found, asked))
    if facts["square"] * asked_facts["square"] >= EXACT**2:
        raise ValueError("vectors are too long for exact scores")
    width = max(facts["width"], asked_facts["width"], 1)
    # Dealt by id, so that equal vectors spread over all shards.
    shards = found.repartition(1 + facts["n"] // SHARD_ROWS, F.xxhash64("id")).checkpoint()
    passes, path = 1 + asked_facts["n"] * width // PASS_COMPONENTS, new_work_dir(vectors.sparkSession, "nearest")
    for i in range(passes):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toArrow().combine_chunks()
        ids, block = part["id"].to_numpy(), _matrix(part["v"].combine_chunks(), width)
        least = np.full(len(ids), -np.inf)
        probed = _best(shards, ids, block, k, least, True).where(F.col("rank") == k).select("place", "score").toArrow()
        least[probed["place"].to_numpy()] = probed["score"].to_numpy()
        best = _best(shards, ids, block, k, least, False).select("query_id", "rank", "vec_id", "score")
        best.write.mode("append").parquet(path)
    return vectors.sparkSession.read.schema(best.schema).parquet(path)


def _best(shards: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray, probe: bool) -> DataFrame:
    """The k best over all shards for each query, of what each shard finds."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), _matrix(b.column(1), queries.shape[1])) for b in batches if b.num_rows]
        if rows and len(ids):
            tree = BallTree(*map(np.concatenate, zip(*rows, strict=True)))
            scores, own = tree.search(ids, queries, k, least, probe)
            place, column = np.nonzero(scores > -np.inf)
            yield pa.record_batch([pa.array(place), pa.array(ids[place]), pa.array(own[place, column]),
                                   pa.array(scores[place, column].astype(np.int64))], ["place", "query_id", "vec_id", "score"])

    order = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    found = shards.mapInArrow(search, "place long, query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out
