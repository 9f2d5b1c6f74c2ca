"""Ranked search for the words of items in all documents, by an inverted index whose posting lists are cut into blocks.

The index is cut by document into segments.  There each long posting list is clustered: documents that use similar words
share a block, and a block stores, for every frequent word, the most that the word is worth in any of its documents.  An
item's words times these maxima bound what a document of the block can score.  Blocks are read from the highest bound
down, until no bound reaches the score that a document needs to be among the best.

A document is looked for in the list of the item's rarest word that it holds, so a bound need only count words at least as
frequent as that one.  Lists too short for blocks are read whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marquee.llm.decontamination import words
from marquee.operators.ranking import top_k_per_group

#: Words as :func:`words` cuts them, for Spark's own counting.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_WORDS = 1_000_000
SEGMENT_DOCS = 10_000
#: Documents in a block, on average.  Lists of fewer than two blocks have none.
BLOCK = 64
#: Numbers that a document's words are summed up in, to tell similar documents.
SKETCH = 16
#: Worths are at most a million; a block stores them in steps of this size, rounded up.
STEP = 4000
#: Characters of items that one pass over the index looks for.
PASS_CHARACTERS = 4_000_000
ARRAYS = {"ends": "<i4", "docs": "<i4", "worths": "<i4", "frequent": "<i4", "block_ends": "<i4", "members": "<i4", "maxima": "u1"}


def build_index(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Writes the index of all documents that hold a word to a new folder, a row per segment.

    A word's worth in a document grows with its occurrences there and falls with the document's length against the mean.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    lengths = rows.select(F.regexp_count("text", F.lit(WORD)).cast("long").alias("n"))
    n_docs, total = lengths.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        ids, texts, size = [], [], 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                if found := words(text.as_py()):
                    known.update(zip(set(found).difference(known), range(len(known), len(known) + len(found)), strict=False))
                    ids.append(doc.as_py())
                    texts.append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
                    size += len(found)
                if size >= SEGMENT_WORDS or len(ids) == SEGMENT_DOCS:
                    yield _segment(pa.array(ids, id_type), texts, list(known), n_docs, total)
                    known, ids, texts, size = {}, [], [], 0
        if ids:
            yield _segment(pa.array(ids, id_type), texts, list(known), n_docs, total)

    arrays = ", ".join(f"{name} binary" for name in ARRAYS)
    rows.mapInArrow(index, f"n_docs long, doc_ids array<{id_type}>, terms binary, {arrays}").write.option("compression", "zstd").parquet(path)


def _segment(ids: pa.Array, texts: list[np.ndarray], known: list[bytes], n_docs: int, total: int) -> pa.RecordBatch:
    """One row of the index, from texts as numbers of the known words.  Documents are numbered by id."""
    order = pc.array_sort_indices(ids, null_placement="at_start").to_numpy()
    lengths = np.array([len(texts[i]) for i in order])
    terms = np.concatenate([texts[i] for i in order]).astype(np.int64)
    postings, times = np.unique(terms * len(order) + np.repeat(np.arange(len(order)), lengths), return_counts=True)
    terms, docs = np.divmod(postings, len(order))
    length = 50 + 50 * lengths * n_docs // total
    worths = 10**9 * times // (1000 * times + 20 * length[docs])
    ends = np.cumsum(np.bincount(terms, minlength=len(known)))
    arrays = {"ends": ends, "docs": docs, "worths": worths} | _blocks(terms, ends, docs, worths, len(order))
    one = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids.take(pa.array(order)))
    return pa.record_batch([pa.array([n_docs]), one, pa.array([b" ".join(known)]), *(pa.array([arrays[n].astype(t).tobytes()]) for n, t in ARRAYS.items())],
                           ["n_docs", "doc_ids", "terms", *ARRAYS])


def _blocks(terms: np.ndarray, ends: np.ndarray, docs: np.ndarray, worths: np.ndarray, n: int) -> dict[str, np.ndarray]:
    """Clusters each long list.

    ``frequent``: words with blocks, rarest first.  ``members``: their lists' documents, block by block.  ``block_ends``: for
    each block its word's place in ``frequent`` and where its members end.  ``maxima``: blocks by frequent words.
    """
    counts = np.diff(ends, prepend=0)
    frequent = np.argsort(counts, kind="stable")[np.count_nonzero(counts < 2 * BLOCK) :]
    column = np.full(len(counts), -1)
    column[frequent] = np.arange(len(frequent))
    kept = column[terms] >= 0
    steps = np.zeros((n, len(frequent)), np.uint8)
    steps[docs[kept], column[terms[kept]]] = -(-worths[kept] // STEP)
    # Random directions, one a word: documents that share words point the same way.
    directions = np.random.default_rng(0).standard_normal((len(frequent), SKETCH), np.float32)
    sketches = steps.astype(np.float32) @ directions
    sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
    members, blocks, maxima, size = [], [], [], 0
    for place, term in enumerate(frequent):
        own = docs[ends[term] - counts[term] : ends[term]]
        centres = sketches[own[BLOCK // 2 :: BLOCK]]
        nearest = np.argmax(sketches[own] @ centres.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        members.append(own[order])
        maxima.append(np.maximum.reduceat(steps[own[order]], starts, axis=0))
        blocks.append(np.stack([np.full(len(starts), place), size + np.append(starts[1:], len(own))], 1))
        size += len(own)
    joined = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return {"frequent": frequent, "members": joined(members), "block_ends": joined(blocks), "maxima": joined(maxima)}


def rank_documents(spark: SparkSession, path: str, items: DataFrame, k: int = 50, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` documents of the index that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A document scores, for each different word of the item that it holds, the word's worth there times its weight, which
    is greater the fewer documents hold the word.  Equal scores rank by ascending id; scores of 0 don't count.  Each row of
    ``items`` is an item of its own, also where ids repeat.  Null and wordless items and documents match nothing.

    Items go to the tasks in passes of bounded size, each over the whole index and finished before the next.
    """
    index = spark.read.parquet(path)
    items = items.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.col("text").isNotNull())
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARACTERS
    item_type, doc_type = items.schema["id"].dataType, index.schema["doc_ids"].dataType.elementType
    best = None
    for i in range(passes):
        part = [(r.id, list(dict.fromkeys(words(r.text)))) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()]
        weights = _weights(index, {w for _, own in part for w in own})
        found = index.mapInArrow(_search(part, weights, k, to_arrow_type(item_type)),
                                 f"item int, item_id {item_type.simpleString()}, doc_id {doc_type.simpleString()}, score long")
        ranked = top_k_per_group(found, ["item"], [F.col("score").desc(), "doc_id"], k).select("item_id", "rank", "doc_id", "score").checkpoint()
        best = ranked if best is None else best.union(ranked)
    return best


def _weights(index: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """The weight of each of the words that occurs, by how many documents hold it."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, own, ends in zip(*batch.columns, strict=True):
                counts = np.diff(np.frombuffer(ends.as_py(), "<i4"), prepend=0)
                held = [(w, c) for w, c in zip(own.as_py().split(), counts.tolist(), strict=True) if w in terms]
                yield pa.record_batch([pa.array([n.as_py()] * len(held), pa.int64()), pa.array([w for w, _ in held], pa.binary()), pa.array([c for _, c in held], pa.int64())],
                                      ["n_docs", "term", "held"])

    counts = index.select("n_docs", "terms", "ends").mapInArrow(count, "n_docs long, term binary, held long")
    return {bytes(r.term): math.floor(1000 * math.log((2 * r.n + 2) / (2 * r.df + 1)))
            for r in counts.groupBy("term").agg(F.max("n_docs").alias("n"), F.sum("held").alias("df")).collect()}


def _search(items: list[tuple], weights: dict[bytes, int], k: int, id_type: pa.DataType):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * len(items)  # the k highest scores that this task has seen, for each item
        for batch in batches:
            for row in range(batch.num_rows):
                segment = Segment({n: batch.column(n)[row] for n in batch.schema.names}, weights)
                found = []
                for i, (_, own) in enumerate(items):
                    docs, scores = segment.best(own, k, best[i])
                    found.append((i, docs, scores))
                    best[i] = np.sort(np.append(best[i], scores))[-k:]
                numbers = np.concatenate([np.full(len(d), i, np.int32) for i, d, _ in found] or [np.zeros(0, np.int32)])
                docs = np.concatenate([d for _, d, _ in found] or [np.zeros(0, np.int64)])
                yield pa.record_batch(
                    [pa.array(numbers), pa.array([items[i][0] for i in numbers], id_type), batch.column("doc_ids")[row].values.take(pa.array(docs)),
                     pa.array(np.concatenate([s for *_, s in found] or [docs]))], ["item", "item_id", "doc_id", "score"])
    return search


class Segment:
    """One row of the index, for items whose words have the given weights."""

    def __init__(self, row: dict, weights: dict[bytes, int]):
        for name, kind in ARRAYS.items():
            setattr(self, name, np.frombuffer(row[name].as_py(), kind))
        self.n_docs = len(row["doc_ids"].values)
        self.number = {w: i for i, w in enumerate(row["terms"].as_py().split()) if w in weights}
        self.weights = weights
        self.place = dict(zip(self.frequent.tolist(), range(len(self.frequent)), strict=True))
        self.block_ends = self.block_ends.reshape(-1, 2)
        self.maxima = self.maxima.reshape(len(self.block_ends), len(self.frequent))
        self.first_block = np.searchsorted(self.block_ends[:, 0], np.arange(len(self.frequent) + 1))

    def postings(self, term: int) -> slice:
        return slice(self.ends[term - 1] if term else 0, self.ends[term])

    def best(self, item: list[bytes], k: int, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents and their scores, without those that k scores in ``seen`` surpass."""
        own = [(self.number[w], self.weights[w]) for w in item if self.weights.get(w) and w in self.number]
        short = [self.docs[self.postings(t)] for t, _ in own if t not in self.place]
        long = sorted((self.place[t], w) for t, w in own if t in self.place)
        open_ = np.unique(np.concatenate(short)) if short else np.zeros(0, np.int64)
        blocks, bounds = self.bounds(long)
        order = np.argsort(-bounds, kind="stable")
        docs, scores, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 4
        while True:
            if len(open_):
                docs, scores = np.append(docs, open_), np.append(scores, self.scores(open_, own))
                keep = np.lexsort((docs, -scores))[:k]
                docs, scores = docs[keep], scores[keep]
            needed = np.sort(np.append(seen, scores))[-k] if len(seen) + len(scores) >= k else 1
            next_ = order[at : at + step]
            next_ = next_[bounds[next_] >= needed]
            if not len(next_):
                return docs[scores >= needed], scores[scores >= needed]
            ends = self.block_ends[:, 1]
            open_ = np.concatenate([self.members[ends[b - 1] if b else 0 : ends[b]] for b in blocks[next_]])
            open_ = np.setdiff1d(open_, docs)
            at, step = at + step, 4 * step

    def bounds(self, long: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """The blocks of some words, rarest first, and the most that a document can score that holds none of the rarer ones."""
        places, weights = (np.array(x, np.int64) for x in zip(*long, strict=True)) if long else (np.zeros(0, np.int64),) * 2
        counts = self.first_block[places + 1] - self.first_block[places]
        blocks = np.concatenate([np.arange(self.first_block[p], self.first_block[p + 1]) for p in places]) if long else places
        counted = np.arange(len(places)) >= np.repeat(np.arange(len(places)), counts)[:, None]
        return blocks, (self.maxima[blocks[:, None], places] * counted * weights).sum(1) * STEP

    def scores(self, docs: np.ndarray, item: list[tuple[int, int]]) -> np.ndarray:
        out = np.zeros(len(docs), np.int64)
        for term, weight in item:
            own = self.postings(term)
            at = np.minimum(np.searchsorted(self.docs[own], docs), own.stop - own.start - 1)
            out += weight * np.where(self.docs[own][at] == docs, self.worths[own][at], 0).astype(np.int64)
        return out
