"""A positional inverted index of documents, and a search of it for passages of benchmark items.

The index is cut by document into segments.  A segment is one row: for each different word the ascending places where
it occurs.  A phrase is found by starting from its word with the fewest places in the segment and intersecting them
with the places of its other words, each shifted by its offset in the phrase.  Phrases whose hash no run of the segment's
words has are left out before that, so the time hardly depends on how many are looked for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import row_key, spare_name
from marquee.session import new_work_dir

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()
SEGMENT_WORDS = 1_000_000
#: Places between documents, so that no match spans two of them.
GAP = 64
#: Characters of benchmark text that one pass over the index looks for; their windows take about 80 bytes each.
PASS_CHARACTERS = 3_000_000
#: Joins the hash of a run of words with that of the next word.
RUN_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """A text's words: runs of ASCII letters and digits and of all other characters, A-Z lower-cased."""
    return (text or "").encode().translate(WORD_BYTES).split()


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The index, a row per segment of about a million words.  Each input row is a document of its own."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count = TaskContext.get().partitionId() << 32, 0
        known: dict[bytes, int] = {}
        ids, terms, lengths, size = [], [], [], 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                found = words(text.as_py())
                known.update(zip(set(found).difference(known), range(len(known), len(known) + len(found)), strict=False))
                ids.append(doc.as_py())
                terms.append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
                lengths.append(len(found))
                size += len(found) + GAP
                if size >= SEGMENT_WORDS:
                    yield _segment(task + count, pa.array(ids, id_type), terms, lengths, known)
                    known, ids, terms, lengths, size, count = {}, [], [], [], 0, count + 1
        if ids:
            yield _segment(task + count, pa.array(ids, id_type), terms, lengths, known)

    return rows.mapInArrow(
        index, f"segment long, doc_ids array<{id_type}>, lengths array<long>, terms binary, ends binary, places binary")


def _segment(segment: int, ids: pa.Array, terms: list[np.ndarray], lengths: list[int], known: dict[bytes, int]) -> pa.RecordBatch:
    begins = _begins(np.array(lengths))
    places = np.concatenate([np.arange(n) + b for n, b in zip(lengths, begins, strict=True)]).astype("<i4")
    terms = np.concatenate(terms)
    order = np.argsort(terms, kind="stable")
    ends = np.cumsum(np.bincount(terms, minlength=len(known))).astype("<i4")
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.record_batch(
        [pa.array([segment]), one(ids), one(pa.array(lengths, pa.int64())), pa.array([b" ".join(known)]),
         pa.array([ends.tobytes()]), pa.array([places[order].tobytes()])],
        ["segment", "doc_ids", "lengths", "terms", "ends", "places"])


def _begins(lengths: np.ndarray) -> np.ndarray:
    """The place of each document's first word."""
    return np.cumsum(lengths + GAP) - lengths - GAP


class Phrases:
    """Windows of items' words to look for: ``size`` words in a row, or all of an item that has fewer."""

    def __init__(self, items: list[tuple], size: int):
        self.items = [item for item, _ in items]
        number: dict[bytes, int] = {}
        windows, owners = [np.empty((0, size), np.int32)], [np.empty(0, np.int32)]
        for i, (_, text) in enumerate(items):
            ids = [number.setdefault(w, len(number)) for w in words(text)]
            if ids:
                ids += [-1] * (size - len(ids))
                windows.append(np.lib.stride_tricks.sliding_window_view(np.array(ids, np.int32), size))
                owners.append(np.full(len(windows[-1]), i, np.int32))
        rows, owners = np.concatenate(windows), np.concatenate(owners)
        _, first, same = np.unique(rows.view(f"V{4 * size}").ravel(), return_index=True, return_inverse=True)
        self.terms, self.windows = list(number), rows[first]
        self.lengths = (self.windows >= 0).sum(1)
        self._owners, self._ends = owners[np.argsort(same, kind="stable")], np.cumsum(np.bincount(same, minlength=len(first)))
        self._marks = np.random.default_rng(0).integers(1, 1 << 63, len(number), np.uint64)
        self._hashes = np.zeros(len(first), np.uint64)
        for offset in range(size):
            longer = self.lengths > offset
            self._hashes[longer] = self._hashes[longer] * RUN_FACTOR + self._marks[self.windows[longer, offset]]

    def owners(self, window: int) -> set[int]:
        """The places in ``items`` of those that have the window."""
        return set(self._owners[self._ends[window - 1] if window else 0 : self._ends[window]].tolist())

    def _near(self, local: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Windows that have the hash of some run of words: all that occur, and hardly any other."""
        marks = np.zeros(len(ends), np.uint64)
        marks[local[local >= 0]] = self._marks[local >= 0]
        runs = text = np.zeros(int(places.max(initial=-1)) + 1, np.uint64)
        text[places] = np.repeat(marks, np.diff(ends, prepend=0))
        found = []
        for length in range(1, min(self.windows.shape[1], len(text)) + 1):
            if length > 1:
                runs = runs[:-1] * RUN_FACTOR + text[length - 1 :]
            own = np.flatnonzero(self.lengths == length)
            if len(own):
                # Most runs are told apart by their first bits, without sorting.
                first_bits = np.zeros(1 << 22, bool)
                first_bits[self._hashes[own] >> np.uint64(42)] = True
                found.append(own[np.isin(self._hashes[own], runs[first_bits[runs >> np.uint64(42)]])])
        return np.concatenate([np.empty(0, np.int64), *found])

    def find(self, terms: list[bytes], ends: np.ndarray, places: np.ndarray, slack: int) -> Iterator[tuple[int, np.ndarray]]:
        """Windows that occur, each with the places where it starts."""
        own = dict(zip(terms, range(len(terms)), strict=True))
        local = np.fromiter((own.get(w, -1) for w in self.terms), np.int64, len(self.terms))
        counts = np.append(np.where(local >= 0, np.diff(ends, prepend=0)[local] if len(ends) else 0, 0), len(places) + 1)
        sought = np.arange(len(self.windows)) if slack else self._near(local, ends, places)
        counts = counts[self.windows[sought]]  # the filler -1 reads the last one, so it is never rarest
        for row in np.flatnonzero(counts.min(1, initial=len(places) + 1) > 0):
            w, starts = sought[row], None
            for offset in np.argsort(counts[row], kind="stable")[: self.lengths[w]]:
                term = local[self.windows[w, offset]]
                own_places = places[ends[term - 1] if term else 0 : ends[term]]
                if starts is None:
                    starts = own_places - offset
                else:
                    near = np.searchsorted(own_places, starts + offset - slack)
                    starts = starts[near < np.searchsorted(own_places, starts + offset + slack, "right")]
                if not len(starts):
                    break
            else:
                yield w, starts


def search_index(index: DataFrame, items: DataFrame, size: int = 10, slack: int = 0,
                 id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Every indexed document with the places that items' passages cover.

    Returns ``doc_id``, ``n_words``, ``spans`` (first word and the word after the last, from 0, merged and
    ascending) and ``items`` (ids of the items found).  A passage is ``size`` words in a row, or a whole item that
    has fewer.  With ``slack`` (below 64) each word may stand that many places from where the passage has it, seen
    from the passage's rarest word.  Null and wordless texts match nothing; ids that repeat are reported once.

    Items go to the tasks in passes of bounded size, each over the whole index.  A pass's results are written to the
    shared work folder before the next begins, so that the driver holds the items of one pass only.
    """
    if not 0 <= slack < GAP:
        raise ValueError(f"slack must be from 0 to {GAP - 1}")
    items = items.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = items.schema["id"].dataType.simpleString()
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARACTERS
    doc_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    schema = (f"segment long, place int, doc_id {doc_type}, n_words long, spans array<struct<first: long, last: long>>, "
              f"items array<{id_type}>")
    path = new_work_dir(index.sparkSession, "passages")
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()
        matches = index.mapInArrow(_search(Phrases([tuple(r) for r in part], size), slack), schema)
        # The first pass tells all documents, the others only those with further items.
        (matches.where(F.size("items") > 0) if i else matches).write.mode("append").parquet(path)
    found = index.sparkSession.read.schema(matches.schema).parquet(path)
    if passes == 1:
        return found.drop("segment", "place")
    return found.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        merged_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).drop("segment", "place")


def without_contaminated(docs: DataFrame, items: DataFrame, size: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows whose text holds no passage of the items, see :func:`search_index`; all columns pass."""
    row = spare_name(docs, "row")
    keyed = docs.withColumn(row, row_key(id_column, text_column))
    found = search_index(build_index(keyed, row, text_column).checkpoint(), items, size)
    return keyed.join(found.where(F.size("spans") > 0).select(F.col("doc_id").alias(row)), row, "left_anti").drop(row)


def merged_spans(spans: Column) -> Column:
    """Spans in order, with those that meet made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= span["first"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    empty = F.slice(spans, 1, 0)
    return F.aggregate(F.array_sort(spans), empty, add)


def _search(phrases: Phrases, slack: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _matches({n: batch.column(n)[row] for n in batch.schema.names}, phrases, slack)
    return search


def _matches(row: dict, phrases: Phrases, slack: int) -> pa.RecordBatch:
    lengths = np.array(row["lengths"].values, np.int64)
    begins = _begins(lengths)
    covered = np.zeros(int((lengths + GAP).sum()) + 1, np.int8)
    owners: list[set[int]] = [set() for _ in lengths]
    terms = row["terms"].as_py().split()
    ends, places = (np.frombuffer(row[n].as_py(), "<i4") for n in ("ends", "places"))
    for window, starts in phrases.find(terms, ends, places, slack):
        for offset in range(phrases.lengths[window]):
            covered[np.maximum(starts + offset, 0)] = 1
        # With slack, a start can lie just outside the document that holds the rarest word.
        middle = starts + phrases.lengths[window] // 2 if slack else starts
        for doc in np.unique(np.searchsorted(begins, middle, "right") - 1):
            owners[max(doc, 0)] |= phrases.owners(window)
    spans = []
    for begin, n in zip(begins, lengths, strict=True):
        edges = np.flatnonzero(np.diff(covered[begin : begin + n], prepend=0, append=0)) if covered[begin : begin + n].any() else ()
        spans.append([{"first": int(a), "last": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)])
    items = [list(dict.fromkeys(phrases.items[i] for i in sorted(own))) for own in owners]
    n = len(lengths)
    return pa.record_batch(
        [pa.array([row["segment"].as_py()] * n), pa.array(range(n), pa.int32()), row["doc_ids"].values, pa.array(lengths),
         pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), pa.array(items)],
        ["segment", "place", "doc_id", "n_words", "spans", "items"])
