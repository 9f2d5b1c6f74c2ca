"""An exact join of similar texts: Jaccard similarity of word n-grams, with Bayesian pruning of candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.rows import row_key, spare_name
from marquee.operators.graph import connected_components

#: MinHash values of a text, in bands: texts are candidates if all values of a band agree.  Two texts that are 0.8
#: alike miss each other in every band with probability (1 - 0.8 ** 5) ** 25 = 5e-5.
BANDS, BAND = 25, 5
#: Values that are compared before each decision to go on with a pair.
STEP = 25
#: Texts that a task compares with as many others.
BLOCK = 256
_draw = np.random.default_rng(20)
FACTORS = _draw.integers(0, 1 << 32, BANDS * BAND, dtype=np.uint32) | np.uint32(1)
SHIFTS = _draw.integers(0, 1 << 32, BANDS * BAND, dtype=np.uint32)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted hashes of a text's different runs of ``size`` words, in lower case; of all its words if it has fewer."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").lower().split()), np.uint64)
    runs = max(1, len(words) - size + 1) if len(words) else 0
    out = np.full(runs, min(len(words), size), np.uint64)
    for i in range(min(len(words), size)):
        out = (out ^ words[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values of a set that isn't empty."""
    low = hashes.astype(np.uint32)
    parts = [(low[i : i + 4096, None] * FACTORS + SHIFTS).min(0) for i in range(0, len(low), 4096)]
    return np.min(parts, axis=0)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each STEP values, the fewest equal ones with which a pair may still reach the threshold.

    From a uniform prior, m equal values of n leave the similarity s with a density in proportion to
    s^m (1 - s)^(n - m).  A pair is dropped when the part above the threshold is below the tolerance.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, BANDS * BAND + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            density = np.exp(log - log.max())
            if density[s >= threshold].sum() >= tolerance * density.sum():
                out.append(m)
                break
    return out


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, threshold: float, least: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each set on the left, the places of the sets on the right with at least that similarity.

    ``right`` None: the sets after it on the left.
    """
    share, others = Fraction(str(threshold)), left if right is None else right
    values, own = np.stack([signature(x) for x in others]), None if right is None else [signature(x) for x in left]
    sizes, starts = np.array([len(x) for x in others]), np.cumsum([0, *map(len, others)])
    distinct, number = np.unique(np.concatenate(others), return_inverse=True)
    marks = np.zeros(len(distinct) + 1, np.int32)
    for i, hashes in enumerate(left):
        mine = values[i] if own is None else own[i]
        alive = np.arange(i + 1 if right is None else 0, len(others))
        equal = np.zeros(len(alive), np.int64)
        for step, fewest in enumerate(least):
            at = slice(step * STEP, (step + 1) * STEP)
            equal += (values[alive, at] == mine[at]).sum(1)
            alive, equal = alive[equal >= fewest], equal[equal >= fewest]
        if not len(alive):
            continue
        places = np.searchsorted(distinct, hashes)
        places = places[distinct[np.minimum(places, len(distinct) - 1)] == hashes]
        marks[places] = 1
        common = np.array([marks[number[starts[j] : starts[j + 1]]].sum() for j in alive])
        marks[places] = 0
        union = len(hashes) + sizes[alive] - common
        yield i, alive[common * share.denominator >= union * share.numerator]


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row for each document: ``doc_id``, ``class_id``, ``copies``, ``n_links``, ``n_linked_docs`` and ``row``.

    Two texts are linked if the Jaccard similarity of their sets of five-word runs is at least ``threshold``.  Texts
    with the same set are copies (``copies`` counts them, the document itself too), compared once for all of them.
    ``n_links`` counts the different sets a text is linked to, ``n_linked_docs`` the documents that have them.
    ``class_id`` is the smallest id among all documents that links and copies connect.  A text of fewer than five
    words is one run of all its words; null, empty and blank texts are copies of each other and linked to nothing.
    Rows that repeat are documents of their own with one id.  ``row`` is the document's ``row_key``, and
    ``first_row`` that of its class's first document.

    Sets that agree in a band of MinHash values are gathered into groups, and each group is compared in blocks of a
    bounded size: first few values of a pair, then more as long as it may reach the threshold, at last the sets.
    Counts and one link for each member leave a task, never all pairs.
    """
    rows = docs.select(row_key(id_column, text_column).alias("row"), F.col(text_column).alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()
    least = least_matches(threshold, tolerance)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bands = [], []
            for text in batch.column(1):
                hashes = shingles(text.as_py())
                keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                cut = signature(hashes).reshape(BANDS, BAND) if len(hashes) else ()
                bands.append([xxhash.xxh3_64_intdigest(b.tobytes(), i) - (1 << 63) for i, b in enumerate(cut)])
            yield pa.record_batch([batch.column(0), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                  ["row", "key", "bands"])

    sketches = rows.mapInArrow(sketch, f"row {row_type}, key binary, bands array<long>").checkpoint()
    texts = sketches.groupBy("key").agg(F.min("row").alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")).checkpoint()

    banded = texts.select(F.explode("bands").alias("group"), F.col("key").alias("member"))
    shared = banded.groupBy("group").count().where("count > 1")
    groups = connected_components(banded.join(shared, "group", "left_semi"))

    linked = _compare(rows, texts, groups, threshold, least).checkpoint()
    counts = linked.groupBy("key").agg(F.sum("links").alias("n_links"), F.sum("docs").alias("n_linked_docs"))
    classes = connected_components(linked.select(F.col("root").alias("group"), F.col("key").alias("member")))
    known = (texts.select("key", "first", "copies").join(counts, "key", "left")
             .join(classes.withColumnRenamed("member", "key"), "key", "left"))
    smallest = known.where("component is not null").groupBy("component").agg(F.min("first").alias("first_row"))
    known = known.join(smallest, "component", "left").select(
        "key", F.coalesce("first_row", "first").alias("first_row"), "copies",
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_linked_docs", F.lit(0)).alias("n_linked_docs"))
    return sketches.select("row", "key").join(known, "key").select(
        F.col("row.id").alias("doc_id"), F.col("first_row.id").alias("class_id"), "copies", "n_links", "n_linked_docs", "row", "first_row")


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of which no earlier document, by id, is in the same class of near copies; all columns pass.

    One row of each class stays.  See :func:`near_duplicate_classes`.
    """
    first = near_duplicate_classes(docs, threshold, id_column=id_column, text_column=text_column).where("row = first_row")
    row, repeat = spare_name(docs, "row"), spare_name(docs, "repeat")
    kept = docs.withColumn(row, row_key(id_column, text_column)).join(first.select(F.col("row").alias(row)), row, "left_semi")
    number = F.row_number().over(Window.partitionBy(row).orderBy(row))
    return kept.withColumn(repeat, number).where(F.col(repeat) == 1).drop(row, repeat)


def _compare(rows: DataFrame, texts: DataFrame, groups: DataFrame, threshold: float, least: list[int]) -> DataFrame:
    """(key, root, links, docs): for each block in which a text has links, how many, and one text they lead to.

    Small groups share a bin with others; a large one is cut into blocks, and each two of its blocks are a bin.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    bins = F.lit(1 + (groups.count() // BLOCK))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    large = F.col("size") > BLOCK
    members = groups.join(sizes, "component").select(
        F.col("member").alias("key"), F.when(large, F.hex("component")).otherwise(F.pmod(F.xxhash64("component"), bins).cast("string")).alias("bin"),
        F.when(large, blocks).otherwise(1).alias("blocks"))
    members = members.withColumn("block", F.pmod(F.xxhash64("key", F.lit(1)), F.col("blocks")).cast("int"))
    # A text stands in its block's row and column: (its block, each later one) and (each earlier one, its block).
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j")))
    wanted = members.join(texts.select("key", F.col("first").alias("row"), "copies"), "key")
    found = rows.join(wanted, "row").select("key", "copies", "bin", "block", F.explode(pairs).alias("pair"), "text")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = {}
        for key, copies, block, text in zip(group["key"], group["copies"], group["block"], group["text"], strict=True):
            hashes = shingles(text)
            sets[bytes(key)] = hashes, copies, block
        i, j = group["i"].iloc[0], group["j"].iloc[0]
        order = sorted(sets, key=lambda k: (sets[k][2], k))
        n_left = sum(sets[k][2] == i for k in order)
        cut = 0 if i == j else n_left
        hashes, copies = [sets[k][0] for k in order], np.array([sets[k][1] for k in order], np.int64)
        links, docs, root = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64), np.arange(len(order))
        left, right = (hashes, None) if i == j else (hashes[:cut], hashes[cut:])
        if left and (right is None or right):
            for a, others in similar_pairs(left, right, threshold, least):
                b = others + cut
                links[a] += len(b)
                links[b] += 1
                docs[a] += copies[b].sum()
                docs[b] += copies[a]
                if len(b):
                    root[np.isin(root, root[np.append(b, a)])] = root[a]
        out = np.flatnonzero(links)
        return pd.DataFrame({"key": [order[x] for x in out], "root": [order[root[x]] for x in out], "links": links[out], "docs": docs[out]})

    return found.select("bin", "pair.i", "pair.j", "key", "copies", "block", "text").groupBy("bin", "i", "j").applyInPandas(
        compare, "key binary, root binary, links long, docs long")
