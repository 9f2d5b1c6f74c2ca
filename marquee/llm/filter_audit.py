"""What each of several filters removes, in every order in which they can be applied.

A row is removed by the first filter that it fails.  Rows that fail the same filters share their fate, so they are counted
first; what the orders do is then a matter of small matrices.  A filter that a row fails costs the filter's place in the
order, one that it passes costs infinitely much, and the least cost is the step at which the row goes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

#: The letters of the filters that :func:`failed_filters` applies.
FILTERS = "ABCDE"
CAPITALS = bytes(range(65, 91))


def failed_filters(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """Which filters each document fails, as ``doc_id``, ``part`` and a boolean column per filter.

    A: fewer than 100 words; B: fewer than 80% of its words differ; C: over 10% of its characters are A-Z; D: it holds one
    of ``#$%&*|``; E: a document with a smaller id has the same text.  Words end at ASCII white space only.  A null text is
    an empty one, which fails A.  A row without an id never fails E, nor makes others fail it.  Rows that repeat an id and
    its text are no copies of one another.  A null part is the empty string.
    """
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_own_failures(text.as_py() or "") for text in batch.column(2)]
            *flags, digests = zip(*out, strict=True) if out else [()] * 5
            yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array(f, pa.bool_()) for f in flags), pa.array(digests, pa.binary())],
                                  ["doc_id", "part", *FILTERS[:4], "digest"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    judged = rows.mapInArrow(judge, f"doc_id {id_type}, part string, A boolean, B boolean, C boolean, D boolean, digest binary").checkpoint()
    # Only texts that occur again are joined; a very frequent one is a skewed join key, which adaptive execution splits.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    return judged.join(first.drop("last_id"), "digest", "left").select(
        "doc_id", "part", *FILTERS[:4], F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).alias("E"))


def _own_failures(text: str) -> tuple[bool, bool, bool, bool, bytes]:
    data = text.encode()
    words = data.split()
    return (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * (len(data) - len(data.translate(None, CAPITALS))) > 10 * len(text),
            len(data.translate(None, b"#$%&*|")) < len(data), xxh3_128_digest(data))


def audit_orders(rows: DataFrame, filters: str = FILTERS, losses: Iterable[str] = ()) -> DataFrame:
    """What every order of the filters does at each of its steps, for each ``part`` of the rows.

    ``rows`` has ``part``, a boolean column per letter of ``filters`` (true: fails it) and boolean columns ``losses``.
    Returns ``part``, ``filter_order``, ``step`` (from 1) and counts of rows: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter but went before), ``unique_fails`` (fail no other filter), for each loss
    ``<loss>_lost`` (removed by the step and marked so), and ``shapley``: what its filter removes, added up over all orders.

    An empty table has no parts.  A null flag counts as false.  The result has ``len(filters)!`` orders a part.
    """
    losses = list(losses)
    mask = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    masks = rows.groupBy("part", mask.alias("mask")).agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.col(c)).alias(c) for c in losses))
    orders = np.array(list(permutations(range(len(filters)))))
    columns = ["kept", "removed", "redundant", "unique_fails", *(f"{c}_lost" for c in losses), "shapley"]

    def audit(own: pd.DataFrame) -> pd.DataFrame:
        """One part: at most a row for each set of filters."""
        counts = _counts(own["mask"].to_numpy(), own[["n", *losses]].to_numpy(np.int64).T, orders)
        names = np.repeat(["".join(filters[i] for i in order) for order in orders], len(filters))
        steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))
        return pd.DataFrame({"part": own["part"].iloc[0], "filter_order": names, "step": steps} | dict(zip(columns, map(np.ravel, counts), strict=True)))

    return masks.groupBy("part").applyInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))


def _counts(masks: np.ndarray, weights: np.ndarray, orders: np.ndarray) -> list[np.ndarray]:
    """Matrices of orders by steps.  ``weights``: rows of each mask, then those of each loss."""
    n_orders, n_filters = orders.shape
    fails = masks[:, None] >> np.arange(n_filters) & 1 == 1
    cost = np.where(fails, 0, np.inf)
    places = np.argsort(orders, axis=1)  # the inverse permutations: where each filter stands
    gone = np.minimum(np.min(cost[:, None, :] + places, axis=2), n_filters).astype(np.int64)  # masks by orders; n_filters: stays
    scattered = np.zeros((len(weights), n_orders, n_filters + 1), np.int64)
    for own, total in zip(weights, scattered, strict=True):
        np.add.at(total, (np.arange(n_orders), gone), own[:, None])
    removed, *lost = scattered[:, :, :n_filters]
    failing, alone = weights[0] @ fails, weights[0] @ (fails & (fails.sum(1, keepdims=True) == 1))
    shapley = np.take_along_axis(removed, places, 1).sum(0)
    return [weights[0].sum() - removed.cumsum(1), removed, failing[orders] - removed, alone[orders], *lost, shapley[orders]]
