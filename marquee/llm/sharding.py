"""A uniform shuffle of a whole table into shards of exact sizes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from marquee.llm.rows import spare_name

#: Rows that the second permutation sorts together, about.
ROWS_A_BUCKET = 5_000
#: Populations from which numpy draws hypergeometric numbers.
DRAWN_DIRECTLY = 10**9


def communication_matrix(rows: np.ndarray, room: np.ndarray, seed: int) -> np.ndarray:
    """How many rows each partition sends to each shard, as a uniform permutation of all rows would.

    Each partition's counts are a multivariate hypergeometric draw from the room that is left, so that they sum
    to the partition's rows and, over all partitions, to each shard's room.
    """
    draw, left = np.random.default_rng(seed), room.astype(np.int64).copy()
    out = np.zeros((len(rows), len(room)), np.int64)
    for i, n in enumerate(rows):
        out[i] = _hypergeometric(draw, left, int(n))
        left -= out[i]
    return out


def _hypergeometric(draw: np.random.Generator, left: np.ndarray, n: int) -> np.ndarray:
    total = int(left.sum())
    if total < DRAWN_DIRECTLY:
        return draw.multivariate_hypergeometric(left, n, method="marginals")
    while True:  # binomial numbers that happen to have the right sum follow the same law
        tries = draw.binomial(left, n / total, (1000, len(left)))
        fits = tries[tries.sum(1) == n]
        if len(fits):
            return fits[0]


def even_sizes(total: int, parts: int) -> np.ndarray:
    """Sizes at most one apart that sum to a total."""
    return total // parts + (np.arange(parts) < total % parts)


def _dealt(seed: int, task: int, counts: np.ndarray, chains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shard, bucket and sort key of each row of a partition, the same whenever they are asked for."""
    draw = np.random.default_rng([seed, task])
    shard = draw.permutation(np.repeat(np.arange(len(counts)), counts))
    key = draw.integers(0, 2**62, len(shard))
    return shard, (np.cumsum(chains) - chains)[shard] + key % chains[shard], key


def _bucket_sizes(spark: SparkSession, seed: int, matrix: np.ndarray, chains: np.ndarray) -> np.ndarray:
    """How many rows each bucket gets.  Tasks repeat the draws for this; no row is read."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(int(chains.sum()), np.int64)
        for batch in batches:
            for task in batch.column(0).to_pylist():
                sizes += np.bincount(_dealt(seed, task, matrix[task], chains)[1], minlength=len(sizes))
        used = np.flatnonzero(sizes)
        yield pa.record_batch([pa.array(used), pa.array(sizes[used])], ["bucket", "n"])

    found = spark.range(len(matrix)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    sizes = np.zeros(int(chains.sum()), np.int64)
    sizes[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return sizes


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 0, rows_a_bucket: int = ROWS_A_BUCKET) -> DataFrame:
    """Every row once, with the columns ``shard`` and ``slot`` (its place there, gapless from 0) added.

    Shards hold equally many rows, or one more.  Tasks deal their rows to shards in random order by a matrix of exact
    counts, and within a shard to one of its buckets by a random key.  The rows are exchanged, and each bucket is sorted
    by these keys: the outcome is a uniform permutation, and no task holds a whole shard.  Rows stay apart or together
    by chance alone, equal ones too.  The driver keeps a row of the matrix for each partition and a number for each
    bucket.  Columns named ``shard`` or ``slot`` are replaced; an empty table stays empty.

    Partitions must hold the same rows whenever they are computed, as those of a stored table do; checkpoint other
    input first.  A task that finds another number of rows than was counted fails.
    """
    docs = docs.drop("shard", "slot")
    names = [spare_name(docs, name) for name in ("bucket", "shard", "first", "order")]
    counted = docs.select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()  # a number for each task
    rows = np.zeros(1 + max((r["p"] for r in counted), default=0), np.int64)
    for r in counted:
        rows[r["p"]] = r["count"]
    room = even_sizes(int(rows.sum()), shards)
    chains = np.maximum(1, -(-room // rows_a_bucket))
    matrix = communication_matrix(rows, room, seed)
    sizes = _bucket_sizes(docs.sparkSession, seed, matrix, chains)
    first = np.concatenate([np.cumsum(own) - own for own in np.split(sizes, np.cumsum(chains)[:-1])])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        shard, bucket, key = _dealt(seed, task, matrix[task] if task < len(matrix) else 0 * room, chains)
        at = 0
        for batch in batches:
            own = slice(at, at + batch.num_rows)
            at += batch.num_rows
            if at > len(key):
                break
            keys = bucket[own], shard[own].astype(np.int32), first[bucket[own]], key[own]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, keys)], [*batch.schema.names, *names])
        if at != len(key):
            raise RuntimeError(f"partition {task} has changed since its rows were counted")

    schema = StructType([*docs.schema.fields])
    for name, kind in zip(names, (LongType(), IntegerType(), LongType(), LongType()), strict=True):
        schema = schema.add(name, kind)
    place = F.row_number().over(Window.partitionBy(names[0]).orderBy(names[3]))
    return docs.mapInArrow(deal, schema).select(
        *(F.col(f"`{c}`") for c in docs.columns), F.col(names[1]).alias("shard"),
        (F.col(names[2]) + place - 1).alias("slot"))
