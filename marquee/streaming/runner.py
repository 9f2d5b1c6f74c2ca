"""What feed streams write batch by batch, and how it is read back.

Every micro-batch writes to folders of its own and replaces them if it is run again after a failure, so nothing is lost or
counted twice.  Batches only add: what a batch holds is summed up with all others when it is read, so a line counts however
late it is stored, and no stream has to keep state for it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.files import folder_names, path_exists

#: So many batches are merged into one folder, so many of those into a larger one, and so on.
MERGED = 10


def read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Everything that batches wrote to ``<out_dir>/batch_id=<n>``; maybe no rows."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir).select(schema.fieldNames())


@dataclass
class MergedBatches:
    """Rows that batches add, kept in few folders however many batches there were.

    The first batch after ten others merges these, which are complete by then, into one folder; every hundredth merges ten
    of those.  Which folders hold the batches before a given one thus follows from its number alone, and a batch reads at
    most nine of each size.  ``merge`` makes fewer rows of several batches' rows, which must mean the same.  Merged folders
    stay where they are.  ``by_hour`` sorts rows with a ``minute`` into a folder for each hour, given as ``hour``.
    """

    spark: SparkSession
    folder: str
    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame]
    by_hour: bool = False

    def _path(self, size: int, first: int) -> str:
        return f"{self.folder}/size={size}/batch_id={first}"

    def folders(self, n: int) -> list[str]:
        """The folders that hold the first ``n`` batches."""
        out, size = [], 1
        while n >= size:
            end = n // size
            out += [self._path(size, first * size) for first in range(end - end % MERGED, end)]
            size *= MERGED
        return out

    def _read(self, folders: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, *([T.StructField("hour", T.LongType())] if self.by_hour else [])])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.folder).parquet(*folders).select(schema.fieldNames())

    def _write(self, rows: DataFrame, path: str) -> None:
        writer = rows.write
        if self.by_hour:
            writer = rows.withColumn("hour", F.floor(F.unix_seconds("minute") / 3600)).write.partitionBy("hour")
        writer.mode("overwrite").parquet(path)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch, after merging those before it if it is their turn."""
        size = MERGED
        while batch_id and batch_id % size == 0:
            parts = [self._path(size // MERGED, first) for first in range(batch_id - size, batch_id, size // MERGED)]
            self._write(self.merge(self._read(parts).select(self.schema.fieldNames())), self._path(size, batch_id - size))
            size *= MERGED
        self._write(rows, self._path(1, batch_id))

    def batch(self, batch_id: int) -> DataFrame:
        return self._read([self._path(1, batch_id)])

    def read(self, n: int | None = None) -> DataFrame:
        """The rows of the first ``n`` batches, or of all so far."""
        if n is None:
            n = 1 + max((int(name.partition("=")[2]) for name in folder_names(self.spark, f"{self.folder}/size=1")), default=-1)
        return self._read(self.folders(n))


def emit_windows(stored: MergedBatches, work_dir: str, batch_id: int, windows_from: Callable[[DataFrame], DataFrame],
                 span: int, delay: int) -> None:
    """Write the windows that are complete since the batch before, and again the earlier ones that this batch changed.

    ``stored`` holds the minutes of all batches by hour, and a window is made of the ``span`` minutes before its end.  It
    counts as complete once a line arrived that is ``delay`` minutes younger than its end.  Only the hours that these
    windows reach are read.
    """
    spark, number = stored.spark, F.floor(F.unix_seconds("minute") / 60)
    minutes, own = (rows.withColumn("number", number) for rows in (stored.read(batch_id + 1), stored.batch(batch_id)))
    seen = own.agg(F.min("number").alias("first"), F.max("number").alias("last")).first()
    before, progress = None, f"{work_dir}/progress/batch_id="
    if batch_id and path_exists(spark, f"{progress}{batch_id - 1}"):
        before = spark.read.schema("newest long").parquet(f"{progress}{batch_id - 1}").first()["newest"]
    newest = max((n for n in (before, seen["last"]) if n is not None), default=None)
    spark.createDataFrame([(newest,)], "newest long").write.mode("overwrite").parquet(f"{progress}{batch_id}")

    end = F.floor(F.unix_seconds("window_end") / 60)
    ready = minutes if newest is not None else minutes.limit(0)
    if before is not None:
        done = before - delay
        first = done + 1 - span
        ready = minutes.where((F.col("hour") >= first // 60) & (F.col("number") >= first))
    ready = windows_from(ready).where(end <= F.lit(newest) - delay)
    if before is not None:
        ready = ready.where(end > done)
        if seen["first"] is not None and seen["first"] < done:
            changed = (own.select(F.explode(F.sequence(F.col("number") + 1, F.col("number") + span)).alias("end"))
                       .where(F.col("end") <= done).distinct())
            near = changed.select(F.explode(F.sequence(F.col("end") - span, F.col("end") - 1)).alias("number")).distinct()
            near = near.withColumn("hour", F.floor(F.col("number") / 60))
            again = windows_from(minutes.join(near, ["hour", "number"], "left_semi"))
            ready = ready.unionByName(again.join(changed, end == F.col("end"), "left_semi"))
    _emitted(spark, work_dir, ready.schema).write(ready.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)


def _emitted(spark: SparkSession, work_dir: str, schema: T.StructType) -> MergedBatches:
    return MergedBatches(spark, f"{work_dir}/windows", T.StructType([*schema.fields, T.StructField("batch", T.LongType())]), _last_written)


def _last_written(windows: DataFrame) -> DataFrame:
    last = windows.groupBy("window_end").agg(F.max("batch").alias("batch"))
    return windows.join(F.broadcast(last), ["window_end", "batch"], "left_semi")


def emitted_windows(spark: SparkSession, work_dir: str, schema: T.StructType) -> DataFrame:
    """Each emitted window as the last batch that wrote it left it."""
    return _last_written(_emitted(spark, work_dir, schema).read()).drop("batch")
