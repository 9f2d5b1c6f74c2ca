"""Moments at which a title's ratings move to another level, as after a scandal or a voting campaign.

The first ratings of a title give its level.  After that, two sums follow how far ratings lie above and below it, less an
allowance for chance; neither falls below 0.  One that grows too large is a shift, and a new level is taken from there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.streaming import feed as feedmod
from marquee.streaming.feed_jobs import FeedRun
from marquee.streaming.runner import MergedBatches

SHIFTS = "tconst string, shift int, direction string, old_level double, began_at timestamp, detected_at timestamp"


class Level:
    """One title's ratings in order: their level, and the sums since it was found."""

    def __init__(self, first: int, allowance: float, limit: float):
        self.first, self.allowance, self.limit = first, allowance, limit
        self.shifts = 0
        self._restart()

    def _restart(self) -> None:
        self.seen, self.total = 0, 0.0
        self.sums, self.began = [0.0, 0.0], [None, None]

    def add(self, at: int, rating: float) -> tuple | None:
        """The shift that a rating completes: its number, direction, old level, and when it began and was detected."""
        if self.seen < self.first:
            self.seen += 1
            self.total += rating
            return None
        level = self.total / self.first
        for i, above in enumerate((rating - level, level - rating)):
            before, self.sums[i] = self.sums[i], max(0.0, self.sums[i] + above - self.allowance)
            if before == 0:
                self.began[i] = at
        for i, direction in enumerate(("up", "down")):
            if self.sums[i] > self.limit:
                self.shifts += 1
                shift = self.shifts, direction, level, self.began[i], at
                self._restart()
                return shift
        return None


def rating_shifts(run: FeedRun, first: int = 16, allowance: float = 1.0, limit: float = 12.0) -> DataFrame:
    """Each title's shifts, numbered from 1: ``direction``, ``old_level``, and when it ``began_at`` and was ``detected_at``.

    Ratings from 1 to 10 count, repeats included, in the order of their arrival, however late they are stored: a late one can
    change earlier shifts.  The stream stores what it has seen of the ratings, and shifts are made from all of them when they
    are read.  A title's ratings pass through one task in order, which keeps only its level and sums.
    """
    columns = ["tconst", "received_at", "collector", "seq", "rating"]
    ratings = lambda feed: feedmod.valid_events(feed).where("rating between 1 and 10").select(columns)
    stored = MergedBatches(run.spark, run.path("rating-shifts"), ratings(run.no_lines()).schema, lambda rows: rows)
    run.start("rating-shifts", run.stream().writeStream.foreachBatch(lambda batch, batch_id: stored.write(ratings(batch), batch_id)))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        title = level = None
        for batch in batches:
            found, times = [], batch.column(1).cast(pa.timestamp("us", "UTC")).cast(pa.int64()).to_pylist()
            for tconst, at, rating in zip(batch.column(0).to_pylist(), times, batch.column(2).to_pylist(), strict=True):
                if tconst != title:
                    title, level = tconst, Level(first, allowance, limit)
                if shift := level.add(at, rating):
                    found.append((tconst, *shift))
            types = [pa.string(), pa.int32(), pa.string(), pa.float64(), pa.timestamp("us", "UTC"), pa.timestamp("us", "UTC")]
            names = ["tconst", "shift", "direction", "old_level", "began_at", "detected_at"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True) if found else [[]] * 6, types, strict=True)], names)

    in_order = stored.read().repartition("tconst").sortWithinPartitions(*columns[:4])
    return in_order.select("tconst", "received_at", F.col("rating").cast("double")).mapInArrow(find, SHIFTS)
