"""Removal of passages that repeat earlier ones, found by winnowing."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import row_key, spare_name

#: Rows that a task hands back at a time, so that it holds few texts twice.
ROWS_A_BATCH = 500
#: An odd number, whose powers weigh the words of a run by their place.
BASE = 0x9E3779B97F4A7C15
PIECE = re.compile(r"\s*\S+")
#: Which bytes are white space, and how the characters of wider white space begin.
SPACES = bytes(i < 128 and chr(i).isspace() for i in range(256))
WIDE_SPACES = sorted({c.encode()[:2] for c in map(chr, range(128, 0x3001)) if c.isspace()})
#: So many words of a text are hashed at a time.
STRETCH = 1 << 16


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Each 64-bit number as one that depends on all of its bits, and no two as the same."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        numbers = (numbers ^ (numbers >> np.uint64(33))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(33))


class Runs:
    """Hashes of the runs of words in texts, and the windows of ``min_words`` words in blocks.

    A window's fingerprint is the least hash of the short runs in it, the first of them if several are least.  Windows
    side by side that have it at the same place are a block.  Equal windows so have equal fingerprints, wherever they are.
    """

    def __init__(self, min_words: int):
        self.size = min_words
        self.short = max(1, min_words // 4)
        self.powers = self.inverse = np.ones(1, np.uint64)

    def sums(self, text: str | None) -> np.ndarray | None:
        """Sums of the weighed hashes before each word and after the last; None if the text has no window."""
        words = self.words(text or "")
        n = len(words)
        if n < self.size:
            return None
        self._reach(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(words * self.powers[:n], out=sums[1:])
        return sums

    def words(self, text: str) -> np.ndarray:
        """The hash of each word that ``text.split()`` gives."""
        data = text.encode()
        if not text.isascii() and any(space[0] in data and space in data for space in WIDE_SPACES):
            data = " ".join(text.split()).encode()
        data = b" %b " % data
        spaces, data = np.frombuffer(data.translate(SPACES), np.uint8), np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(spaces[1:] != spaces[:-1]) + 1
        found = [np.empty(0, np.uint64)]
        for i in range(0, len(edges), 2 * STRETCH):
            ends = edges[i : i + 2 * STRETCH]
            part, ends = data[ends[0] : ends[-1]], ends - ends[0]
            self._reach(len(part))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(np.add(part, 1, dtype=np.uint64) * self.powers[: len(part)], out=sums[1:])
            found.append(_mixed((sums[ends[1::2]] - sums[ends[::2]]) * self.inverse[ends[::2]]))
        return np.concatenate(found)

    def _reach(self, n: int) -> None:
        """Make powers for so many places."""
        if n >= len(self.powers):
            self.powers, self.inverse = (np.cumprod(np.full(2 * n, base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))
                                         for base in (BASE, pow(BASE, -1, 1 << 64)))

    def hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ((sums[ends] - sums[starts]) * self.inverse[starts]).view(np.int64)

    def blocks(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each block's fingerprint, first window and the window after its last."""
        n = len(sums) - self.short
        short = (sums[self.short :] - sums[:n]) * self.inverse[:n]
        least = short & np.uint64(0xFFFFFFFF00000000) | np.arange(n, dtype=np.uint64)
        width, wanted = 1, self.size - self.short + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
        return short[places[starts]].view(np.int64), starts, np.append(starts[1:], len(places))


def remove_repeated_runs(docs: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document, without passages that occurred before.

    A passage is removed if it has at least ``min_words`` words and equals, word by word, one that begins earlier in
    the order of ids and words, in the same or another document.  It may begin and end anywhere in a line; white space
    isn't compared.  The earliest copy stays.  Adds the columns ``removed_lines``, the lines that lost all their words,
    and ``removed_words``.  Lines without words go where the lines before them go; a text that loses every word
    becomes empty.  A null text stays null.  Rows that share both id and text count as one document and are treated
    alike; other columns pass unchanged.

    Only blocks of windows whose fingerprint repeats are compared: first as wholes, each with the first that has its
    words; then, where blocks share a fingerprint but not all words, as at the ends of a passage, window by window.  So
    the ends are found to the word, and the work doesn't grow with the square of the number of copies.
    """
    rows = docs.select(row_key(id_column, text_column).alias("doc"), F.col(text_column).alias("text"))
    doc_type = rows.schema["doc"].dataType.simpleString()

    def fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs(min_words)
        for batch in batches:
            found = [runs.blocks(sums)[0] for text in batch.column(0) if (sums := runs.sums(text.as_py())) is not None]
            yield pa.record_batch([pa.array(_joined(found))], ["fingerprint"])

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs(min_words)
        for batch in batches:
            out = []
            for i, text in enumerate(batch.column(1)):
                if (sums := runs.sums(text.as_py())) is not None:
                    fingerprint, start, end = runs.blocks(sums)
                    out.append((np.full(len(start), i), fingerprint, runs.hashes(sums, start, end + min_words - 1), start, end))
            at, *columns = map(_joined, zip(*out, strict=True)) if out else [_joined([])] * 5
            yield pa.record_batch([batch.column(0).take(pa.array(at)), *map(pa.array, columns)], ["doc", "fingerprint", "key", "start", "end"])

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs(min_words)
        for batch in (b.slice(i, ROWS_A_BATCH) for b in batches for i in range(0, b.num_rows, ROWS_A_BATCH)):
            out = []
            for i, (text, parts) in enumerate(zip(batch.column(text_column), batch.column(found), strict=True)):
                sums = runs.sums(text.as_py())
                start = np.unique(_joined([np.arange(p["start"], p["end"]) for p in parts.as_py()]))
                out.append((np.full(len(start), i), runs.hashes(sums, start, start + min_words), start))
            at, run, start = map(_joined, zip(*out, strict=True)) if out else [_joined([])] * 3
            yield pa.record_batch([batch.column(key).take(pa.array(at)), pa.array(run), pa.array(start)], ["doc", "key", "start"])

    repeated = rows.select("text").mapInArrow(fingerprints, "fingerprint long").groupBy("fingerprint").agg(F.count("*").alias("alike")).where("alike > 1")
    candidates = (rows.mapInArrow(blocks, f"doc {doc_type}, fingerprint long, key long, start long, end long")
                  .join(repeated, "fingerprint").drop("fingerprint").checkpoint())
    first = candidates.groupBy("key").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("equal"))
    later = F.struct("doc", "start") > F.col("first")
    judged = (candidates.join(first, "key").where(later | (F.col("equal") < F.col("alike")))
              .select("doc", "start", "end", later.alias("later")).checkpoint())
    key, found = spare_name(docs, "key"), spare_name(docs, "found")
    texts, same = docs.drop("removed_lines", "removed_words"), row_key(id_column, text_column) == F.col(key)
    # The first copy of each block holds all its windows, so later ones needn't be looked into.  This join and the last
    # have the same left side, columns and all, so that Spark shuffles the texts once for both.
    parts = judged.where("not later").groupBy(F.col("doc").alias(key)).agg(F.collect_list(F.struct("start", "end")).alias(found))
    single = texts.join(parts, same).mapInArrow(windows, f"doc {doc_type}, key long, start long")
    first = single.groupBy("key").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("equal")).where("equal > 1")
    gone = (judged.where("later").select("doc", "start", (F.col("end") + min_words - 1).alias("end"))
            .union(single.join(first, "key").where(later).select("doc", "start", F.col("start") + min_words)))

    matches = gone.groupBy(F.col("doc").alias(key)).agg(F.collect_list(F.struct("start", "end")).alias(found))
    joined = texts.join(matches, same, "left").drop(key)
    schema = joined.drop(found).withColumns({"removed_lines": F.lit(0), "removed_words": F.lit(0)}).schema

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS_A_BATCH) for b in batches for i in range(0, b.num_rows, ROWS_A_BATCH)):
            at = batch.schema.get_field_index(text_column)
            done = [_without(text.as_py(), matches.as_py()) for text, matches in zip(batch.column(at), batch.column(found), strict=True)]
            columns = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != found]
            columns[at] = pa.array([text for text, _, _ in done], batch.schema.field(at).type)
            counts = (pa.array([d[i] for d in done], pa.int32()) for i in (1, 2))
            yield pa.record_batch([*columns, *counts], schema.names)

    return joined.mapInArrow(remove, schema)


def _joined(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *arrays])


def _without(text: str | None, matches: list[dict] | None) -> tuple[str | None, int, int]:
    """A text without its matches, and how many lines and words they were."""
    if not matches or text is None:
        return text, 0, 0
    change = np.zeros(len(text.split()) + 1, np.int64)
    np.add.at(change, [m["start"] for m in matches], 1)
    np.add.at(change, [m["end"] for m in matches], -1)
    gone = np.cumsum(change)[:-1] > 0
    kept, at, lines, last = [], 0, 0, False
    for line in text.split("\n"):
        n = len(line.split())
        out = gone[at : at + n]
        at += n
        if n:
            last = bool(out.all())
            lines += last
        if not last:
            if out.any():
                line = "".join(piece for piece, o in zip(PIECE.findall(line), out, strict=True) if not o)
                line = line.lstrip() if out[0] else line
            kept.append(line)
    return "\n".join(kept), lines, int(gone.sum())
