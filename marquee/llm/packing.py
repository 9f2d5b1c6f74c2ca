"""Packing of tokenised documents into training sequences with minimum bin slack."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tokens import encoder, in_slices

PIECE_SCHEMA = "doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Tokens that a task gathers before it packs them: enough different lengths to fill windows exactly.  Where lengths don't
#: fit, up to twice as many wait for others that do.
POOL_TOKENS = 4_000_000


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, as length -> count, that fills a window closest to its capacity.

    It holds the largest length left.  Bit s of a set tells whether lengths seen so far can sum to s; the sets
    before each addition are kept, and walking back through them gives the counts.
    """
    largest = max(counts)
    room = capacity - largest
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        copies = min(counts[length] - (length == largest), room // length)
        times = 1
        while copies > 0 and not reach >> room:
            take = min(times, copies)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            copies -= take
            times *= 2
        if reach >> room:
            break
    used: dict[int, int] = defaultdict(int, {largest: 1})
    total = reach.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= length * take
    return used


def powers_of_two(length: int) -> list[int]:
    """The length as a sum of different powers of two, largest first."""
    return [1 << i for i in reversed(range(length.bit_length())) if length >> i & 1]


class Packer:
    """Packs pieces (document, start, ids, document's length) into sequences, a pool of them at a time."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.pooled = 0

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        """Whole windows of a long document are sequences of their own; the rest of it waits in the pool."""
        n, whole = len(ids) // 4, len(ids) // 4 // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            yield from self._sequence([(doc, start, ids[4 * start : 4 * (start + self.capacity)], n)])
        if n > whole:
            self.pool[n - whole].append((doc, whole, ids[4 * whole :], n))
            self.pooled += n - whole

    def _sequence(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, n in pieces:
            yield doc, start, len(ids) // 4, ids, n, self.sequence, offset
            offset += len(ids) // 4
        self.sequence += 1

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.pooled -= length
        return piece

    def _cut(self, piece: tuple, length: int) -> tuple:
        """The first tokens of a piece; what follows goes back to the pool."""
        doc, start, ids, n = piece
        rest = len(ids) // 4 - length
        if rest:
            self.pool[rest].append((doc, start + length, ids[4 * length :], n))
            self.pooled += rest
        return doc, start, ids[: 4 * length], n

    def flush(self, last: bool) -> Iterator[tuple]:
        """Fill windows from the pool.  Where lengths can't fill one and no more come or fit in, a document is cut; only the
        last tokens of a task, fewer than a window, become shorter sequences, each a power of two long."""
        while self.pooled >= self.capacity:
            counts = {length: len(pieces) for length, pieces in self.pool.items()}
            used = closest_fill(counts, self.capacity)
            slack = self.capacity - sum(length * k for length, k in used.items())
            if slack and not last and self.pooled < 2 * POOL_TOKENS:
                return
            for _ in range(1 if slack else min(counts[length] // k for length, k in used.items())):
                pieces = [self._take(length) for length, k in used.items() for _ in range(k)]
                while slack:
                    longest = max(self.pool)
                    pieces.append(self._cut(self._take(longest), min(slack, longest)))
                    slack -= len(pieces[-1][2]) // 4
                yield from self._sequence(pieces)
        for size in powers_of_two(self.pooled) if last else ():
            pieces = []
            while size:
                longest = max(self.pool)
                pieces.append(self._cut(self._take(longest), min(size, longest)))
                size -= len(pieces[-1][2]) // 4
            yield from self._sequence(pieces)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Returns a row per piece of a document: ``doc_id``, ``start`` (its document's tokens before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A
    document is its text's ids and then ``end_id``, so a null or empty text is that one id.  Each token lies in
    one piece.  Every sequence is full, or a power of two long, so none needs padding.

    ``tokenizer`` is a tokenizer file's content.  Tasks pack their own rows in one pass without a shuffle, in
    bounded memory; a task that is run again gives whole sequences again.  Rows that repeat are packed as often
    as they occur, other columns are ignored, and an empty table gives no rows.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        packer = Packer(capacity, TaskContext.get().partitionId() << 32)
        out: list[tuple] = []
        for batch in batches:
            ids, texts = (batch.column(i).to_pylist() for i in (0, 1))
            for part in in_slices(texts):
                for doc, encoded in zip(ids[part], encoder(tokenizer).encode(texts[part]), strict=True):
                    out.extend(packer.add(doc, encoded + end))
                if packer.pooled >= POOL_TOKENS:
                    out.extend(packer.flush(last=False))
                if out:
                    yield _pieces(out, batch.schema.field(0).type)
                    out = []
            id_type = batch.schema.field(0).type
        out.extend(packer.flush(last=True))
        if out:
            yield _pieces(out, id_type)

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(pack, PIECE_SCHEMA.format(rows.schema["doc_id"].dataType.simpleString()))


def _pieces(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
