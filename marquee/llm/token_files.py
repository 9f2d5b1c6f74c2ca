"""Compressed files of token ids in document order.

A dataset is a Parquet folder, so that any storage that Spark reaches can hold it.  Each row is a segment: documents
in order, one frequency table for all of them, and blocks of whole documents that are decoded independently.  A
block is its documents' ids and lengths, its rANS words, its checkpoints and a checksum of its tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.rans import Decoder, Table, encode_block
from marquee.llm.tokens import encoder, in_slices

SEGMENT_TOKENS = 4_000_000
BLOCK_TOKENS = 250_000
SEGMENT_SCHEMA = ("file long, segment int, start_in_file long, n_tokens long, frequencies binary, blocks array<struct<"
                  "doc_ids: array<{}>, lengths: array<long>, words: binary, checkpoints: binary, crc32: long>>")


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write each document's ids and then ``end_id``, in ascending order of the documents' ids.

    A null or empty text is ``end_id`` alone.  Rows that share an id follow each other in an order that their
    texts decide; a null id comes first.  An empty table writes no segments.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    tie = F.xxhash64("text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = segment = start = 0
        file, end = TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in in_slices(texts):
                for doc, encoded in zip(ids[part], encoder(tokenizer).encode(texts[part]), strict=True):
                    held.append((doc, encoded + end))
                    size += len(encoded) // 4 + 1
                    if size >= SEGMENT_TOKENS:
                        yield _segment(held, file, segment, start, size, schema)
                        held, segment, start, size = [], segment + 1, start + size, 0
        if held:
            yield _segment(held, file, segment, start, size, schema)

    schema = _arrow_schema(docs.sparkSession, SEGMENT_SCHEMA.format(id_type))
    (rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
     .mapInArrow(write, SEGMENT_SCHEMA.format(id_type)).write.parquet(path))


def _arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


def _segment(docs: list[tuple], file: int, segment: int, start: int, size: int, schema: pa.Schema) -> pa.RecordBatch:
    table = Table.of(np.frombuffer(b"".join(ids for _, ids in docs), "<u4"))
    blocks, block, n = [], [], 0
    for i, (doc, ids) in enumerate(docs):
        block.append((doc, ids))
        n += len(ids) // 4
        if n >= BLOCK_TOKENS or i == len(docs) - 1:
            raw = b"".join(ids for _, ids in block)
            words, checkpoints = encode_block(np.frombuffer(raw, "<u4"), table)
            blocks.append({"doc_ids": [d for d, _ in block], "lengths": [len(ids) // 4 for _, ids in block],
                           "words": words, "checkpoints": checkpoints, "crc32": zlib.crc32(raw)})
            block, n = [], 0
    return pa.RecordBatch.from_pylist([{"file": file, "segment": segment, "start_in_file": start, "n_tokens": size,
                                        "frequencies": table.to_bytes(), "blocks": blocks}], schema=schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit), decoded block by block.  A block that fails its checksum fails the job."""
    segments = spark.read.parquet(path)
    # One number for each file that was written, not for each document.
    sizes = segments.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect()
    before = dict(zip((r["file"] for r in sizes), np.cumsum([0, *(r["n"] for r in sizes)]).tolist(), strict=False))
    id_type = segments.schema["blocks"].dataType.elementType["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                decoder = Decoder(Table.from_bytes(row["frequencies"].as_py()))
                at = before[row["file"].as_py()] + row["start_in_file"].as_py()
                for block in row["blocks"]:
                    lengths = np.array(block["lengths"].values, np.int64)
                    ids = decoder.decode(block["words"].as_py(), block["checkpoints"].as_py(), int(lengths.sum()))
                    if zlib.crc32(ids) != block["crc32"].as_py():
                        raise ValueError(f"damaged block in segment {row['segment']} of file {row['file']} in {path}")
                    ends = np.cumsum(lengths)
                    offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                    data = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                    yield pa.record_batch([block["doc_ids"].values, pa.array(at + ends - lengths), pa.array(lengths), data],
                                          ["doc_id", "start", "n_tokens", "ids"])
                    at += int(ends[-1])

    return segments.select("file", "segment", "start_in_file", "frequencies", "blocks").mapInArrow(
        read, f"doc_id {id_type}, start long, n_tokens long, ids binary")
