"""A quality classifier: random-indexing word vectors, pooled for each document, and a small neural network."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

#: Words are hashed to rows of the vector table.
ROWS, WIDTH = 1 << 13, 32
#: Neighbours on each side that make up a word's context.
REACH = 2
#: Labelled documents that the network is fitted on, at most.
SAMPLE = 8000

_LETTERS = {*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)}
#: What is kept of a text's bytes for each kind of word: letters and digits, punctuation, and the shape of capitals.
KINDS = [bytes(c if c in _LETTERS else 32 for c in range(256)),
         bytes(32 if c in _LETTERS or c < 33 else c for c in range(256)),
         bytes(65 if 65 <= c < 91 else 32 for c in range(256))]

_draw = np.random.default_rng(7)
#: Each row's random index vector: two places, with a sign each.
PLACES = _draw.integers(0, WIDTH, (2, ROWS))
SIGNS = _draw.choice([-1.0, 1.0], (2, ROWS))


def word_rows(text: str | None) -> list[np.ndarray]:
    """Table rows of a text's words, punctuation marks and capitals, each kind in reading order."""
    raw = (text or "").encode()
    return [np.fromiter(map(zlib.crc32, raw.translate(kind).split()), np.int64) % ROWS for kind in KINDS]


def add_contexts(sums: np.ndarray, rows: np.ndarray) -> None:
    """Add the index vectors of each word's neighbours to its own row."""
    for distance in range(1, REACH + 1):
        for word, near in ((rows[distance:], rows[:-distance]), (rows[:-distance], rows[distance:])):
            for places, signs in zip(PLACES, SIGNS, strict=True):
                sums += np.bincount(word * WIDTH + places[near], signs[near], sums.size)


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Unit context vectors of all rows of the table, from every document.

    Each task sums what it reads into one table of fixed size, and Spark adds the tables up.
    """
    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(ROWS * WIDTH)
        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                for rows in word_rows(text.as_py()):
                    held += [rows, np.zeros(REACH, np.int64)]  # row 0 stands between texts
                    size += len(rows)
                if size > 1 << 20:
                    add_contexts(sums, np.concatenate(held))
                    held, size = [], 0
        if held:
            add_contexts(sums, np.concatenate(held))
        rows = np.flatnonzero(sums.reshape(ROWS, WIDTH).any(1))
        yield pa.record_batch([pa.array(rows), *(pa.array(c) for c in sums.reshape(ROWS, WIDTH)[rows].T)], ["row", *names])

    names = [f"v{i}" for i in range(WIDTH)]
    schema = ", ".join(["row long", *(f"{n} double" for n in names)])
    summed = docs.select(text_column).mapInArrow(contexts, schema).groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    out = np.zeros((ROWS, WIDTH))
    out[summed["row"].to_numpy()] = np.column_stack([summed[n].to_numpy() for n in names])
    return (out / np.maximum(np.sqrt((out**2).sum(1, keepdims=True)), 1e-9)).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a text's word vectors for each kind of word, and how many there are."""
    out = []
    for rows in word_rows(text):
        mean = square = np.zeros(WIDTH)
        if len(rows):
            counts = np.bincount(rows)
            used = np.flatnonzero(counts)
            share, own = counts[used] / len(rows), vectors[used]
            mean, square = share @ own, share @ own**2
        out += [mean, np.sqrt(np.maximum(square - mean**2, 0)), [np.log1p(len(rows))]]
    return np.concatenate(out)


@dataclass
class Network:
    """Two layers over standardised inputs; the output is divided by a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((inputs - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, decay: float = 1e-3) -> Network:
    """Fit with Adam on four fifths of the rows, and choose the temperature that suits the rest best."""
    draw = np.random.default_rng(1)
    order = draw.permutation(len(labels))
    fitted, rest = order[len(order) // 5 :], order[: len(order) // 5]
    centre, scale = inputs[fitted].mean(0), inputs[fitted].std(0) + 1e-3
    layers = [draw.normal(0, (2 / inputs.shape[1]) ** 0.5, (inputs.shape[1], hidden)), np.zeros(hidden),
              draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    net = Network(centre, scale, layers)
    means, squares, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    x = (inputs - centre) / scale
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(fitted), max(1, len(fitted) // 64)):
            inner = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            error = (_sigmoid(inner @ layers[2] + layers[3][0]) - labels[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (inner > 0)
            slopes = [x[rows].T @ back + decay * layers[0], back.sum(0), inner.T @ error + decay * layers[2], np.array([error.sum()])]
            step += 1
            for p, g, m, s in zip(layers, slopes, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.002 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    if len(rest):
        logits = net.logits(inputs[rest])
        loss = lambda t: -np.log(np.where(labels[rest] == 1, _sigmoid(logits / t), 1 - _sigmoid(logits / t)) + 1e-12).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Every row with the column ``score`` added (or replaced): how likely its text is of good quality, 0 to 1.

    Word vectors are gathered from all documents.  The network is fitted on at most ``sample`` of the documents that
    ``labels`` has a 0 or 1 for, chosen by a hash of their ids.  Null and empty texts are scored like any other,
    from no words.  Without any label, every score is 0.5.  Only texts decide a score.
    """
    vectors = word_vectors(docs, text_column)
    chosen = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample)

    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pooled(text.as_py(), vectors).tolist() for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["label", "inputs"])

    # The sample's size is bounded, so it can go to every task, and its features to the driver.
    labelled = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(chosen), "_id")
    known = labelled.select("_label", "_text").mapInArrow(pool, "label double, inputs array<double>").toArrow()
    net = None
    if known.num_rows:
        inputs = np.stack(known["inputs"].to_numpy())
        order = np.lexsort((*inputs.T[:4], known["label"].to_numpy()))  # the order in which tasks end mustn't matter
        net = fit_network(inputs[order], known["label"].to_numpy()[order])

    rows = docs.drop("score")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column)
            inputs = np.array([pooled(text.as_py(), vectors) for text in texts]) if net else None
            scores = net.scores(inputs) if net and len(texts) else np.full(len(texts), 0.5)
            yield pa.record_batch([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return rows.mapInArrow(score, StructType([*rows.schema.fields]).add("score", DoubleType()))
