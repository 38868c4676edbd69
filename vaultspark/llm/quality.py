"""Quality classifier: a small convolutional network over the bytes of a document, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.text import Texts, chunks

#: Bytes of a chunk, and from one chunk's start to the next; chunks overlap and cover the whole text.
CHUNK, STEP = 512, 448
#: Bytes that a filter sees, from one place to the next, numbers per byte, filters, and hidden units.
WIDTH, STRIDE, DEPTH, FILTERS, HIDDEN = 8, 4, 8, 32, 16
#: The training sample: documents at most, and chunks of each at most.
SAMPLE_DOCS, SAMPLE_CHUNKS = 5000, 4
_PLACES = (CHUNK - WIDTH) // STRIDE + 1


class Network(NamedTuple):
    """Weights: numbers of each byte, filters, and two dense layers."""

    bytes: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def chunk_rows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all texts, one per row, and each text's chunks.

    The last chunk ends with the text; a text shorter than a chunk is filled up with zeros.
    """
    size = np.diff(texts.offsets)
    counts = np.maximum(-(-(size - CHUNK) // STEP), 0) + 1
    at = np.concatenate(([0], np.cumsum(counts)))
    start = np.minimum((np.arange(at[-1]) - np.repeat(at[:-1], counts)) * STEP, np.repeat(np.maximum(size - CHUNK, 0), counts))
    place = start[:, None] + np.arange(CHUNK)
    inside = place < np.repeat(size, counts)[:, None]
    place += np.repeat(texts.offsets[:-1], counts)[:, None]
    data = texts.data if len(texts.data) else np.zeros(1, np.uint8)
    return data[np.minimum(place, len(data) - 1)] * inside, at


def _windows(net: Network, rows: np.ndarray) -> np.ndarray:
    """What the filters see: one row per chunk and place."""
    seen = net.bytes[rows].reshape(len(rows), CHUNK * DEPTH)
    view = np.lib.stride_tricks.sliding_window_view(seen, WIDTH * DEPTH, axis=1)[:, :: STRIDE * DEPTH]
    return np.ascontiguousarray(view)


def chunk_logits(net: Network, rows: np.ndarray, block: int = 64) -> np.ndarray:
    """The network's log-odds for each chunk."""
    out = np.zeros(len(rows), np.float32)
    for i in range(0, len(rows), block):
        answers = _windows(net, rows[i: i + block]).reshape(-1, WIDTH * DEPTH) @ net.filters
        most = np.maximum(answers.reshape(-1, _PLACES, FILTERS).max(axis=1) + net.filter_bias, 0)
        out[i: i + block] = np.maximum(most @ net.hidden + net.hidden_bias, 0) @ net.out + net.out_bias
    return out


def _gradients(net: Network, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """The gradient of the mean log-loss in each weight; only the place where a filter answers most passes it on."""
    seen = _windows(net, rows)
    answers = (seen.reshape(-1, WIDTH * DEPTH) @ net.filters).reshape(len(rows), _PLACES, FILTERS)
    where = answers.argmax(axis=1)
    each = np.arange(len(rows))[:, None]
    most = np.maximum(answers[each, where, np.arange(FILTERS)] + net.filter_bias, 0)
    hidden = np.maximum(most @ net.hidden + net.hidden_bias, 0)
    error = (1 / (1 + np.exp(-(hidden @ net.out + net.out_bias))) - labels) / len(rows)
    to_hidden = error[:, None] * net.out * (hidden > 0)
    to_most = to_hidden @ net.hidden.T * (most > 0)
    to_bytes = np.zeros_like(net.bytes)
    spread = (to_most[:, :, None] * net.filters.T).reshape(len(rows), FILTERS, WIDTH, DEPTH)
    np.add.at(to_bytes, rows[each[:, :, None], where[:, :, None] * STRIDE + np.arange(WIDTH)], spread)
    return [to_bytes, np.einsum("nf,nfk->kf", to_most, seen[each, where]), to_most.sum(axis=0), most.T @ to_hidden,
            to_hidden.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]


def train_network(rows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 3e-3) -> Network:
    """Fit the network to chunks and the labels of their documents, with the Adam rule and a falling rate."""
    draw = np.random.default_rng(7)
    shapes = ((256, DEPTH), (WIDTH * DEPTH, FILTERS), (FILTERS,), (FILTERS, HIDDEN), (HIDDEN,), (HIDDEN,), (1,))
    scales = (0.5, (WIDTH * DEPTH) ** -0.5, 0, FILTERS ** -0.5, 0, HIDDEN ** -0.5, 0)
    net = Network(*(draw.normal(0, 1, shape).astype(np.float32) * np.float32(scale)
                    for shape, scale in zip(shapes, scales, strict=True)))
    mean, square, step = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net], 0
    steps = epochs * -(-len(rows) // batch)
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for i in range(0, len(order), batch):
            own = order[i: i + batch]
            step += 1
            now = rate * (1 - step / (steps + 1))
            for weight, g, m, v in zip(net, _gradients(net, rows[own], labels[own]), mean, square, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                weight -= (now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return net


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few chunks of each document, evenly spread over it."""
    for batch, texts in chunks(batches, "text"):
        rows, at = chunk_rows(texts)
        count = np.minimum(np.diff(at), SAMPLE_CHUNKS)
        owner = np.repeat(np.arange(len(texts)), count)
        turn = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        picked = at[owner] + turn * np.diff(at)[owner] // count[owner]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row.tobytes() for row in rows[picked]], pa.binary()), batch.column("label").take(pa.array(owner))],
            ["chunk", "label"])


def train_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", sample_docs: int = SAMPLE_DOCS) -> Network:
    """Fit the classifier on ``sample_docs`` labelled documents at most, drawn by a hash of their id.

    Null labels, and labels without a document, teach nothing; without any labels every score is about a half.
    """
    drawn = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
             .where("id is not null and label is not null").orderBy(F.xxhash64(F.col("id").cast("string")), "id", "label")
             .limit(sample_docs))
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .join(F.broadcast(drawn), "id").select("text", "label"))
    found = rows.mapInArrow(_sample, "chunk binary, label double").toPandas().sort_values(["chunk", "label"])
    data = np.frombuffer(b"".join(found.chunk), np.uint8).reshape(-1, CHUNK)
    return train_network(data, found.label.to_numpy(np.float32))


def score_quality(docs: DataFrame, net: Network, *more: Column, id_column: str = "doc_id", text_column: str = "text"
                  ) -> DataFrame:
    """One row per document: id, columns ``more``, and score, the probability of label 1.

    The score combines all chunks of the text: it is the probability at their
    mean log-odds.  Null and empty texts are scored as a chunk without bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            rows, at = chunk_rows(texts)
            odds = np.add.reduceat(chunk_logits(shared.value, rows).astype(np.float64), at[:-1]) / np.diff(at)
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(1 / (1 + np.exp(-odds)))],
                                             [*kept, "score"])

    rows = docs.select(F.col(id_column), *more, F.col(text_column).cast("string").alias("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(run, f"{fields}, score double")
