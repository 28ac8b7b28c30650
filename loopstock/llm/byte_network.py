"""Text quality by a small convolutional network over bytes, in numpy.

Filters slide over the bytes of a document, chunk by overlapping chunk, so
that every filter position of the whole text is seen once and memory stays
bounded.  The strongest and the mean response of each filter over all chunks
are combined into one probability by a logistic layer.

The network is trained on a bounded sample of labelled documents
(``MAX_TRAINING_ROWS``, chosen by hash of the id).  Spark cuts pieces from all
over each of them, and every training step pools several pieces of a document
as scoring pools its chunks.  Scoring reads whole texts.  Only the bytes are
inputs.  Texts are filled up with zero bytes to the next filter position; null
and empty texts are scored as zero bytes alone.  Rows that repeat are each
scored, and alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that are brought to the driver for training, at most.
MAX_TRAINING_ROWS = 3000

#: Pieces that are cut from a training text, at most, and their bytes; shorter texts are covered whole.
PIECES = 32
PIECE = 256

#: Pieces of a document that a training step looks at, one from each equal part of the text.
VIEWS = 4

#: Bytes of each chunk in scoring.
CHUNK = 16384

WIDTH, FILTERS, STRIDE, DIMENSIONS = 8, 24, 2, 6


def filled(text: bytes) -> bytes:
    """``text`` with zero bytes up to the end of a filter position, so that every byte is read."""
    size = max(len(text), WIDTH)
    return text.ljust(size + (size - WIDTH) % STRIDE, b"\0")


class ByteNetwork:
    """Embedding of bytes, one convolution, maximum and mean pooling, logistic output."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.5, (256, DIMENSIONS)).astype(np.float32)
        self.filters = random.normal(0, 0.2, (WIDTH * DIMENSIONS, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.output = random.normal(0, 0.1, 2 * FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.output, self.offset]

    def windows(self, data: np.ndarray) -> np.ndarray:
        """Embedded bytes of every filter position, one row each."""
        at = np.arange(0, len(data) - WIDTH + 1, STRIDE)[:, None] + np.arange(WIDTH)
        return self.embedding[data[at]].reshape(len(at), -1)

    def pooled(self, text: bytes) -> np.ndarray:
        """Strongest and mean response of each filter over the whole text."""
        top, total, n = np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float64), 0
        data = np.frombuffer(filled(text), np.uint8)
        # Chunks overlap by a filter's width less a step, so each position falls into exactly one.
        for start in range(0, len(data) - WIDTH + 1, CHUNK):
            response = np.maximum(self.windows(data[start : start + CHUNK + WIDTH - STRIDE]) @ self.filters + self.bias, 0)
            top = np.maximum(top, response.max(axis=0))
            total += response.sum(axis=0)
            n += len(response)
        return np.concatenate((top, (total / n).astype(np.float32)))

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.pooled(text) @ self.output + self.offset[0], -30, 30))))

    def gradients(self, views: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted log loss over a batch of documents, each given as pieces of equal length."""
        n = len(views)
        at = np.arange(0, views.shape[2] - WIDTH + 1, STRIDE)[:, None] + np.arange(WIDTH)
        read = views[:, :, at].reshape(n, -1, WIDTH)
        at = read[0]
        seen = self.embedding[read].reshape(n, len(at), -1)
        raw = seen @ self.filters + self.bias
        response = np.maximum(raw, 0)
        best = response.argmax(axis=1)
        pooled = np.concatenate((response.max(axis=1), response.mean(axis=1)), axis=1)
        error = (1 / (1 + np.exp(-np.clip(pooled @ self.output + self.offset[0], -30, 30))) - labels) * weights / n
        back = error[:, None] * self.output
        flow = np.repeat(back[:, None, FILTERS:] / len(at), len(at), axis=1)
        np.put_along_axis(flow, best[:, None, :], np.take_along_axis(flow, best[:, None, :], 1) + back[:, None, :FILTERS], 1)
        flow = (flow * (raw > 0)).reshape(-1, FILTERS)
        to_bytes = (flow @ self.filters.T).reshape(-1, DIMENSIONS)
        embedding = np.stack([np.bincount(read.ravel(), to_bytes[:, k], 256) for k in range(DIMENSIONS)], 1)
        return [embedding, seen.reshape(len(flow), -1).T @ flow, flow.sum(0), pooled.T @ error, error.sum(keepdims=True)]

    def train(self, texts: list[list[bytes]], labels: np.ndarray, steps: int = 500, batch: int = 32, seed: int = 7) -> None:
        """Adam on pieces of texts; both labels weigh the same in each batch, then count by their frequency."""
        random = np.random.default_rng(seed)
        labels = np.asarray(labels, np.float32)
        groups = [np.flatnonzero(labels == value) for value in (0, 1)]
        if not len(groups[0]) or not len(groups[1]):
            self.output[:] = 0
            self.offset[0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
            return
        share = len(groups[1]) / len(labels)
        weights = np.array([2 * (1 - share), 2 * share])
        moments = [(np.zeros_like(p, np.float64), np.zeros_like(p, np.float64)) for p in self.parameters()]
        for step in range(1, steps + 1):
            chosen = np.concatenate([random.choice(group, batch // 2) for group in groups])
            views = np.zeros((batch, VIEWS, PIECE), np.uint8)
            for rows, i in zip(views, chosen.tolist()):
                pieces = texts[i] or [b""]
                places = (np.arange(VIEWS) + random.random(VIEWS)) * len(pieces) / VIEWS
                for row, place in zip(rows, places.astype(int).tolist()):
                    row[:] = np.resize(np.frombuffer(filled(pieces[place]), np.uint8), PIECE)
            rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
            for p, g, (m, v) in zip(self.parameters(), self.gradients(views, labels[chosen], weights[labels[chosen].astype(int)]), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def pieces_of(text: Column) -> Column:
    """Up to ``PIECES`` pieces of a text's bytes, one from each equal part of the whole text."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    size = F.octet_length(data)
    n = F.greatest(F.least(F.ceil(size / PIECE), F.lit(PIECES)), F.lit(1)).cast("int")

    def piece(k: Column) -> Column:
        # Where a part is longer than a piece, the piece lies anywhere in it.
        shift = F.pmod(F.xxhash64(size, k), F.lit(1000)) / 1000 * F.greatest(size / n - PIECE, F.lit(0))
        return F.substring(data, F.floor(k * size / n + shift).cast("int") + 1, F.lit(PIECE))

    return F.transform(F.sequence(F.lit(0), n - 1), piece)


def train_on(docs: DataFrame, labels: DataFrame, label: str) -> ByteNetwork:
    """A network trained on documents whose id has a ``label`` (0 or 1) in ``labels``."""
    order = [F.xxhash64("doc_id"), "doc_id", "label"]
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    chosen = known.orderBy(*order).limit(MAX_TRAINING_ROWS)
    rows = docs.select("doc_id", pieces_of(F.col("text")).alias("pieces")).join(F.broadcast(chosen), "doc_id")
    rows = rows.orderBy(*order, F.xxhash64("pieces")).limit(MAX_TRAINING_ROWS).collect()
    network = ByteNetwork()
    if rows:
        network.train([[bytes(piece) for piece in row["pieces"]] for row in rows], np.array([row["label"] for row in rows]))
    return network


def score_texts(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``: the probability of label 1."""

    def score(batches):
        for b in batches:
            scores = [network.score(text.as_py() or b"") for text in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
