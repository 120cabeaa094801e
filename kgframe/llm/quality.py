"""A byte-level convolutional network that scores the quality of whole texts.

A text's bytes are cut into overlapping chunks. Learned filters slide over each chunk's bits; the
strongest response of every filter in a chunk is kept. The mean and the maximum of these over all
chunks of the text are combined into one probability. Training and scoring use numpy alone; the
network is a few thousand numbers, so it travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP = 4  # bytes between places where the filters are applied
TAPS = 3  # filters span TAPS * STEP bytes
CHUNK = 512  # bytes a chunk adds to the one before
SPAN = CHUNK + (TAPS - 1) * STEP


def text_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of all texts as rows of SPAN bytes, and the first chunk of each text.

    The last chunk is padded with zero bytes. An empty text is one chunk of zeros.
    """
    counts = np.array([max(1, -(-len(t) // CHUNK)) for t in texts], np.int64)
    starts = np.r_[0, np.cumsum(counts)]
    data = np.zeros(starts[-1] * CHUNK, np.uint8)
    for start, text in zip(starts, texts):
        data[start * CHUNK : start * CHUNK + len(text)] = np.frombuffer(text, np.uint8)
    chunks = np.zeros((starts[-1], SPAN), np.uint8)
    chunks[:, :CHUNK] = data.reshape(-1, CHUNK)
    chunks[:-1, CHUNK:] = chunks[1:, : SPAN - CHUNK]
    chunks[starts[1:] - 1, CHUNK:] = 0  # a text's last chunk does not reach into the next text
    return chunks, starts[:-1]


def _bits(chunks: np.ndarray) -> np.ndarray:
    """(chunk, place, 8 * STEP) bits as -1 and 1."""
    bits = np.unpackbits(chunks.reshape(len(chunks), -1, STEP), axis=2).astype(np.float32)
    return bits * 2 - 1


@dataclass
class Network:
    filters: np.ndarray  # (TAPS, 8 * STEP, filters)
    offsets: np.ndarray
    mix: np.ndarray  # weights of means, then of maxima
    bias: float

    def responses(self, bits: np.ndarray) -> np.ndarray:
        """Filter responses at every place: (chunk, place, filter)."""
        places = bits.shape[1] - TAPS + 1
        out = bits[:, :places] @ self.filters[0]
        for tap in range(1, TAPS):
            out += bits[:, tap : tap + places] @ self.filters[tap]
        return out

    def pooled(self, chunks: np.ndarray, rows: int = 256) -> np.ndarray:
        """The strongest response of every filter in every chunk, in steps of bounded memory."""
        parts = [self.responses(_bits(chunks[i : i + rows])).max(axis=1) for i in range(0, len(chunks), rows)]
        return np.maximum(np.concatenate(parts) + self.offsets, 0)

    def combine(self, pooled: np.ndarray, starts: np.ndarray) -> np.ndarray:
        counts = np.diff(np.r_[starts, len(pooled)])[:, None]
        return np.hstack([np.add.reduceat(pooled, starts) / counts, np.maximum.reduceat(pooled, starts)])

    def score(self, texts: list[bytes]) -> np.ndarray:
        chunks, starts = text_chunks(texts)
        logits = self.combine(self.pooled(chunks), starts) @ self.mix + self.bias
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, n_filters: int = 32, epochs: int = 8, batch: int = 32, seed: int = 1) -> Network:
    """Fit the network with Adam on the log loss; both classes weigh the same in total.

    With one class or no texts at all, the scores are that class's label, or 0.5.
    """
    rng = np.random.default_rng(seed)
    net = Network(
        rng.standard_normal((TAPS, 8 * STEP, n_filters)).astype(np.float32) / np.sqrt(8 * STEP * TAPS),
        np.zeros(n_filters, np.float32),
        np.zeros(2 * n_filters, np.float32),
        0.0,
    )
    labels = np.asarray(labels, np.float32)
    if len(texts) == 0 or labels.min() == labels.max():
        net.bias = 0.0 if len(texts) == 0 else 30.0 if labels[0] else -30.0
        return net
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)
    net.mix[:] = rng.standard_normal(2 * n_filters) * 0.1
    state = [net.filters, net.offsets, net.mix, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in state]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            chunks, starts = text_chunks([texts[i] for i in some])
            bits = _bits(chunks)
            out = net.responses(bits)
            place = out.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(out, place[:, None], axis=1)[:, 0] + net.offsets, 0)
            doc = np.repeat(np.arange(len(some)), np.diff(np.r_[starts, len(chunks)]))
            features = net.combine(pooled, starts)
            p = 1 / (1 + np.exp(-np.clip(features @ net.mix + state[3][0], -30, 30)))
            error = (p - labels[some]) * weight[some] / len(some)
            back = error[:, None] * net.mix
            counts = np.bincount(doc)[:, None]
            means, maxima = back[:, :n_filters] / counts, back[:, n_filters:]
            strongest = pooled == features[doc, n_filters:]
            grad = (means[doc] + maxima[doc] * strongest) * (pooled > 0)
            # Only the place of the strongest response of a filter in a chunk learns.
            rows = np.arange(len(chunks))[:, None]
            filters = np.stack([np.einsum("cf,cfb->bf", grad, bits[rows, place + tap]) for tap in range(TAPS)])
            step += 1
            for value, (m, v), g in zip(state, moments, [filters, grad.sum(axis=0), features.T @ error, error.sum(keepdims=True)]):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                value -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.bias = float(state[3][0])
    return net


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 2400,
    sample_bytes: int = 16384,
) -> Network:
    """Train on at most ``sample_rows`` labelled texts of at most ``sample_bytes`` bytes each.

    ``labels`` holds one 0 or 1 per id; ``usable`` restricts it to rows that may be learned from.
    Which rows are taken depends only on a hash of their ids. Null labels and texts are passed over.
    """
    rows = labels if usable is None else labels.where(usable)
    rows = rows.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1) AND label_id IS NOT NULL")
    # Twice the rows are drawn, since some texts are missing or too long.
    drawn = F.broadcast(rows.orderBy(F.xxhash64("label_id"), "label_id").limit(2 * sample_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") <= sample_bytes)
    sample = texts.join(drawn, F.col("id") == F.col("label_id")).select("id", "text", "label").toPandas()
    sample = sample.sort_values(["id", "text"]).reset_index(drop=True)
    sample = sample.iloc[np.random.default_rng(1).permutation(len(sample))[:sample_rows]]
    return train([t.encode("utf-8", "surrogatepass") for t in sample["text"]], sample["label"].to_numpy())


def score_quality(docs: DataFrame, network: Network, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the network's probability that the whole text is of good quality.

    A null text scores as an empty one. An existing ``score_col`` is replaced.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out, raw, size = [np.empty(0)], [], 0
            for text in texts.cast(pa.binary()):  # about two megabytes of text at a time
                raw.append(text.as_py() or b"")
                size += len(raw[-1])
                if size >= 2**21:
                    out.append(network.score(raw))
                    raw, size = [], 0
            if raw:
                out.append(network.score(raw))
            yield pa.array(np.concatenate(out))

    return docs.withColumn(score_col, score(F.col(text_col)))
