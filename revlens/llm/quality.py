"""Text quality: logistic regression over hashed word n-grams.

A text becomes a sparse vector of n-gram frequencies: words, word pairs, and pairs
and triples of word shapes (first, second and last character class), so that junk
made of unseen words is still recognised. Weights are learned by follow-the-regularised-leader
updates over one document at a time. A score is the sparse dot product of a text's
n-grams with the weights, through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import mix, span_hashes, text_blocks, word_spans

BUCKETS = 1 << 18
SCALE = 20.0


def _shape_classes() -> np.ndarray:
    """Letters fold into lower and upper case, digits into one class; punctuation stays itself."""
    classes = np.arange(256, dtype=np.uint64)
    classes[128:] = classes[97:123] = ord("a")
    classes[65:91] = ord("A")
    classes[48:58] = ord("0")
    return classes


_SHAPES = _shape_classes()


def _ngrams(raw: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The n-gram buckets of each text of a block, repeats included."""
    starts, ends, first = word_spans(raw, offsets)
    words = span_hashes(raw, starts, ends)
    shape = (_SHAPES[raw[starts]] << np.uint64(16) | _SHAPES[raw[np.minimum(starts + 1, ends - 1)]] << np.uint64(8)
             | _SHAPES[raw[ends - 1]])
    again = np.zeros(len(words), dtype=bool)
    again[1:] = words[1:] == words[:-1]
    pair, pair_shape, triple_shape = words.copy(), shape.copy(), shape.copy()
    pair[1:] = np.where(again[1:], np.uint64(1), words[:-1] * np.uint64(3) + words[1:])
    pair_shape[1:] += (shape[:-1] + np.uint64(1)) << np.uint64(24)
    triple_shape[2:] = mix(pair_shape[1:-1]) + shape[2:]
    grams = np.stack([mix(g + np.uint64(i)) % np.uint64(BUCKETS)
                      for i, g in enumerate((words, pair, pair_shape, triple_shape))], axis=1).astype(np.int32)
    for a, b in zip(first[:-1], first[1:]):
        yield grams[a:b].ravel()


def text_ngrams(column: pa.Array) -> Iterator[np.ndarray]:
    """The n-gram buckets of each text; an empty or null text has none."""
    for _, raw, offsets in text_blocks(column):
        yield from _ngrams(raw, offsets)


def ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int, alpha: float = 0.3, beta: float = 1.0,
         l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (the last is the bias) after ``epochs`` passes of per-coordinate FTRL-proximal updates."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    for _ in range(epochs):
        for index, value, label in examples:
            w = weights(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            z[index] += gradient - (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / alpha * w
            n[index] += gradient**2
    return weights(np.arange(BUCKETS + 1))


def fit(sample: DataFrame, epochs: int = 3) -> np.ndarray:
    """Learn the weights from a bounded sample with columns ``text`` and ``label``.

    The texts are turned into sparse vectors where they lie; one task then applies the
    updates, and only the weights, whose number is fixed, reach the driver. A sample
    without rows gives zero weights, hence scores of 0.5.
    """
    def vectors(batches):
        for batch in batches:
            rows = []
            for grams in text_ngrams(batch["text"]):
                index, count = np.unique(grams, return_counts=True)
                rows.append((index.astype(np.int32).tobytes(), (count * SCALE / max(len(grams), 1)).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary()),
                 batch["label"].cast(pa.int32())], ["index", "value", "label"])

    def train(batches):
        examples = [(np.append(np.frombuffer(r["index"], np.int32), BUCKETS), np.append(np.frombuffer(r["value"], np.float32), 1.0), r["label"])
                    for batch in batches for r in batch.to_pylist()]
        examples.sort(key=lambda e: crc32(e[0]))
        yield pa.RecordBatch.from_arrays([pa.array([ftrl(examples, epochs).tobytes()], pa.binary())], ["weights"])

    vectors_df = sample.mapInArrow(vectors, "index binary, value binary, label int")
    return np.frombuffer(vectors_df.repartition(1).mapInArrow(train, "weights binary").collect()[0]["weights"])


def score(text: Column, weights: np.ndarray, docs: DataFrame) -> Column:
    """The probability, 0 to 1, that a text is of good quality; null and empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        w = shared.value
        margins = np.array([w[g].sum() * SCALE / max(len(g), 1) for g in text_ngrams(column)]) + w[BUCKETS]
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return scores(text)
