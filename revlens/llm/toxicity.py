"""Toxic passages: maximum-scoring segments of word log-odds, calibrated by extreme-value statistics.

Each word scores by how much more often it stands in toxic than in clean texts: the
log-odds ratio under a Dirichlet prior, less two standard errors and a fixed drift. Words that are not clearly toxic cost a little, so a run of words has a
high total only where toxic words crowd. A linear scan finds all maximal runs, and
the chance of such a total in as many clean words (Karlin-Altschul statistics) turns
a text's runs into one score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import PUNCTUATION, block_words, text_blocks

BUCKETS = 1 << 20
PRIOR = 0.5
DRIFT = 1.2
STEP = 0.05
CHANCE = 0.05


class Model(NamedTuple):
    """Score of each word bucket, decay rate of chance totals, and the evidence at which a text counts as toxic."""

    words: np.ndarray
    rate: float
    midpoint: float


def log_odds(toxic: np.ndarray, clean: np.ndarray, toxic_texts: int, clean_texts: int) -> np.ndarray:
    """Log-odds ratios of standing in a toxic against a clean text, less two standard errors.

    ``toxic`` and ``clean`` count the texts that hold each word; the prior adds
    ``PRIOR`` texts with and without the word to either side.
    """
    cells = [toxic + PRIOR, toxic_texts - toxic + PRIOR, clean + PRIOR, clean_texts - clean + PRIOR]
    ratio = np.log(cells[0]) - np.log(cells[1]) - np.log(cells[2]) + np.log(cells[3])
    return ratio - 2 * np.sqrt(sum(1 / c for c in cells))


def chance_rate(scores: np.ndarray, frequency: np.ndarray) -> float:
    """The positive root r of sum(frequency * exp(r * score)) = 1, found by bisection."""
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if np.log(frequency @ np.exp(middle * scores)) < 0 else (low, middle)
    return low


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a text: (first word, end, total), in text order.

    Works through the positive words only; what lies between them is read from prefix
    sums. Candidates form a stack, each joined to an earlier one as long as the
    join raises the total (linear time overall).
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    stack: list[list] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, left, right = i, sums[i], sums[i + 1]
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= left:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= right:
                stack.append([start, i + 1, left, right, j])
                break
            start, left = stack[j][0], stack[j][2]
            del stack[j:]
    return [(s, e, float(right - left)) for s, e, left, right, _ in stack]


def evidence(found: list[tuple[int, int, float]], words: int, rate: float) -> float:
    """Log of how far a text's segments exceed what chance gives among as many clean words."""
    if not found:
        return -np.log(words + 1.0)
    return float(np.logaddexp.reduce([rate * total for _, _, total in found]) - np.log(words + 1.0))


def significant(found: list[tuple[int, int, float]], words: int, rate: float, chance: float = CHANCE) -> list[tuple[int, int, float]]:
    """Segments whose total a clean text of as many words reaches somewhere with a chance below ``chance``."""
    return [f for f in found if -np.expm1(-words * np.exp(-rate * f[2])) < chance]


def _word_buckets(column: pa.Array):
    for _, raw, offsets in text_blocks(column):
        hashes, first = block_words(raw, offsets, PUNCTUATION)
        buckets = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        for a, b in zip(first[:-1], first[1:]):
            yield buckets[a:b]


def fit(sample: DataFrame) -> Model:
    """Learn word scores and calibration from a bounded sample with columns ``text`` and ``label`` (1: toxic).

    Word counts are summed per bucket by Spark; the number of buckets bounds what
    reaches the driver. Without toxic or clean rows every text gets a score near 0.
    """
    def count(batches):
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for label, buckets in zip(batch["label"].to_pylist(), _word_buckets(batch["text"])):
                totals[label, np.unique(buckets)] += 1
        seen = np.flatnonzero(totals.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[1][seen]), pa.array(totals[0][seen])], ["word", "toxic", "clean"])

    counts = (sample.mapInArrow(count, "word long, toxic long, clean long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .groupBy(F.when(F.col("toxic") > 0, F.col("word")).otherwise(BUCKETS).alias("word"))
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas())
    # The last cell sums up the words that no toxic text holds.
    toxic, clean = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    toxic[counts["word"]], clean[counts["word"]] = counts["toxic"], counts["clean"]
    texts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    words = np.full(BUCKETS + 1, -STEP)
    seen = np.flatnonzero(toxic)
    words[seen] = np.maximum(log_odds(toxic[seen], clean[seen], texts.get(1, 0), texts.get(0, 0)) - DRIFT, -STEP)
    rate = chance_rate(words, (clean + 1e-3) / (clean + 1e-3).sum())
    model = Model(words.astype(np.float32), rate, 0.0)
    seen = sample.select("label", passages(F.col("text"), model, sample)["evidence"].alias("x")).toPandas()
    return model._replace(midpoint=_midpoint(seen["x"].to_numpy(), seen["label"].to_numpy()))


def _midpoint(x: np.ndarray, label: np.ndarray) -> float:
    """The cut between clean and toxic training texts with the fewest errors, in the middle of its gap."""
    if not label.any():
        return float(x.max(initial=0.0) + 10)
    order = np.argsort(x)
    x, label = x[order], label[order]
    errors = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum((1 - label)[::-1])[::-1], [0]])
    best = int(np.argmin(errors))
    return float((x[max(best - 1, 0)] + x[min(best, len(x) - 1)]) / 2)


def passages(text: Column, model: Model, docs: DataFrame) -> Column:
    """A struct of ``score`` (0 to 1), ``evidence``, and ``segments``: each toxic passage's first word, end and total.

    A score of 0.5 or more marks a toxic text. The evidence counts all segments; listed are those that are
    significant by themselves. Null and empty texts have no segments and a score near 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    segment = pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("total", pa.float64())])
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.float64()), ("segments", pa.list_(segment))])

    @F.arrow_udf("score double, evidence double, segments array<struct<first_word: int, end_word: int, total: double>>")
    def scan(column: pa.Array) -> pa.Array:
        words, rate, midpoint = shared.value
        rows = []
        for buckets in _word_buckets(column):
            scores = words[buckets].astype(np.float64)
            found = segments(scores) if (scores > 0).any() else []
            x = evidence(found, len(scores), rate)
            rows.append({"score": float(1 / (1 + np.exp(-np.clip(x - midpoint, -30, 30)))), "evidence": x,
                         "segments": [dict(zip(("first_word", "end_word", "total"), f)) for f in significant(found, len(scores), rate)]})
        return pa.array(rows, kind)

    return scan(text)
