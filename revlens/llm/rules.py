"""Quality rules combined by weak supervision.

Each rule looks at one property of a text and votes for prose, votes for junk or abstains. No labels
are needed: expectation-maximisation estimates from all documents how often each rule gives each vote
on good and on bad texts, and a document's votes then give the probability that it is good. One
unusual property alone therefore does not reject a text, as it would if all rules had to pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
ALPHANUMERIC = bytes(b for b in range(256) if b >= 0xC0 or chr(b).isascii() and chr(b).isalnum())  # or first bytes of other characters
REPEAT_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_capitals", "n_alphanumeric", "n_lines")
PROSE, ABSTAIN, JUNK = 0, 1, 2


def repeated_words(codes: np.ndarray, width: int = REPEAT_WORDS) -> int:
    """Number of words that lie in a run of ``width`` words found more than once; ``codes`` number the words.

    ``width`` must be a power of two: runs are numbered by joining two runs of half the length.
    """
    if len(codes) <= width:
        return 0
    half = 1
    while half < width:
        _, codes = np.unique(codes[:-half] * len(codes) + codes[half:], return_inverse=True)
        half *= 2
    edges = np.zeros(len(codes) + width, np.int64)
    repeated = np.bincount(codes)[codes] > 1
    edges[:len(codes)] += repeated
    edges[width:] -= repeated
    return int(np.count_nonzero(np.cumsum(edges)))


def measure_text(text: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of a UTF-8 text."""
    numbers: dict[bytes, int] = {}
    words = text.split()
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    count = lambda chars: len(text) - len(text.translate(None, chars))
    return (len(words), len(text.translate(None, WHITE + CONTINUATION)), count(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(codes), len(numbers), count(CAPITALS), count(ALPHANUMERIC), len(lines))


def measure(text: Column) -> Column:
    """A struct of the ``MEASURES`` of each text; all are 0 for a null, empty or blank one."""
    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(column: pa.Array) -> pa.Array:
        rows = [measure_text(t.as_py() or b"") for t in column.cast(pa.large_binary())]
        values = np.array(rows, np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(len(MEASURES))], list(MEASURES))

    return measured(text)


def _vote(value: Column, prose: Column, junk: Column) -> Column:
    """The vote on a value; null, as after a division by zero, abstains."""
    return F.when(value.isNull(), ABSTAIN).when(junk, JUNK).when(prose, PROSE).otherwise(ABSTAIN)


def votes(m: Column) -> Column:
    """The votes of all rules on a struct of measures, as an array of ``PROSE``, ``ABSTAIN`` and ``JUNK``."""
    share = lambda part, whole: F.try_divide(m[part], m[whole])
    symbols, capitals, plain = share("n_symbols", "n_words"), share("n_capitals", "word_chars"), share("n_alphanumeric", "word_chars")
    length, repeats, doubles = share("word_chars", "n_words"), share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines")
    # The number of different words in prose grows about as the square root of its length.
    variety = F.try_divide(m["n_distinct"], F.sqrt(m["n_words"]))
    return F.array(
        _vote(symbols, symbols <= 0.02, symbols > 0.1),
        _vote(capitals, capitals <= 0.1, capitals > 0.3),
        _vote(plain, plain >= 0.94, plain < 0.9),
        _vote(length, length.between(3, 10), ~length.between(2, 20)),
        _vote(repeats, repeats <= 0.05, repeats > 0.2),
        _vote(doubles, (doubles <= 0.05) & (m["n_lines"] > 2), doubles > 0.3),
        _vote(variety, variety >= 3, variety < 1.5),
        _vote(m["n_words"], m["n_words"] >= 50, m["n_words"] < 10),
    )


class Model(NamedTuple):
    """Log odds of a good text: before any vote, and what each rule's vote adds (rules x votes)."""

    prior: float
    weights: np.ndarray


def estimate(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> Model:
    """Fit vote probabilities of good and bad texts to vote patterns (patterns x rules) and their counts.

    The start takes a text for good if no rule votes for junk. Each probability starts from two made-up
    texts per vote, which lean towards rules being right; so a few documents cannot turn a rule round.
    """
    if not len(counts):
        return Model(0.0, np.zeros((0, 3)))
    given = patterns[:, :, None] == np.arange(3)
    lean = np.array([[3.0, 2.0, 1.0], [1.0, 2.0, 3.0]])  # good, bad x votes
    good = np.where((patterns == JUNK).any(1), 0.1, 0.9)
    for _ in range(steps):
        chances = []
        for share, prior in zip((good, 1 - good), lean):
            seen = np.einsum("p,prv->rv", share * counts, given) + prior
            chances.append(np.log(seen / seen.sum(1, keepdims=True)))
        prior = np.log((good @ counts + 1) / ((1 - good) @ counts + 1))
        weights = chances[0] - chances[1]
        before, good = good, 1 / (1 + np.exp(-np.clip(prior + np.einsum("rv,prv->p", weights, given), -500, 500)))
        if np.abs(good - before).max() < 1e-9:
            break
    return Model(float(prior), weights)


def fit(voted: DataFrame) -> Model:
    """Estimate the rules' reliability from the ``votes`` of all documents.

    Only the number of documents of each vote pattern reaches the driver: at most 3 to the power of the number
    of rules (6,561), however many documents there are. An empty table gives even odds.
    """
    rows = voted.groupBy("votes").count().orderBy("votes").collect()
    return estimate(np.array([r["votes"] for r in rows]), np.array([r["count"] for r in rows], float))


def quality(votes: Column, model: Model) -> Column:
    """The probability, from 0 to 1, that a text with these votes is good."""
    odds = sum((F.get(F.array(*map(F.lit, map(float, rule))), F.get(votes, F.lit(i))) for i, rule in enumerate(model.weights)), F.lit(model.prior))
    return 1 / (1 + F.exp(-odds))


def judge(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` (columns of ``docs``) of every document with its ``measures``, ``votes`` and ``quality``.

    Every row of ``docs`` is judged by its ``text``; repeated rows are judged alike and each counts in the
    estimate. Null and blank texts get the votes of a text without words. Measures are written once, to the
    session's checkpoint folder, as the estimate needs them before any document can be judged.
    """
    voted = docs.select(F.struct(*keys).alias("key"), measure(F.col("text")).alias("measures")).withColumn("votes", votes(F.col("measures"))).checkpoint()
    return voted.select("key.*", "measures", "votes", quality(F.col("votes"), fit(voted)).alias("quality"))
