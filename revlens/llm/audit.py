"""Audit of how text filters interact: what each one removes in every order of applying them.

A table-driven transducer reads the UTF-8 bytes of each text once. It counts words, capitals, code points and
symbols, and the word spans that it finds go into a hash table whose hits are verified byte by byte. Every order
of the filters is then computed from the number of documents for each set of failed filters, so the orders add no
work that grows with the documents.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import mix, text_blocks

# Classes of bytes. A tail byte continues a UTF-8 character.
SPACE, PLAIN, CAPITAL, SYMBOL, TAIL = range(5)
BYTE_CLASS = np.full(256, PLAIN, np.uint8)
BYTE_CLASS[[0x20, *range(0x09, 0x0E)]] = SPACE
BYTE_CLASS[ord("A"): ord("Z") + 1] = CAPITAL
BYTE_CLASS[[ord(c) for c in "#$%&*|"]] = SYMBOL
BYTE_CLASS[0x80:0xC0] = TAIL
# State after a byte of each class: 0 between words, 1 inside one. It is the same from either state.
NEXT = np.array([0, 1, 1, 1, 1], np.uint8)
# What a byte adds to the counts, by state before it and class. Two counts share each 64-bit number.
_CHAR, _CAPITAL, _SYMBOL, _WORD = (1, 0), (1 << 32, 0), (0, 1), (0, 1 << 32)
_ADDED = {SPACE: (_CHAR,), PLAIN: (_CHAR,), CAPITAL: (_CHAR, _CAPITAL), SYMBOL: (_CHAR, _SYMBOL), TAIL: ()}
EMIT = np.array([[np.sum([(0, 0), *_ADDED[c], *([_WORD] if not state and NEXT[c] else [])], axis=0) for c in range(5)] for state in (0, 1)], np.uint64)
MEASURES = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")
LONG_WORD = 64  # bytes; longer words are few and go into a Python set


def distinct_words(raw: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word span, whether it is the one that stands for all equal words of its text.

    ``text`` numbers the text of each span. Spans are put into an open hash table all at once: those that meet a
    free slot take it, those that equal a slot's holder byte for byte are repeats, and the rest try the next slot.
    """
    size = ends - starts
    chosen = np.zeros(len(starts), bool)
    seen = set()
    for i in np.flatnonzero(size > LONG_WORD):
        word = (text[i], raw[starts[i]: ends[i]].tobytes())
        chosen[i] = word not in seen
        seen.add(word)
    left = np.flatnonzero(size <= LONG_WORD)
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    pieces = np.ndarray(len(raw) + 1, "<u8", padded, 0, (1,))  # the eight bytes from each place on
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

    def piece(words: np.ndarray, k: int) -> np.ndarray:
        return pieces[starts[words] + 8 * k] & masks[np.minimum(size[words] - 8 * k, 8)]

    hashes = mix((text * (LONG_WORD + 1) + size).astype(np.uint64))
    for k in range(LONG_WORD // 8):
        longer = left[size[left] > 8 * k]
        hashes[longer] = mix(hashes[longer] ^ piece(longer, k))

    def equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (text[a] == text[b]) & (size[a] == size[b])
        for k in range(LONG_WORD // 8):
            open_ = np.flatnonzero(same & (size[a] > 8 * k))
            if not len(open_):
                break
            same[open_] = piece(a[open_], k) == piece(b[open_], k)
        return same

    slots = np.full(1 << (2 * len(left)).bit_length(), -1, np.int64)
    last = len(slots) - 1
    at = (hashes[left] & np.uint64(last)).astype(np.int64)
    while len(left):
        free = slots[at] < 0
        slots[at[free]] = left[free]
        holder = slots[at]
        chosen[left[holder == left]] = True
        other = ~equal(left, holder)
        left, at = left[other], (at[other] + 1) & last
    return chosen


def measure_block(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``MEASURES`` of each text of a block (texts x measures); text i is ``raw[offsets[i]:offsets[i + 1]]``."""
    kinds = BYTE_CLASS[raw]
    after = np.append(NEXT[kinds], 0)
    before = np.concatenate([[0], after[:-1]]).astype(np.uint8)
    before[offsets] = 0  # every text begins between words
    starts = np.flatnonzero(after[:-1] > before[:-1])
    ends = np.flatnonzero(after[:-1] & ((before[1:] & after[1:]) ^ 1)) + 1
    sums = np.zeros((len(raw) + 1, 2), np.uint64)
    np.cumsum(EMIT[before[:-1], kinds], axis=0, out=sums[1:])
    both = sums[offsets[1:]] - sums[offsets[:-1]]
    low, high = both & np.uint64(0xFFFFFFFF), both >> np.uint64(32)
    text = np.searchsorted(offsets, starts, side="right") - 1
    distinct = np.bincount(text[distinct_words(raw, text, starts, ends)], minlength=len(offsets) - 1)
    return np.column_stack([high[:, 1], distinct, high[:, 0], low[:, 0], low[:, 1]]).astype(np.int64)


def measure(text: Column) -> Column:
    """A struct of the ``MEASURES`` of each text; all are 0 for a null or empty one."""
    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(column: pa.Array) -> pa.Array:
        blocks = [measure_block(raw, offsets) for _, raw, offsets in text_blocks(column)]
        values = np.concatenate([np.zeros((0, len(MEASURES)), np.int64), *blocks])
        return pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(len(MEASURES))], list(MEASURES))

    return measured(text)


def check_documents(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` (columns of ``docs``) and ``fails``, an array of five booleans, for every document.

    The filters reject: texts of under 200 words; texts with less than half as many distinct words as words; texts with
    over 2 % capitals; texts with any of ``#$%&*|``; texts that a document of smaller doc_id has too. A null text
    counts as empty. A row without doc_id is no copy, nor are others its copies; rows of equal doc_id aren't
    copies of each other. The checks are written once, to the session's checkpoint folder.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(F.struct(*keys).alias("key"), F.col("doc_id").alias("_id"), F.sha2(text, 256).alias("digest"), measure(F.col("text")).alias("m")).checkpoint()
    first = facts.groupBy("digest").agg(F.min("_id").alias("_first")).withColumnRenamed("digest", "_digest")
    m = F.col("m")
    fails = F.array(m["n_words"] < 200, 100 * m["n_distinct"] < 50 * m["n_words"], 100 * m["n_capitals"] > 2 * m["n_chars"], m["n_symbols"] > 0,
                    F.col("_id").isNotNull() & F.col("_first").isNull())
    # The id is part of the key, so copies of one text are spread over all tasks.
    return facts.join(first, (F.col("digest") == F.col("_digest")) & (F.col("_id") == F.col("_first")), "left").select("key.*", fails.alias("fails"))


def audit_orders(checked: DataFrame, part: str, losses: dict[str, str], letters: str = "ABCDE") -> DataFrame:
    """For each ``part``, each order of the filters and each step, what the step's filter does.

    ``checked`` has one row per document with ``fails``, one boolean per letter. Each of ``losses`` names a
    boolean column of it by the name of the result column that counts the documents removed with it true.

    Result: ``part``, ``filter_order`` (the letters as applied), ``step`` (from 1), and the numbers of documents ``kept``
    after the step, ``removed`` by it, ``redundant`` (rejected by its filter too, but gone before), ``unique_fails`` (rejected
    by this filter alone), the losses, and ``shapley``: what the filter removes, summed over all orders. An empty
    table gives no rows; a null part forms its own.
    """
    mask = F.aggregate(F.transform("fails", lambda x, i: F.when(x, F.pow(F.lit(2), i)).otherwise(0).cast("int")), F.lit(0), lambda a, b: a + b)
    cells = checked.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("n"), *(F.count_if(F.col(c)).alias(name) for name, c in losses.items()))
    cells = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", *losses)).alias("cells"))  # at most 2**len(letters)
    orders = F.array(*(F.lit("".join(p)) for p in permutations(letters)))
    steps = (cells.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")))
    bit = lambda letter: F.pow(F.lit(2), F.instr(F.lit(letters), letter) - 1).cast("int")
    steps = steps.withColumn("bit", bit(F.substring("filter_order", F.col("step"), F.lit(1)))).withColumn(
        "gone", F.aggregate(F.slice(F.split("filter_order", ""), F.lit(1), F.col("step") - 1), F.lit(0), lambda total, x: total + bit(x)))

    def total(condition, number=lambda cell: cell["n"]) -> Column:
        return F.aggregate(F.filter("cells", condition), F.lit(0).cast("long"), lambda total, cell: total + number(cell))

    fails = lambda cell: cell["mask"].bitwiseAND(F.col("bit")) != 0
    earlier = lambda cell: cell["mask"].bitwiseAND(F.col("gone")) != 0
    removed = lambda cell: fails(cell) & ~earlier(cell)
    # Of the filters that reject a document, each comes first in an equal share of the orders.
    turns = lambda cell: (cell["n"] * factorial(len(letters)) / F.bit_count(cell["mask"])).cast("long")
    return steps.select("part", "filter_order", "step", total(lambda c: ~fails(c) & ~earlier(c)).alias("kept"), total(removed).alias("removed"),
                        total(lambda c: fails(c) & earlier(c)).alias("redundant"), total(lambda c: c["mask"] == F.col("bit")).alias("unique_fails"),
                        *(total(removed, lambda c, name=name: c[name]).alias(name) for name in losses), total(fails, turns).alias("shapley"))
