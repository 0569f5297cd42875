"""Document fingerprints: bottom-k sketches of word shingle hashes.

A fingerprint holds the ``SIZE`` smallest hashes of a text's distinct five-word
shingles. The smallest hashes of a union are among those of its parts, so
fingerprints of parts merge into the fingerprint of the whole. They estimate how alike two
texts are, how much of one lies in the other, and how many distinct shingles there are.
Hashes are stored in hexadecimal, sixteen digits each, in ascending order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import block_shingles, distinct, text_blocks

SIZE = 128


def smallest(hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest distinct values, ascending."""
    limit = 4 * size
    if len(hashes) > limit:
        few = distinct(np.partition(hashes, limit)[:limit])
        if len(few) >= size:
            return few[:size]
    return distinct(hashes)[:size]


def pack(hashes: np.ndarray) -> str:
    return hashes.astype(">u8").tobytes().hex()


def unpack(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of shingles in both among those in either; 1 for two empty sets.

    Exact while the union has no more shingles than a fingerprint holds.
    """
    if not len(a) and not len(b):
        return 1.0
    both = np.sort(np.concatenate([a, b]))
    repeats = np.append(both[1:] == both[:-1], False)
    ends = ~np.insert(repeats[:-1], 0, False)
    union = both[ends][:SIZE]
    return float(np.count_nonzero(repeats & (both <= union[-1]))) / len(union)


def count(a: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below the fingerprint's size."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) * 2.0**64 / float(a[-1])


def inside(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` holds too; 1 if ``a`` has none."""
    if not len(a):
        return 1.0
    union = smallest(np.concatenate([a, b]))
    return min(1.0, likeness(a, b) * count(union) / count(a))


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text; null, empty and blank texts have the empty one."""
    @F.arrow_udf("string")
    def sketches(column: pa.Array) -> pa.Array:
        return pa.array([pack(smallest(s)) for _, raw, offsets in text_blocks(column) for s in block_shingles(raw, offsets)], pa.string())

    return sketches(text)


def _compare(measure, a: Column, b: Column) -> Column:
    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else measure(unpack(x), unpack(y))
                         for x, y in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    return compared(a, b)


def resemblance(a: Column, b: Column) -> Column:
    """How alike two fingerprinted texts are, 0 to 1; null if either fingerprint is null."""
    return _compare(likeness, a, b)


def containment(a: Column, b: Column) -> Column:
    """How much of the first text the second one holds, 0 to 1; null if either fingerprint is null."""
    return _compare(inside, a, b)


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles of a fingerprinted text."""
    return _compare(lambda x, _: count(x), a, a)


def merge(prints: DataFrame, keys: list[str], column: str = "fingerprint") -> DataFrame:
    """One fingerprint per group of ``keys``, as if of all the group's texts together.

    Every hash of a group lands in its own row, is deduplicated map-side, and only the
    smallest of each task are kept before the shuffle, so no group has to fit one task.
    """
    from pyspark.sql import Window

    hashes = prints.select(*keys, F.explode(F.regexp_extract_all(column, F.lit("(.{16})"))).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))
    kept = hashes.withColumn("_rank", rank).where(F.col("_rank") <= SIZE)
    merged = kept.groupBy(*keys).agg(F.array_join(F.sort_array(F.collect_list("_hash")), "").alias(column))
    return merged
