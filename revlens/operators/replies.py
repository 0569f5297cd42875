"""Replies for unanswered complaints, taken from the most similar answered review of the same app.

Reviews of an app with the same words are compared once. An app's complaints and its answered reviews are dealt into
blocks, and each block of the ones meets each block of the others in a task of its own, which counts the words in
common for all pairs at once. So a review's words move once per block, not once per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import clean_strict
from revlens.operators.landing import latest_records
from revlens.session import ship_by_value, stored

ship_by_value(__name__)

_MATCH = "set long, size int, other long, other_size int, common int"


def _entries(words: pa.ChunkedArray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place in ``shared`` of every word that is in it."""
    rows, flat = np.repeat(np.arange(len(words)), words.combine_chunks().value_lengths()), words.combine_chunks().flatten().to_numpy()
    at = np.searchsorted(shared, flat)
    known = np.append(shared, 0)[at] == flat
    known &= at < len(shared)
    return rows[known], at[known]


def _bits(rows: np.ndarray, words: np.ndarray, n: int, planes: int) -> np.ndarray:
    """A bit per row and word, 64 words to a plane."""
    bits = np.zeros((planes, n), "u8")
    np.bitwise_or.at(bits, (words // 64, rows), np.uint64(1) << (words % 64).astype("u8"))
    return bits


def closest(complaints: pa.Table, answered: pa.Table, planes: int = 2, step: int = 16) -> pa.Table:
    """For each of the complaints, the most similar answered set, if any shares a word.

    The words that most pairs share are bits, counted for all pairs; the pairs that share one of the others are few and are listed.
    """
    complaints = complaints.slice(0, len(complaints) if len(answered) else 0)  # a small app's block may be empty
    answered = answered.sort_by("set")  # so that ties don't depend on the order of arrival
    sizes, other_sizes = (t["words"].combine_chunks().value_lengths().to_numpy() for t in (complaints, answered))
    shared = np.intersect1d(*(t["words"].combine_chunks().flatten().to_numpy() for t in (complaints, answered)))
    (row, word), (col, other) = _entries(complaints["words"], shared), _entries(answered["words"], shared)
    rank = np.empty(len(shared), int)
    rank[np.argsort(-np.bincount(word, minlength=len(shared)) * np.bincount(other, minlength=len(shared)), kind="stable")] = np.arange(len(shared))
    word, other, often = rank[word], rank[other], 64 * planes
    left = _bits(row[word < often], word[word < often], len(sizes), planes)
    right = _bits(col[other < often], other[other < often], len(other_sizes), planes)
    row, word = row[word >= often], word[word >= often]
    order = np.argsort(other, kind="stable")
    start, end = (np.searchsorted(other[order], word, side) for side in ("left", "right"))

    best, common = np.empty(len(sizes), int), np.empty(len(sizes), int)
    shape = (min(step, len(sizes)), len(other_sizes))
    bits, both, either = np.empty(shape, "u8"), np.empty(shape, "f4"), np.empty(shape, "f4")  # memory that every step uses again
    for low in range(0, len(sizes), step):
        part = slice(low, min(low + step, len(sizes)))
        k = part.stop - low
        bits, both, either = bits[:k], both[:k], either[:k]
        both[:] = sum(np.bitwise_count(np.bitwise_and(mine[part, None], theirs, out=bits)) for mine, theirs in zip(left, right))
        rare = slice(*np.searchsorted(row, [low, part.stop]))
        n = end[rare] - start[rare]
        np.add.at(both, (np.repeat(row[rare] - low, n), col[order[np.repeat(end[rare] - np.cumsum(n), n) + np.arange(n.sum())]]), 1)
        np.subtract(sizes[part, None].astype("f4") + other_sizes.astype("f4"), both, out=either)
        best[part] = np.divide(both, either, out=either).argmax(1)
        common[part] = both[np.arange(k), best[part]]
    found = pa.table({"set": complaints["set"], "size": pa.array(sizes, pa.int32()), "other": answered["set"].take(pa.array(best)),
                      "other_size": pa.array(other_sizes[best], pa.int32()), "common": pa.array(common, pa.int32())})
    return found.filter(pa.array(common > 0))


def _most_similar(sets: DataFrame, block: int) -> DataFrame:
    """``set``, ``similarity`` and ``other`` of each complaint that shares a word with an answered set of its app."""
    blocks = lambda which: F.ceil(F.count_if(which) / block).cast("int")
    apps = sets.groupBy("app_id").agg(blocks(~F.col("answered")).alias("rows"), blocks(F.col("answered")).alias("columns")).where("rows > 0 AND columns > 0")
    place = lambda row, column: F.struct(row.cast("int").alias("row"), column.cast("int").alias("column"))
    meets = lambda n, pair: F.transform(F.sequence(F.lit(0), F.col(n) - 1), pair)
    places = F.when(F.col("answered"), meets("rows", lambda i: place(i, F.pmod("set", "columns")))).otherwise(
        meets("columns", lambda i: place(F.pmod("set", "rows"), i)))
    dealt = sets.join(F.broadcast(apps), "app_id").select("app_id", "answered", "set", "words", F.explode(places).alias("at"))

    def compare(met: pa.Table) -> pa.Table:
        return closest(met.filter(pc.invert(met["answered"])), met.filter(met["answered"]))

    met = dealt.select("app_id", "at.*", "answered", "set", "words").groupBy("app_id", "row", "column").applyInArrow(compare, _MATCH)
    similarity = F.col("common") / (F.col("size") + F.col("other_size") - F.col("common"))
    return met.groupBy("set").agg(F.max(F.struct(similarity.alias("similarity"), "other")).alias("match")).select("set", "match.*")


def suggested_replies(records: DataFrame, worst: int = 2, block: int = 16384) -> DataFrame:
    """``review_id``, ``similar_to``, ``similarity`` and ``reply`` for each unanswered review of at most ``worst`` stars.

    Reviews count in their latest version, and as answered if any of their records has a reply; the newest one is
    proposed. Similarity is the share of the words of either review that are in both; case, punctuation, order and
    repeats don't matter. Complaints that share no word with an answered review of their app are left out, as are
    records without review_id or app_id. ``block`` is the number of different texts that a task holds of either side.
    """
    replies = (records.where("reply_content IS NOT NULL").groupBy("review_id")
               .agg(F.max(F.struct("replied_at", "reply_content")).alias("newest")).select("review_id", F.col("newest.reply_content").alias("reply")))
    has_reply = replies.select("review_id", F.lit(True).alias("replied"))
    words = F.filter(F.array_distinct(F.split(clean_strict("content"), " ")), lambda word: word != "")
    latest = latest_records(records.where("review_id IS NOT NULL").select("review_id", "app_id", "content", "score", "at", "fetched_at"))
    rows = stored(latest.join(has_reply, "review_id", "left").withColumn("answered", F.col("replied").isNotNull())
                  .where(F.col("app_id").isNotNull() & (F.col("answered") | (F.col("score") <= worst)))
                  .select("review_id", "app_id", "answered", F.array_sort(F.transform(words, lambda word: F.xxhash64(word))).alias("words")),
                  "reply_suggestions").where(F.size("words") > 0).withColumn("set", F.xxhash64("app_id", "words"))

    sets = stored(rows.groupBy("app_id", "answered", "set").agg(F.min(F.struct("review_id", "words")).alias("first"))
                  .select("app_id", "answered", "set", "first.*"), "reply_suggestions")
    source = sets.where("answered").select(F.col("set").alias("other"), F.col("review_id").alias("similar_to"))
    found = (_most_similar(sets, block).join(source, "other").join(replies.withColumnRenamed("review_id", "similar_to"), "similar_to")
             .select("set", "similar_to", "similarity", "reply"))
    return rows.where("NOT answered").select("review_id", "set").join(found, "set").drop("set")
