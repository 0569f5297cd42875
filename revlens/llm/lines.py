"""Removal of passages that repeat earlier text, found by overlapping windows of three lines.

Every three consecutive lines of a text form a window; a shorter text is one window. A window that occurs more
than once anywhere stays where it first occurs; elsewhere all the lines it covers
go. Windows overlap, so a longer repeated passage goes as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def windows(docs: DataFrame) -> DataFrame:
    """One row per window: ``hash``, the document's ``doc_id`` and ``text_hash``, the window's number ``at``, and the
    positions of its ``lines``.

    White space around a line does not count, and blank lines are passed over.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(F.btrim(line, F.lit(" \t\r")).alias("text"), i.alias("line")))
    # Lines that a short text lacks are null, which a hash passes over.
    window = lambda filled, i: F.struct(i.alias("at"), F.xxhash64(*(F.get(filled, i + j)["text"] for j in range(WINDOW))).alias("hash"),
                                        F.slice(filled["line"], i + 1, F.lit(WINDOW)).alias("lines"))
    numbers = lambda filled: F.when(F.size(filled) > 0, F.sequence(F.lit(0), F.greatest(F.size(filled) - WINDOW, F.lit(0))))
    found = _bind(F.filter(lines, lambda line: line["text"] != ""), lambda filled: F.transform(numbers(filled), lambda i: window(filled, i)))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(found).alias("window")).select("doc_id", "text_hash", "window.*")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without the lines that later occurrences of a window cover.

    Occurrences are ordered by doc_id (null first), text and place, so the result does
    not depend on partitioning. A row repeated with the same id and text counts as one document and
    keeps the same text. A text of fewer than three filled lines goes if an earlier text has just the same
    ones. Null texts and texts without filled lines stay as they are.
    A text may become empty; no row goes. ``n_chars``, if present, follows the new text.
    """
    found = windows(docs)
    place = F.struct("doc_id", "text_hash", "at")
    repeated = (found.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("times"))
                .where("times > 1").select("hash", "first"))
    later = (found.join(repeated, "hash").where(~place.eqNullSafe(F.col("first")))
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.flatten(F.collect_set("lines")).alias("covered")))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    joined = rows.join(later, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    kept = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "covered"), lambda i: F.get(lines, i))
    text = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(_bind(F.split("row.text", "\n"), lambda lines: F.array_join(kept(lines), "\n")))
    joined = joined.select("row", text.alias("new_text"))
    new = {"text": F.col("new_text"), "n_chars": F.when(F.col("row.text").isNotNull(), F.length("new_text")).cast("long")}
    return joined.select(*(new[c].alias(c) if c in new else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
