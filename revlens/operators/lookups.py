"""Small lookup tables (stop words, lemmas, theme rules) turned into plans.

A lookup table is inlined into the query as literals only when a bounded
collect proves it small; a larger table takes the join path instead, which
never brings it to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Largest lookup table inlined as literals (an INSET or literal map in the plan).
LITERAL_LOOKUP_LIMIT = 20_000


def collect_bounded(df: DataFrame, limit: int) -> list | None:
    """The rows of ``df`` if it has at most ``limit`` of them, else None.

    At most ``limit + 1`` rows ever reach the driver.
    """
    rows = df.limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def word_list(words: DataFrame, column: str = "word", limit: int = LITERAL_LOOKUP_LIMIT) -> list[str] | None:
    """Distinct non-null values of ``column`` when there are at most ``limit``."""
    rows = collect_bounded(words.select(column).where(words[column].isNotNull()).distinct(), limit)
    return None if rows is None else [r[0] for r in rows]


def word_map(pairs: DataFrame, key: str = "token", value: str = "lemma",
             limit: int = LITERAL_LOOKUP_LIMIT) -> dict[str, str] | None:
    """``key -> value`` for a table with unique keys, when it has at most ``limit`` rows."""
    rows = collect_bounded(pairs.select(key, value).where(pairs[key].isNotNull()), limit)
    return None if rows is None else {r[0]: r[1] for r in rows}
