"""Few words that between them occur in as many texts as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import checkpoint_root


def _most_common(sets: DataFrame, limit: int) -> list[tuple[int, str]]:
    """The words in most texts, as (negative count, word), in order."""
    counts = sets.select(F.explode("words").alias("word"), "n").groupBy("word").agg((-F.sum("n")).alias("order"))
    return [(row["order"], row["word"]) for row in counts.orderBy("order", "word").limit(limit).collect()]


def covering_words(rows: DataFrame, n: int = 20, shortlist: int = 500) -> DataFrame:
    """At most ``n`` words chosen one after another, each found in the most rows that have no word chosen before.

    ``rows`` has ``words``, an array without nulls. Returns ``rank``, ``word``, ``added`` (the rows it was chosen for) and
    ``covered_share`` (of all rows, also those without words). Equally good words are taken in order of their code points.

    A word's count only falls as others are chosen. So only a ``shortlist`` of the most common words is counted
    again for each choice; once the next best is no better than the first word left off the list, a new list is drawn up.
    The length of the list affects speed alone.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    sets = rows.groupBy(F.array_sort(F.array_distinct("words")).alias("words")).agg(F.count("*").alias("n")).checkpoint()
    total = sets.agg(F.sum("n")).first()[0]
    chosen: list[tuple[int, str]] = []
    while len(chosen) < n and (common := _most_common(sets, shortlist + 1)):
        listed, left_off = [word for _, word in common[:shortlist]], common[shortlist:]
        short = (sets.groupBy(F.filter("words", lambda word: word.isin(listed)).alias("words")).agg(F.sum("n").alias("n"))
                 .where(F.size("words") > 0).checkpoint())
        while len(chosen) < n and (best := _most_common(short, 1)) and not (left_off and left_off < best):
            chosen += best
            short = short.where(~F.array_contains("words", best[0][1]))
        sets = sets.where(~F.arrays_overlap("words", F.array(*(F.lit(word) for _, word in chosen))))
    found, covered = [], 0
    for rank, (order, word) in enumerate(chosen, 1):
        covered -= order
        found.append((rank, word, -order, covered / total))
    return spark.createDataFrame(found, "rank int, word string, added bigint, covered_share double")
