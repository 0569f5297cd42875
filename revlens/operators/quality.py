"""Quality reports over raw and cleaned review tables.

Every report is an aggregate with map-side combining, so a bank holding a
large share of the rows costs one partial row per partition; the few windows
used run over already-aggregated rows (one row per bank or per value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.cleaning import CLEAN_COLUMNS

MIN_REVIEWS_PER_BANK = 400


def reviews_per_group(clean: DataFrame, group: str = "bank") -> DataFrame:
    """Rows per non-null group value, largest first, then by value."""
    return (clean.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc(group)))


def rating_histogram(clean: DataFrame) -> DataFrame:
    """Rows per distinct rating value, in rating order."""
    return clean.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).orderBy(F.asc_nulls_first("rating"))


def null_profile(clean: DataFrame, columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """Null count of every column, one row per column, in one scan."""
    counts = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count")


def date_range(clean: DataFrame, column: str = "date") -> DataFrame:
    return clean.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))


def min_volume_check(clean: DataFrame, minimum: int = MIN_REVIEWS_PER_BANK, group: str = "bank") -> DataFrame:
    """Groups with rows but fewer than ``minimum`` of them (a warning, not an error)."""
    return (clean.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") < minimum))


def distinct_groups(clean: DataFrame, group: str = "bank", order: str = "ingest_seq") -> DataFrame:
    """Groups in order of first appearance: group, first_seq, position (1-based)."""
    firsts = clean.where(F.col(group).isNotNull()).groupBy(group).agg(F.min(order).alias("first_seq"))
    return firsts.withColumn("position", F.row_number().over(Window.orderBy("first_seq")))


def duplicate_review_report(raw: DataFrame) -> DataFrame:
    """Ids on two or more rows, their copy count, first row, and whether all copies agree.

    Copies agree when the smallest and largest (review, rating, date, bank,
    source) tuples are equal, which compares nulls as equal.
    """
    payload = F.struct("review", "rating", "date", "bank", "source")
    return (raw.where(F.col("review_id").isNotNull())
            .groupBy("review_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("ingest_seq").alias("first_seq"),
                 F.min(payload).alias("_lo"), F.max(payload).alias("_hi"))
            .where(F.col("copies") >= 2)
            .select("review_id", "copies", "first_seq", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def review_length_quantiles(clean: DataFrame, group: str = "bank", text: str = "review",
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of text length (code points) per group.

    ``percentile_approx`` keeps a mergeable sketch per group, so the hot group
    is summarised map-side; relative rank error is 1 / ``accuracy``.
    """
    q = F.percentile_approx(F.length(text), [0.5, 0.9, 0.99], accuracy)
    return (clean.where(F.col(group).isNotNull()).groupBy(group)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(group, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_tokens(tokens: DataFrame, group: str = "bank", column: str = "tokens",
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-token estimate per group, with the exact row count."""
    exploded = tokens.where(F.col(group).isNotNull()).select(
        group, F.posexplode_outer(column).alias("_pos", "_tok"))
    return exploded.groupBy(group).agg(
        F.approx_count_distinct("_tok", rsd).alias("distinct_tokens"),
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("exact_rows"),
    )


def frequent_tokens(tokens: DataFrame, group: str = "bank", column: str = "tokens",
                    share: float = 0.01) -> DataFrame:
    """Tokens above ``share`` of their group's token occurrences, with counts.

    Counts are exact: a grouped count combines map-side, and only one total per
    group is joined back, so the answer is both exact and cheap.
    """
    counts = (tokens.where(F.col(group).isNotNull())
              .select(group, F.explode_outer(column).alias("token"))
              .where(F.col("token").isNotNull())
              .groupBy(group, "token").agg(F.count(F.lit(1)).alias("est_count")))
    totals = counts.groupBy(group).agg(F.sum("est_count").alias("_total"))
    return (counts.join(totals, group)
            .where(F.col("est_count") > F.col("_total") * share)
            .select(group, "token", "est_count"))
