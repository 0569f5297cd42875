"""Verification and reporting aggregates over the review fact table.

Each report aggregates the fact table first (map-side combined) and only then
joins the small bank dimension or computes shares with a window over the
aggregated rows, so no step shuffles more than one row per group and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numeric import round_ratio_half_away
from revlens.functions.sentiment import LABELS, NEGATIVE, POSITIVE


def review_count_by_bank(banks: DataFrame, fact: DataFrame) -> DataFrame:
    """Reviews per dimension bank, 0 for banks without reviews, by bank name."""
    counts = (fact.where(F.col("bank_id").isNotNull()).groupBy("bank_id")
              .agg(F.count(F.lit(1)).alias("review_count")))
    return (banks.join(counts, "bank_id", "left")
            .select("bank_name", F.coalesce("review_count", F.lit(0)).alias("review_count"))
            .orderBy("bank_name"))


def avg_rating_by_bank(banks: DataFrame, fact: DataFrame) -> DataFrame:
    """Exact mean rating per bank, rounded half away from zero to 2 places, best first."""
    per = (fact.where(F.col("rating").isNotNull() & F.col("bank_id").isNotNull())
           .groupBy("bank_id")
           .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast("long")).alias("_sum")))
    return (per.join(banks.select("bank_id", "bank_name"), "bank_id")
            .select("bank_name", "n_ratings",
                    round_ratio_half_away(F.col("_sum"), F.col("n_ratings"), 2).alias("avg_rating"))
            .orderBy(F.desc("avg_rating"), F.asc("bank_name")))


def _share_of_total(counts: DataFrame, key: str) -> DataFrame:
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("percent", F.col("n") * 100.0 / total)
            .orderBy(F.desc("n"), F.asc_nulls_last(key)))


def value_distribution(fact: DataFrame, column: str) -> DataFrame:
    """Count and percent of all rows per value of ``column``, null its own value."""
    counts = fact.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return _share_of_total(counts, column)


def sentiment_distribution(fact: DataFrame) -> DataFrame:
    return value_distribution(fact, "sentiment_label")


def theme_distribution(fact: DataFrame) -> DataFrame:
    return value_distribution(fact, "identified_theme")


def sentiment_by_group(fact: DataFrame, group: str = "bank_id") -> DataFrame:
    """Count and percent of each label per group, zero counts included."""
    per = (fact.where(F.col(group).isNotNull()).groupBy(group)
           .agg(F.count(F.lit(1)).alias("_rows"),
                *[F.count_if(F.col("sentiment_label") == lab).alias(lab) for lab in LABELS]))
    long = per.unpivot([group, "_rows"], list(LABELS), "sentiment_label", "n")
    return long.select(group, "sentiment_label", "n", (F.col("n") * 100.0 / F.col("_rows")).alias("percent"))


def polarity_totals(fact: DataFrame, group: str = "bank_id") -> DataFrame:
    return (fact.where(F.col(group).isNotNull()).groupBy(group)
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("sentiment_label") == POSITIVE).alias("positive"),
                 F.count_if(F.col("sentiment_label") == NEGATIVE).alias("negative")))


def null_audit(fact: DataFrame) -> DataFrame:
    """Total rows and null counts of key columns (null counts are null on an empty table)."""
    def nulls(c: str) -> F.Column:
        return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long")

    return fact.agg(F.count(F.lit(1)).alias("total_reviews"),
                    nulls("review_text").alias("null_review_text"),
                    nulls("rating").alias("null_rating"),
                    nulls("sentiment_label").alias("null_sentiment"),
                    nulls("bank_id").alias("null_bank_id"))


def top_themes(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null themes, ties by theme."""
    counts = (fact.where(F.col("identified_theme").isNotNull()).groupBy("identified_theme")
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.orderBy(F.desc("n"), F.asc("identified_theme"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("rank", "identified_theme", "n"))


def rating_sentiment_crosstab(fact: DataFrame) -> DataFrame:
    """Rows per (rating, label), with the share of that rating's rows."""
    counts = fact.groupBy("rating", "sentiment_label").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("rating")))


def theme_sentiment_by_bank(banks: DataFrame, fact: DataFrame) -> DataFrame:
    """Per bank and theme: rows, negative and positive rows, and the negative share."""
    per = (fact.where(F.col("bank_id").isNotNull()).groupBy("bank_id", "identified_theme")
           .agg(F.count(F.lit(1)).alias("n"),
                F.count_if(F.col("sentiment_label") == NEGATIVE).alias("negative"),
                F.count_if(F.col("sentiment_label") == POSITIVE).alias("positive")))
    return (per.join(banks.select("bank_id", "bank_name"), "bank_id")
            .select("bank_name", "identified_theme", "n", "negative", "positive",
                    (F.col("negative") / F.col("n")).alias("negative_share")))
