"""Landed app-store records: choosing one version per review, landing reports,
and turning records into the raw review schema.

One-row-per-review choices are aggregates of ``min(struct(order..., payload))``:
Spark combines them map-side, so a review fetched many times costs one partial
row per partition, and ties resolve deterministically by the ordering fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import checkpoint_root

SOURCE_NAME = "Google Play"
LANDED_COLUMNS = ("review_id", "app_id", "content", "score", "thumbs_up_count", "app_version",
                  "at", "reply_content", "replied_at", "lang", "fetched_at")


def _micros(ts: str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts).cast("timestamp_ntz"))


def _pick_one(records: DataFrame, order: list[Column], *keys: str) -> DataFrame:
    keys = keys or ("review_id",)
    payload = [c for c in records.columns if c not in keys]
    best = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c) for c in payload])).alias("_best")
    return records.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


_TIE_BREAKS = ("content", "score", "app_version", "thumbs_up_count", "reply_content", "replied_at", "lang")


def _tie_breaks(records: DataFrame) -> list[Column]:
    """Non-null before null, then smallest, for each payload column present."""
    out: list[Column] = []
    for c in _TIE_BREAKS:
        if c in records.columns:
            out += [F.col(c).isNull(), F.col(c)]
    return out


def latest_versions(records: DataFrame) -> DataFrame:
    """Per review id, the record with the latest ``at``, then latest ``fetched_at``;
    remaining ties prefer non-null content, then the smallest content (then the
    same rule over the other columns, so the choice never depends on row order)."""
    order = [-_micros("at"), -_micros("fetched_at"), *_tie_breaks(records)]
    return _pick_one(records, order)


def latest_records(records: DataFrame, *keys: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Per review id, or other ``keys``, the record with the latest ``at``, then ``fetched_at``; remaining ties prefer
    non-null and then smallest content, the largest of each of ``ties``, the smallest app_id and score, nulls last."""
    smallest = lambda c: [F.col(c).isNull(), F.col(c)]
    order = [-_micros("at"), -_micros("fetched_at"), *smallest("content"), *(-F.col(c) for c in ties), *smallest("app_id"), *smallest("score")]
    return _pick_one(records, order, *keys)


def first_fetched(records: DataFrame) -> DataFrame:
    """Per review id, the record with the earliest ``fetched_at``, then earliest ``at``;
    remaining ties prefer non-null content, then the smallest content (then the
    same rule over the other columns)."""
    order = [F.col("fetched_at"), F.col("at"), *_tie_breaks(records)]
    return _pick_one(records, order)


def _low_share() -> Column:
    rated = F.count("score")
    return F.when(rated > 0, F.count_if(F.col("score") <= 2) / rated)


def monthly_rating_trend(records: DataFrame) -> DataFrame:
    """Per app and month of ``at`` over the latest version of each review."""
    latest = latest_versions(records.select("review_id", "app_id", "content", "score", "at", "fetched_at"))
    return (latest.groupBy("app_id", F.trunc(F.to_date("at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
                 _low_share().alias("low_share")))


def low_rating_by_version(records: DataFrame) -> DataFrame:
    """Per app and app version over the latest version of each review."""
    latest = latest_versions(records.select("review_id", "app_id", "content", "score", "app_version",
                                            "at", "fetched_at"))
    return (latest.groupBy("app_id", "app_version")
            .agg(F.count(F.lit(1)).alias("n"), F.count("score").alias("rated"),
                 _low_share().alias("low_share")))


def late_arrival_report(records: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per app: rows, rows fetched more than ``late_after_hours`` after writing, longest delay."""
    delay_us = _micros("fetched_at") - _micros("at")
    return (records.groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay_us > int(late_after_hours * 3_600_000_000)).alias("late"),
                 (F.max(delay_us) / 3_600_000_000.0).alias("max_delay_hours")))


def land_reviews(records: DataFrame, banks: DataFrame) -> DataFrame:
    """Landed records in the raw review schema, tagged with bank and source.

    Every record is kept; the bank comes from the (small) bank dimension by
    app id, null when the app is unknown.
    """
    return (records.join(banks.select("app_id", "bank_name", "bank_id"), "app_id", "left")
            .select("review_id", F.col("content").alias("review"), F.col("score").alias("rating"),
                    F.to_date("at").alias("date"), F.col("bank_name").alias("bank"),
                    F.lit(SOURCE_NAME).alias("source"), "app_id", "bank_id", "at"))


def dense_index(ordered: DataFrame, sort_cols: list[Column], out: str = "ingest_seq") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``sort_cols`` order without a single-task window.

    The rows are range-partitioned and sorted, materialised with a reliable
    checkpoint (so a lost executor cannot reshuffle ties between the two passes),
    then each row's number is its partition's offset plus its position inside
    the partition. Only one count per partition reaches the offset computation.
    """
    spark = ordered.sparkSession
    checkpoint_root(spark)
    sorted_df = (ordered.orderBy(*sort_cols)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    return (sorted_df.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_mid") - F.col("_first"))
            .drop("_pid", "_mid", "_offset", "_first"))


def union_sources(landed: DataFrame) -> DataFrame:
    """Landed rows appended app by app (dimension order, unknown apps last by app
    id), newest first within an app, numbered 0.. without gaps."""
    order = [F.asc_nulls_last("bank_id"), F.asc("app_id"), F.desc("at"), F.asc("review_id"),
             F.asc_nulls_last("review"), F.asc_nulls_last("rating")]
    numbered = dense_index(landed, order)
    return numbered.select("ingest_seq", "review_id", "review", "rating", "date", "bank", "source")


def newest_per_app(records: DataFrame, n: int = 500) -> DataFrame:
    """Per app, the ``n`` newest distinct reviews (latest version of each), ranked by
    ``at`` descending then review id. Spark limits each partition to ``n`` rows per
    app before the shuffle, so a hot app never sends more than that per partition."""
    latest = latest_versions(records.select("review_id", "app_id", "content", "score", "at", "fetched_at"))
    w = Window.partitionBy("app_id").orderBy(F.desc("at"), F.asc("review_id"))
    return (latest.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("app_id", "rank", "review_id", "at", "score", "content"))


def reply_latency_by_app(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per app over the latest version of each review: reviews, replied reviews,
    reply share, and approximate median and 90th percentile reply delay (hours)."""
    latest = latest_versions(records.select("review_id", "app_id", "content", "score", "at", "fetched_at",
                                            "reply_content", "replied_at"))
    replied = F.col("replied_at").isNotNull()
    delay_h = F.when(replied, (_micros("replied_at") - _micros("at")) / 3_600_000_000.0)
    q = F.percentile_approx(delay_h, [0.5, 0.9], accuracy)
    return (latest.groupBy("app_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(replied).alias("replied"), q.alias("_q"))
            .select("app_id", "reviews", "replied", (F.col("replied") / F.col("reviews")).alias("reply_share"),
                    F.col("_q")[0].alias("p50_delay_hours"), F.col("_q")[1].alias("p90_delay_hours")))
