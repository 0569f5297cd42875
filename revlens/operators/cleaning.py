"""Review cleaning: first copy per id, missing-value filter, dates and text.

The order of steps is part of the semantics: deduplication runs before the
null filter (so an id whose first copy lacks a rating disappears), and text
stripping runs last (so blank text survives as the empty string).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import strip_whitespace

CLEAN_COLUMNS = ("ingest_seq", "review_id", "review", "rating", "date", "bank", "source")


def flag_first_copies(rows: DataFrame, key: str = "review_id", order: str = "ingest_seq",
                      flag: str = "is_first") -> DataFrame:
    """Add ``flag``: true on the row with the smallest ``order`` of each ``key``.

    Null keys form one group. The winners are found by a hash aggregate of
    (key, min(order)), which combines map-side so a hot key (for example the
    null id) costs one row per partition, then joined back on the unique
    ``order`` column, which cannot skew.
    """
    firsts = (rows.groupBy(key).agg(F.min(order).alias(order))
              .select(order, F.lit(True).alias(flag)))
    return (rows.join(firsts, on=order, how="left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def dedup_keep_first(rows: DataFrame, key: str = "review_id", order: str = "ingest_seq") -> DataFrame:
    """Keep the first row, by ``order``, of each ``key``; all columns unchanged."""
    firsts = rows.groupBy(key).agg(F.min(order).alias(order)).select(order)
    return rows.join(firsts, on=order, how="left_semi")


def drop_missing(rows: DataFrame, columns: tuple[str, ...] = ("review", "rating")) -> DataFrame:
    """Drop rows where any of ``columns`` is null; blank text and 0.0 are kept."""
    return rows.dropna(subset=list(columns))


def parse_review_date(c) -> F.Column:
    """Calendar date written at the start of a date, date-time or ISO string.

    The time part is dropped, never shifted by a time zone; an unparseable value
    gives null rather than failing the job.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def normalize_dates(rows: DataFrame, column: str = "date") -> DataFrame:
    return rows.withColumn(column, parse_review_date(column))


def strip_text(rows: DataFrame, column: str = "review") -> DataFrame:
    return rows.withColumn(column, strip_whitespace(column))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """The cleaned review table: dedup, drop missing, parse dates, strip text.

    Output columns: ingest_seq, review_id, review, rating (int), date (date),
    bank, source; one row per kept raw row.
    """
    kept = drop_missing(dedup_keep_first(raw))
    return kept.select(
        "ingest_seq",
        "review_id",
        strip_whitespace("review").alias("review"),
        F.col("rating").cast("int").alias("rating"),
        parse_review_date("date").alias("date"),
        "bank",
        "source",
    )


def stage_row_counts(raw: DataFrame) -> DataFrame:
    """Rows read, duplicates removed, rows dropped for missing values, rows kept.

    One pass over the flagged rows; rows_read always equals the sum of the other
    three.
    """
    flagged = flag_first_copies(raw.select("ingest_seq", "review_id", "review", "rating"))
    missing = F.col("review").isNull() | F.col("rating").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~F.col("is_first")).alias("duplicates_removed"),
        F.count_if(F.col("is_first") & missing).alias("missing_dropped"),
        F.count_if(F.col("is_first") & ~missing).alias("rows_kept"),
    )
