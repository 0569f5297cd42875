"""Cleaning and quality queries over ``review_rows``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import strip_whitespace, truncate_with_ellipsis
from revlens.operators import cleaning as C
from revlens.operators import quality as Q
from revlens.plans.common import cleaned, cleaned_tokens, table
from revlens.session import new_run_dir
from revlens.plans.expected_sql import CLEANED_CTE, STOP_LIST_CTE, content_tokens_sql, strip_sql

log = logging.getLogger(__name__)


def dedup_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.dedup_keep_first(table(spark, base_dir, "review_rows"))


def drop_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.drop_missing(table(spark, base_dir, "review_rows"))


def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = table(spark, base_dir, "review_rows")
    return rows.select("ingest_seq", C.parse_review_date("date").alias("date"))


def strip_text(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = table(spark, base_dir, "review_rows")
    return rows.select("ingest_seq", strip_whitespace("review").alias("review"))


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.stage_row_counts(table(spark, base_dir, "review_rows"))


def reviews_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.reviews_per_group(cleaned(spark, base_dir))


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.rating_histogram(cleaned(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.null_profile(cleaned(spark, base_dir))


def date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.date_range(cleaned(spark, base_dir))


def min_volume_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.min_volume_check(cleaned(spark, base_dir))


def distinct_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.distinct_groups(cleaned(spark, base_dir))


def duplicate_review_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.duplicate_review_report(table(spark, base_dir, "review_rows"))


def review_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.review_length_quantiles(cleaned(spark, base_dir))


def approx_distinct_terms_by_bank(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.approx_distinct_tokens(cleaned_tokens(spark, base_dir))


def approx_top_terms_by_bank(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.frequent_tokens(cleaned_tokens(spark, base_dir))


def result_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned reviews in file order with texts cut to 80 characters."""
    first = cleaned(spark, base_dir).orderBy("ingest_seq").limit(n)
    return first.select("ingest_seq", "bank", "rating", truncate_with_ellipsis("review", 80).alias("preview"))


def review_cleaning_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean ``review_rows``, write the cleaned table and its quality report, and
    return the written table.

    The report (stage counts, rows per bank and rating, null profile, date range
    and low-volume banks) is written next to the table under ``report/``; banks
    under the minimum volume give one warning that names the full list and never stop the job.
    """
    out = out_dir or new_run_dir(spark, "review_cleaning")
    raw = table(spark, base_dir, "review_rows")
    C.clean_reviews(raw).write.parquet(f"{out}/cleaned")
    clean = spark.read.parquet(f"{out}/cleaned")
    reports = {
        "stage_row_counts": C.stage_row_counts(raw),
        "reviews_per_group": Q.reviews_per_group(clean),
        "rating_histogram": Q.rating_histogram(clean),
        "null_profile": Q.null_profile(clean),
        "date_range": Q.date_range(clean),
        "min_volume_check": Q.min_volume_check(clean),
    }
    for name, df in reports.items():
        df.coalesce(1).write.parquet(f"{out}/report/{name}")
    low = spark.read.parquet(f"{out}/report/min_volume_check").count()
    if low:
        log.warning("%d banks have fewer than %d cleaned reviews; all are listed in %s/report/min_volume_check",
                    low, Q.MIN_REVIEWS_PER_BANK, out)
    return clean.select(*C.CLEAN_COLUMNS)


# ---------------------------------------------------------------- DuckDB statements of the same results


DEDUP_KEEP_FIRST_SQL = """
SELECT r.* FROM review_rows r
JOIN (SELECT min(ingest_seq) AS s FROM review_rows GROUP BY review_id) f ON r.ingest_seq = f.s"""

DROP_MISSING_SQL = "SELECT * FROM review_rows WHERE review IS NOT NULL AND rating IS NOT NULL"

NORMALIZE_DATES_SQL = "SELECT ingest_seq, TRY_CAST(substr(date, 1, 10) AS DATE) AS date FROM review_rows"

STRIP_TEXT_SQL = f"SELECT ingest_seq, {strip_sql('review')} AS review FROM review_rows"

STAGE_ROW_COUNTS_SQL = f"""
WITH {CLEANED_CTE},
d AS (SELECT r.* FROM review_rows r JOIN firsts f ON r.ingest_seq = f.s)
SELECT (SELECT count(*) FROM review_rows) AS rows_read,
       (SELECT count(*) FROM review_rows) - (SELECT count(*) FROM d) AS duplicates_removed,
       (SELECT count(*) FROM d WHERE review IS NULL OR rating IS NULL) AS missing_dropped,
       (SELECT count(*) FROM cleaned) AS rows_kept"""

REVIEWS_PER_GROUP_SQL = f"""
WITH {CLEANED_CTE}
SELECT bank, count(*) AS n FROM cleaned WHERE bank IS NOT NULL GROUP BY bank ORDER BY n DESC, bank"""

RATING_HISTOGRAM_SQL = f"""
WITH {CLEANED_CTE}
SELECT rating, count(*) AS n FROM cleaned GROUP BY rating ORDER BY rating"""

NULL_PROFILE_SQL = f"""
WITH {CLEANED_CTE}
SELECT * FROM (UNPIVOT (SELECT count(*) - count(ingest_seq) AS ingest_seq, count(*) - count(review_id) AS review_id,
    count(*) - count(review) AS review, count(*) - count(rating) AS rating, count(*) - count(date) AS date,
    count(*) - count(bank) AS bank, count(*) - count(source) AS source FROM cleaned)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""

DATE_RANGE_SQL = f"""
WITH {CLEANED_CTE}
SELECT min(date) AS min_date, max(date) AS max_date FROM cleaned"""

MIN_VOLUME_CHECK_SQL = f"""
WITH {CLEANED_CTE}
SELECT bank, count(*) AS n FROM cleaned WHERE bank IS NOT NULL GROUP BY bank HAVING count(*) < 400"""

DISTINCT_GROUPS_SQL = f"""
WITH {CLEANED_CTE}
SELECT bank, min(ingest_seq) AS first_seq, CAST(row_number() OVER (ORDER BY min(ingest_seq)) AS INTEGER) AS position
FROM cleaned WHERE bank IS NOT NULL GROUP BY bank"""

DUPLICATE_REVIEW_REPORT_SQL = """
SELECT review_id, count(*) AS copies, min(ingest_seq) AS first_seq,
       count(DISTINCT (review, rating, date, bank, source)) = 1 AS identical
FROM review_rows WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) >= 2"""

RESULT_PREVIEW_SQL = f"""
WITH {CLEANED_CTE}
SELECT ingest_seq, bank, rating,
       CASE WHEN length(review) > 80 THEN substr(review, 1, 80) || '...' ELSE review END AS preview
FROM cleaned ORDER BY ingest_seq LIMIT 10"""

REVIEW_CLEANING_JOB_SQL = f"""
WITH {CLEANED_CTE}
SELECT ingest_seq, review_id, review, rating, date, bank, source FROM cleaned"""

APPROX_DISTINCT_TERMS_BY_BANK_EXACT_SQL = f"""
WITH {CLEANED_CTE}, {STOP_LIST_CTE},
toks AS (SELECT bank, {content_tokens_sql('review')} AS tokens FROM cleaned, stop_list WHERE bank IS NOT NULL)
SELECT bank, (SELECT count(DISTINCT t) FROM (SELECT unnest(tokens) AS t FROM toks x WHERE x.bank = toks.bank)) AS distinct_tokens,
       count(*) AS exact_rows
FROM toks GROUP BY bank"""

APPROX_TOP_TERMS_BY_BANK_SQL = f"""
WITH {CLEANED_CTE}, {STOP_LIST_CTE},
occ AS (SELECT bank, unnest({content_tokens_sql('review')}) AS token FROM cleaned, stop_list WHERE bank IS NOT NULL),
c AS (SELECT bank, token, count(*) AS est_count FROM occ GROUP BY bank, token),
t AS (SELECT bank, sum(est_count) AS total FROM c GROUP BY bank)
SELECT c.bank, token, est_count FROM c JOIN t USING (bank) WHERE est_count > 0.01 * total"""
