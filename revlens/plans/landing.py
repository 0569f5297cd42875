"""Queries over landed app-store records and raw-table file exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import landing as L
from revlens.plans.common import table
from revlens.session import new_run_dir
from revlens.sources.catalog import REVIEW_ROWS
from revlens.sources.csv_io import read_csv, write_csv
from revlens.plans.expected_sql import LATEST_VERSION_CTE


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "app_reviews")


def review_landing(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed records in the raw review schema, written as the raw review table."""
    out = out_dir or new_run_dir(spark, "review_landing")
    landed = L.land_reviews(_records(spark, base_dir), table(spark, base_dir, "bank_apps"))
    landed.select("review_id", "review", "rating", "date", "bank", "source").write.parquet(out)
    return spark.read.parquet(out)


def union_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    landed = L.land_reviews(_records(spark, base_dir), table(spark, base_dir, "bank_apps"))
    return L.union_sources(landed)


def newest_reviews_per_app(spark: SparkSession, base_dir: str, n: int = 500) -> DataFrame:
    return L.newest_per_app(_records(spark, base_dir), n)


def monthly_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.monthly_rating_trend(_records(spark, base_dir))


def low_rating_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.low_rating_by_version(_records(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.late_arrival_report(_records(spark, base_dir))


def reply_latency_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.reply_latency_by_app(_records(spark, base_dir))


def csv_sink(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``review_rows`` as CSV and return the records read back.

    Without ``out_dir`` the target is a folder made by this run, which the write
    overwrites; a given ``out_dir`` must not exist yet.
    """
    out = out_dir or new_run_dir(spark, "csv_sink")
    write_csv(table(spark, base_dir, "review_rows"), out, mode="errorifexists" if out_dir else "overwrite")
    return read_csv(spark, out, REVIEW_ROWS)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read raw review CSV files under ``path`` into the raw review schema."""
    return read_csv(spark, path, REVIEW_ROWS)


# ---------------------------------------------------------------- DuckDB statements of the same results

REVIEW_LANDING_SQL = """
SELECT a.review_id, a.content AS review, a.score AS rating, CAST(a.at AS DATE) AS date, b.bank_name AS bank,
       'Google Play' AS source
FROM app_reviews a LEFT JOIN bank_apps b ON a.app_id = b.app_id"""

UNION_SOURCES_SQL = """
SELECT row_number() OVER (ORDER BY b.bank_id NULLS LAST, a.app_id, a.at DESC, a.review_id, a.content, a.score) - 1
         AS ingest_seq,
       a.review_id, a.content AS review, a.score AS rating, CAST(a.at AS DATE) AS date, b.bank_name AS bank,
       'Google Play' AS source
FROM app_reviews a LEFT JOIN bank_apps b ON a.app_id = b.app_id"""

NEWEST_REVIEWS_PER_APP_SQL = f"""WITH {LATEST_VERSION_CTE},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY app_id ORDER BY "at" DESC, review_id) AS INTEGER) AS rank
      FROM latest)
SELECT app_id, rank, review_id, "at", score, content FROM r WHERE rank <= 500"""

MONTHLY_RATING_TREND_SQL = f"""WITH {LATEST_VERSION_CTE}
SELECT app_id, CAST(date_trunc('month', "at") AS DATE) AS month, count(*) AS n, avg(score) AS mean_score,
       CASE WHEN count(score) > 0 THEN count(*) FILTER (WHERE score <= 2) / count(score) END AS low_share
FROM latest GROUP BY app_id, month"""

LOW_RATING_BY_VERSION_SQL = f"""WITH {LATEST_VERSION_CTE}
SELECT app_id, app_version, count(*) AS n, count(score) AS rated,
       CASE WHEN count(score) > 0 THEN count(*) FILTER (WHERE score <= 2) / count(score) END AS low_share
FROM latest GROUP BY app_id, app_version"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT app_id, count(*) AS "rows",
       count(*) FILTER (WHERE date_diff('microsecond', "at", fetched_at) > 86400000000) AS late,
       max(date_diff('microsecond', "at", fetched_at)) / 3600000000.0 AS max_delay_hours
FROM app_reviews GROUP BY app_id"""

CSV_SINK_SQL = "SELECT * FROM review_rows"
