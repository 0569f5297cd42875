"""Streaming queries over landed records: ingest, daily counts and theme counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.catalog import APP_REVIEWS, table_path
from revlens.plans.common import table
from revlens.session import new_run_dir
from revlens.streaming import landed as S
from revlens.plans.expected_sql import FIRST_FETCHED_CTE


def run_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
               with_themes: bool = False, source: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the ingest stream; returns the current review table."""
    out = out_dir or new_run_dir(spark, "review_stream")
    themes = table(spark, base_dir, "theme_rules") if with_themes else None
    S.ingest_first_fetched(spark, source or table_path(base_dir, "app_reviews"), APP_REVIEWS,
                           f"{out}/reviews", f"{out}/checkpoint", themes, max_files_per_trigger)
    return S.current_reviews(spark, f"{out}/reviews")


def review_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return run_ingest(spark, base_dir, out_dir)


def rating_counts_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return S.daily_counts(run_ingest(spark, base_dir, out_dir))


def stream_theme_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return S.theme_counts(run_ingest(spark, base_dir, out_dir, with_themes=True))


# ---------------------------------------------------------------- DuckDB statements of the same results

REVIEW_STREAM_INGEST_SQL = f"""WITH {FIRST_FETCHED_CTE}
SELECT review_id, app_id, content, score, "at", fetched_at FROM firstf"""

RATING_COUNTS_STREAM_SQL = f"""WITH {FIRST_FETCHED_CTE}
SELECT app_id, CAST("at" AS DATE) AS day, count(*) AS reviews, coalesce(sum(score), 0) AS score_sum,
       count(score) AS rated
FROM firstf GROUP BY app_id, day"""

STREAM_THEME_COUNTS_SQL = f"""WITH {FIRST_FETCHED_CTE},
themed AS (SELECT f.app_id, coalesce((SELECT t.theme FROM theme_rules t
    WHERE length(f.content) > 0 AND len(list_filter(t.keywords, lambda k: contains(lower(f.content), k))) > 0
    ORDER BY t.theme_rank LIMIT 1), 'Other') AS theme FROM firstf f)
SELECT app_id, theme, count(*) AS reviews FROM themed GROUP BY app_id, theme"""
