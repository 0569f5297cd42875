"""Declared schemas of the review tables and a reader that applies them.

Every table is read with an explicit schema, so a drifting file fails fast
instead of silently changing types, and Parquet scans prune to the columns a
plan actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APP_REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("thumbs_up_count", T.LongType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("reply_content", T.StringType()),
    T.StructField("replied_at", T.TimestampNTZType()),
    T.StructField("lang", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

REVIEW_ROWS = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("review", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("bank", T.StringType()),
    T.StructField("source", T.StringType()),
])

REVIEW_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampNTZType()),
])

STORED_REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("bank_id", T.LongType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("sentiment_score", T.DecimalType(5, 4)),
    T.StructField("identified_theme", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

BANK_APPS = T.StructType([
    T.StructField("bank_id", T.LongType()),
    T.StructField("bank_name", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

LEMMAS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

THEME_RULES = T.StructType([
    T.StructField("theme_rank", T.IntegerType()),
    T.StructField("theme", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "app_reviews": APP_REVIEWS,
    "review_rows": REVIEW_ROWS,
    "review_scores": REVIEW_SCORES,
    "stored_reviews": STORED_REVIEWS,
    "bank_apps": BANK_APPS,
    "stop_words": STOP_WORDS,
    "lemmas": LEMMAS,
    "theme_rules": THEME_RULES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))
