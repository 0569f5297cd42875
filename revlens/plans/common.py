"""Shared inputs of the query plans: tables under one folder and derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.cleaning import clean_reviews
from revlens.operators.scoring import scored_reviews
from revlens.operators.text_ops import content_tokens
from revlens.sources.catalog import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned review table derived from ``review_rows``."""
    return clean_reviews(table(spark, base_dir, "review_rows"))


def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned reviews with the label and score of their latest stored model output."""
    return scored_reviews(cleaned(spark, base_dir), table(spark, base_dir, "review_scores"))


def cleaned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned reviews with their content tokens (stop words and short tokens removed)."""
    return content_tokens(cleaned(spark, base_dir), table(spark, base_dir, "stop_words"))
