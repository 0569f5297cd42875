"""Text preparation queries over ``review_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.functions import text as X
from revlens.operators.text_ops import content_tokens, lemmatize as lemmatize_tokens, preprocess
from revlens.plans.common import table
from revlens.plans.expected_sql import (LEMMA_MAP_CTE, STOP_LIST_CTE, basic_sql,
                                         content_tokens_sql, lemmatized_sql, strict_sql, tokens_sql)


def clean_text_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = table(spark, base_dir, "review_rows")
    return rows.select("ingest_seq", X.clean_basic("review").alias("clean_text"))


def clean_text_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = table(spark, base_dir, "review_rows")
    return rows.select("ingest_seq", X.clean_strict("review").alias("clean_text"))


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = table(spark, base_dir, "review_rows")
    return rows.select("ingest_seq", X.tokenize("review").alias("tokens"))


def remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = table(spark, base_dir, "review_rows").select("ingest_seq", "review")
    return content_tokens(rows, table(spark, base_dir, "stop_words")).select("ingest_seq", "tokens")


def lemmatize(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = table(spark, base_dir, "review_rows").select("ingest_seq", "review")
    toks = content_tokens(rows, table(spark, base_dir, "stop_words"))
    return lemmatize_tokens(toks, table(spark, base_dir, "lemmas")).select("ingest_seq", "tokens")


def preprocess_text(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = table(spark, base_dir, "review_rows").select("ingest_seq", "review")
    return preprocess(rows, table(spark, base_dir, "stop_words"), table(spark, base_dir, "lemmas")).select(
        "ingest_seq", "clean_review")


# ---------------------------------------------------------------- DuckDB statements of the same results


CLEAN_TEXT_BASIC_SQL = f"SELECT ingest_seq, {basic_sql('review')} AS clean_text FROM review_rows"

CLEAN_TEXT_STRICT_SQL = f"SELECT ingest_seq, {strict_sql('review')} AS clean_text FROM review_rows"

TOKENIZE_SQL = f"SELECT ingest_seq, {tokens_sql('review')} AS tokens FROM review_rows"

REMOVE_STOPWORDS_SQL = f"""
WITH {STOP_LIST_CTE}
SELECT ingest_seq, {content_tokens_sql('review')} AS tokens FROM review_rows, stop_list"""

LEMMATIZE_SQL = f"""
WITH {STOP_LIST_CTE}, {LEMMA_MAP_CTE}
SELECT ingest_seq, {lemmatized_sql('review')} AS tokens FROM review_rows, stop_list, lemma_map"""

PREPROCESS_TEXT_SQL = f"""
WITH {STOP_LIST_CTE}, {LEMMA_MAP_CTE}
SELECT ingest_seq, array_to_string({lemmatized_sql('review')}, ' ') AS clean_review
FROM review_rows, stop_list, lemma_map"""
