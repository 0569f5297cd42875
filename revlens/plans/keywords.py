"""Keyword queries: term statistics and TF-IDF rankings per bank, polarity and corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.sentiment import NEGATIVE, POSITIVE
from revlens.functions.text import clean_basic
from revlens.operators import keywords as K
from revlens.operators.text_ops import preprocess
from revlens.plans.common import cleaned, scored, table
from revlens.plans.expected_sql import (CLEANED_CTE, LEMMA_MAP_CTE, SCORED_CTE, STOP_LIST_CTE,
                                         basic_sql, lemmatized_sql, terms_sql, tfidf_sql)

# Settings of the keyword reports: vocabulary size, keywords kept, minimum documents.
BY_BANK = dict(vocab_size=50, top_k=30, min_docs=1)
POLARITY = dict(vocab_size=50, top_k=15, min_docs=11)
CORPUS = dict(vocab_size=50, top_k=50, min_docs=10)


def bank_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.review_terms(cleaned(spark, base_dir), table(spark, base_dir, "stop_words"))


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.term_counts(bank_terms(spark, base_dir), "bank")


def top_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.top_terms_by_count(term_counts(spark, base_dir), "bank", 10)


def tfidf_keywords_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.tfidf_keywords(bank_terms(spark, base_dir), "bank", **BY_BANK)


def corpus_terms(spark: SparkSession, base_dir: str, stop_words: DataFrame | None = None) -> DataFrame:
    """Preprocessed (lemmatized) review texts of the cleaned table as keyword terms."""
    stops = stop_words if stop_words is not None else table(spark, base_dir, "stop_words")
    docs = preprocess(cleaned(spark, base_dir), stops, table(spark, base_dir, "lemmas"))
    return K.with_terms(docs.select("ingest_seq", "bank", "clean_review"), F.col("clean_review"), stops)


def tfidf_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.tfidf_keywords(corpus_terms(spark, base_dir), None, **CORPUS)


def polarity_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = (scored(spark, base_dir)
            .where(F.col("bank").isNotNull() & F.col("sentiment_label").isin(POSITIVE, NEGATIVE))
            .select("bank", "sentiment_label", "ingest_seq", "review"))
    terms = K.with_terms(docs, clean_basic("review"), table(spark, base_dir, "stop_words"))
    return terms.select("bank", "sentiment_label", "ingest_seq", "terms")


def polarity_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.tfidf_keywords(polarity_terms(spark, base_dir), ["bank", "sentiment_label"], **POLARITY)


# ---------------------------------------------------------------- DuckDB statements of the same results


_BANK_DOCS = f"""{CLEANED_CTE}, {STOP_LIST_CTE},
docs AS (SELECT bank, ingest_seq AS d, {terms_sql(basic_sql('review'))} AS terms
         FROM cleaned, stop_list WHERE bank IS NOT NULL)"""

TERM_COUNTS_SQL = f"""
WITH {_BANK_DOCS},
occ AS (SELECT bank, d, unnest(terms) AS term FROM docs)
SELECT bank, term, count(*) AS total_count, count(DISTINCT d) AS doc_count FROM occ GROUP BY bank, term"""

TOP_KEYWORDS_SQL = f"""
WITH {_BANK_DOCS},
occ AS (SELECT bank, d, unnest(terms) AS term FROM docs),
c AS (SELECT bank, term, count(*) AS total_count FROM occ GROUP BY bank, term),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY bank ORDER BY total_count DESC, term) AS INTEGER) AS rank FROM c)
SELECT bank, rank, term, total_count FROM r WHERE rank <= 10"""

TFIDF_KEYWORDS_BY_GROUP_SQL = tfidf_sql(_BANK_DOCS, "bank", 50, 30, 1, "bank, CAST(rank AS INTEGER) AS rank, term, score")

TFIDF_KEYWORDS_SQL = tfidf_sql(
    f"""{CLEANED_CTE}, {STOP_LIST_CTE}, {LEMMA_MAP_CTE},
pre AS (SELECT ingest_seq, array_to_string({lemmatized_sql('review')}, ' ') AS clean_review
        FROM cleaned, stop_list, lemma_map),
docs AS (SELECT 0 AS g, ingest_seq AS d, {terms_sql('clean_review')} AS terms FROM pre, stop_list)""",
    "g", 50, 50, 10, "CAST(rank AS INTEGER) AS rank, term, score")

POLARITY_KEYWORDS_SQL = tfidf_sql(
    f"""{SCORED_CTE}, {STOP_LIST_CTE},
docs AS (SELECT bank, sentiment_label, ingest_seq AS d, {terms_sql(basic_sql('review'))} AS terms
         FROM scored, stop_list WHERE bank IS NOT NULL AND sentiment_label IN ('POSITIVE', 'NEGATIVE'))""",
    "bank, sentiment_label", 50, 15, 11, "bank, sentiment_label, CAST(rank AS INTEGER) AS rank, term, score")
