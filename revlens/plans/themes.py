"""Theme queries: rule assignment, learned theme tables and the per-bank report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.sentiment import NEGATIVE, POSITIVE
from revlens.functions.text import clean_basic, truncate_with_ellipsis
from revlens.operators import keywords as K
from revlens.operators import themes as TH
from revlens.operators.coverage import covering_words
from revlens.operators.reports import theme_distribution
from revlens.operators.text_ops import content_tokens
from revlens.plans.common import cleaned, scored, table
from revlens.plans.keywords import BY_BANK, CORPUS, POLARITY, corpus_terms
from revlens.sources.csv_io import write_csv
from revlens.session import checkpoint_root, new_run_dir
from revlens.plans.expected_sql import CLEANED_CTE, SCORED_CTE

# Per-bank theme tables: vocabulary 30, top 25 keywords, banks with 20 reviews or more.
PER_BANK_THEMES = dict(vocab_size=30, top_k=25, min_docs=20)
REPORT_KEYWORDS, REPORT_LIKES, REPORT_THEME_KEYWORDS = 10, 8, 5
EXPORT_COLUMNS = ("review_id", "review", "bank", "sentiment_label", "sentiment_score", "identified_theme")


def theme_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = cleaned(spark, base_dir).select("ingest_seq", "review")
    return TH.assign_themes(rows, table(spark, base_dir, "theme_rules")).select("ingest_seq", "identified_theme")


def theme_mentions_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = cleaned(spark, base_dir).where(F.col("date").isNotNull()).select("ingest_seq", "review", "date")
    hits = TH.theme_mentions(rows, table(spark, base_dir, "theme_rules"))
    return (hits.groupBy("theme", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("mentions")))


def rating_drivers_by_bank(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many stars each theme costs or earns a bank when the other themes of the same review are accounted for."""
    rated = cleaned(spark, base_dir).where("rating BETWEEN 1 AND 5")
    return TH.rating_drivers(rated, table(spark, base_dir, "theme_rules"))


def theme_rule_suggestions(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Keywords that would extend the theme rules to the most reviews that no theme covers yet."""
    uncovered = TH.unmatched(cleaned(spark, base_dir).select("ingest_seq", "review"), table(spark, base_dir, "theme_rules"))
    return covering_words(content_tokens(uncovered, table(spark, base_dir, "stop_words"), out="words"), n)


def keyword_char_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    return TH.rule_char_ngrams(table(spark, base_dir, "theme_rules"))


def theme_naming(spark: SparkSession, base_dir: str) -> DataFrame:
    return TH.theme_names(table(spark, base_dir, "theme_rules"))


def corpus_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.tfidf_keywords(corpus_terms(spark, base_dir), None, **CORPUS)


def keyword_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus keywords with their cluster: rank, term, score, theme_rank, theme."""
    kws = corpus_keywords(spark, base_dir)
    themes = TH.cluster_keywords(kws, None, "pipeline")
    members = themes.select("theme_rank", "theme", F.explode("keywords").alias("term"))
    return kws.join(members, "term").select("rank", "term", "score", "theme_rank", "theme")


def theme_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus-wide theme table: theme_rank, theme, keywords."""
    return TH.cluster_keywords(corpus_keywords(spark, base_dir), None, "pipeline")


def bank_preprocessed_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus_terms(spark, base_dir).where(F.col("bank").isNotNull())


def themes_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """A theme table per bank with at least 20 reviews, from its top 25 keywords."""
    kws = K.tfidf_keywords(bank_preprocessed_terms(spark, base_dir), "bank", **PER_BANK_THEMES)
    return TH.cluster_keywords(kws, ["bank"], "pipeline")


def theme_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Themes without clustering for the banks whose keyword list is too short to cluster."""
    kws = K.tfidf_keywords(bank_preprocessed_terms(spark, base_dir), "bank",
                           vocab_size=30, top_k=30, min_docs=1)
    return TH.fallback_themes(kws, ["bank"], "report")


def _ranked_list(kws: DataFrame, group: list[str], limit: int, name: str) -> DataFrame:
    return (kws.where(F.col("rank") <= limit).groupBy(*group)
            .agg(F.sort_array(F.collect_list(F.struct("rank", "term", "score"))).alias("_l"))
            .select(*group, F.transform("_l", lambda x: F.struct(x["term"].alias("term"),
                                                                  x["score"].alias("score"))).alias(name)))


def group_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per bank: top keywords, likes, complaints, and keyword themes."""
    checkpoint_root(spark)
    stops = table(spark, base_dir, "stop_words")
    rows = scored(spark, base_dir).where(F.col("bank").isNotNull())
    docs = K.with_terms(rows.select("bank", "sentiment_label", "ingest_seq", "review"), clean_basic("review"), stops)
    # Both rankings, the themes and the counts read the terms; write them once.
    docs = docs.select("bank", "sentiment_label", "ingest_seq", "terms").checkpoint()
    kws = K.tfidf_keywords(docs.drop("sentiment_label"), "bank", **BY_BANK).checkpoint()
    pol = K.tfidf_keywords(docs.where(F.col("sentiment_label").isin(POSITIVE, NEGATIVE)),
                           ["bank", "sentiment_label"], **POLARITY)
    themes = TH.cluster_keywords(kws, ["bank"], "report")
    theme_lists = (themes.groupBy("bank")
                   .agg(F.sort_array(F.collect_list(F.struct("theme_rank", "theme", "keywords"))).alias("_t"))
                   .select("bank", F.transform("_t", lambda t: F.struct(
                       t["theme"].alias("theme"),
                       F.slice(t["keywords"], 1, REPORT_THEME_KEYWORDS).alias("keywords"))).alias("themes")))
    counts = docs.groupBy("bank").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("sentiment_label") == POSITIVE).alias("positive"),
        F.count_if(F.col("sentiment_label") == NEGATIVE).alias("negative"))
    likes = _ranked_list(pol.where(F.col("sentiment_label") == POSITIVE).drop("sentiment_label"),
                         ["bank"], REPORT_LIKES, "likes")
    complaints = _ranked_list(pol.where(F.col("sentiment_label") == NEGATIVE).drop("sentiment_label"),
                              ["bank"], REPORT_LIKES, "complaints")
    empty = F.array().cast("array<struct<term:string,score:double>>")
    report = (counts.join(_ranked_list(kws, ["bank"], REPORT_KEYWORDS, "keywords"), "bank", "left")
              .join(likes, "bank", "left").join(complaints, "bank", "left").join(theme_lists, "bank", "left"))
    return report.select(
        "bank", "reviews", "positive", "negative",
        F.coalesce("keywords", empty).alias("keywords"), F.coalesce("likes", empty).alias("likes"),
        F.coalesce("complaints", empty).alias("complaints"),
        F.coalesce("themes", F.array().cast("array<struct<theme:string,keywords:array<string>>>")).alias("themes"))


def keyword_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-bank keyword report and return it."""
    out = out_dir or new_run_dir(spark, "keyword_report")
    group_insights(spark, base_dir).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def theme_discovery_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Preprocess, fit the corpus theme table, assign a theme to every cleaned review,
    and write the themed reviews, theme table, distribution, per-bank themes and a
    preview. Returns the written themed reviews."""
    out = out_dir or new_run_dir(spark, "theme_discovery")
    theme_fit(spark, base_dir).write.parquet(f"{out}/themes")
    themes = spark.read.parquet(f"{out}/themes")
    rows = cleaned(spark, base_dir)
    themed = TH.assign_themes(rows, themes).select("ingest_seq", "review_id", "review", "bank", "identified_theme")
    themed.write.parquet(f"{out}/themed_reviews")
    written = spark.read.parquet(f"{out}/themed_reviews")
    theme_distribution(written).coalesce(1).write.parquet(f"{out}/report/theme_distribution")
    themes_by_group(spark, base_dir).write.parquet(f"{out}/report/themes_by_bank")
    (written.orderBy("ingest_seq").limit(10)
     .select("ingest_seq", "bank", "identified_theme", truncate_with_ellipsis("review").alias("preview"))
     .coalesce(1).write.parquet(f"{out}/report/preview"))
    return written


def result_projection(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scored, themed reviews in the six published columns, written as CSV."""
    out = out_dir or new_run_dir(spark, "result_export")
    themed = TH.assign_themes(scored(spark, base_dir), table(spark, base_dir, "theme_rules"))
    export = themed.select(*EXPORT_COLUMNS)
    write_csv(export, out)
    return export


# ---------------------------------------------------------------- DuckDB statements of the same results

_THEME = """coalesce((SELECT t.theme FROM theme_rules t
    WHERE length({text}) > 0 AND len(list_filter(t.keywords, lambda k: contains(lower({text}), k))) > 0
    ORDER BY t.theme_rank LIMIT 1), 'Other')"""

THEME_ASSIGN_SQL = f"""WITH {CLEANED_CTE}
SELECT c.ingest_seq, {_THEME.format(text='c.review')} AS identified_theme FROM cleaned c"""

THEME_MENTIONS_BY_MONTH_SQL = f"""WITH {CLEANED_CTE}
SELECT t.theme, CAST(date_trunc('month', c.date) AS DATE) AS month, count(*) AS mentions
FROM cleaned c JOIN theme_rules t
  ON len(list_filter(t.keywords, lambda k: contains(lower(c.review), k))) > 0
WHERE c.date IS NOT NULL GROUP BY t.theme, month"""

KEYWORD_CHAR_NGRAMS_SQL = """
WITH kw AS (SELECT DISTINCT theme_rank, unnest(keywords) AS keyword FROM theme_rules),
n AS (SELECT unnest([2, 3, 4]) AS n),
g AS (SELECT theme_rank, keyword, substr(keyword, i, n) AS ngram
      FROM kw, n, LATERAL (SELECT unnest(range(1, length(keyword) - n + 2)) AS i)
      WHERE keyword IS NOT NULL AND length(keyword) >= n)
SELECT theme_rank, keyword, ngram, count(*) AS count FROM g GROUP BY theme_rank, keyword, ngram"""

RESULT_PROJECTION_SQL = f"""WITH {SCORED_CTE}
SELECT review_id, review, bank, sentiment_label, sentiment_score,
       {_THEME.format(text='s.review')} AS identified_theme FROM scored s"""
