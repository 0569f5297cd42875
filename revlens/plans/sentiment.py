"""Sentiment queries: labels from stored model outputs, scored tables and inference."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.sentiment import NEGATIVE, POSITIVE, sentiment_label as label_of, sentiment_score as score_of
from revlens.operators import scoring as S
from revlens.operators.cleaning import dedup_keep_first, parse_review_date
from revlens.operators.quality import reviews_per_group
from revlens.operators.reports import sentiment_by_group, sentiment_distribution
from revlens.plans.common import cleaned, scored, table
from revlens.session import new_run_dir
from revlens.plans.expected_sql import CLEANED_CTE, SCORED_CTE

SEGMENT_BANK = "Nozuli Bank"
SEGMENT_LABEL = NEGATIVE


def sentiment_label(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = S.label_scores(table(spark, base_dir, "review_scores"))
    return scores.select("score_id", "review_id", "model", "sentiment_label", "sentiment_score")


def scored_review_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned reviews with their latest stored sentiment, and return the written table."""
    out = out_dir or new_run_dir(spark, "scored_reviews")
    scored(spark, base_dir).write.parquet(out)
    return spark.read.parquet(out)


def segment_filter(spark: SparkSession, base_dir: str, bank: str = SEGMENT_BANK,
                   label: str = SEGMENT_LABEL) -> DataFrame:
    rows = scored(spark, base_dir)
    return rows.where((F.col("bank") == bank) & (F.col("sentiment_label") == label))


def model_label_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.model_label_disagreement(table(spark, base_dir, "review_scores"))


def orphan_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.orphan_scores(table(spark, base_dir, "review_scores"), table(spark, base_dir, "review_rows"))


def sentiment_trend_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bank and month of the review date: scored reviews and the shares of
    POSITIVE and NEGATIVE labels among them (reviews without a stored score are
    left out)."""
    rows = scored(spark, base_dir).where(F.col("bank").isNotNull() & F.col("date").isNotNull()
                                        & F.col("sentiment_label").isNotNull())
    return (rows.groupBy("bank", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.count_if(F.col("sentiment_label") == POSITIVE).alias("_pos"),
                 F.count_if(F.col("sentiment_label") == NEGATIVE).alias("_neg"))
            .select("bank", "month", "scored", (F.col("_pos") / F.col("scored")).alias("positive_share"),
                    (F.col("_neg") / F.col("scored")).alias("negative_share")))


def fit_sentiment_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    """A two-class text model distilled from the stored model outputs.

    Training rows are cleaned reviews whose latest stored output is POSITIVE
    (label 1) or NEGATIVE (label 0).
    """
    train = (scored(spark, base_dir).where(F.col("sentiment_label").isin(POSITIVE, NEGATIVE))
             .select("review", (F.col("sentiment_label") == POSITIVE).cast("double").alias("label")))
    return S.fit_text_classifier(train, "review", "label")


def sentiment_score(spark: SparkSession, base_dir: str, model: S.AnyModel | None = None) -> DataFrame:
    """Negative and positive logits for every cleaned review from a text model.

    ``model`` is a fitted Spark ML model (train once with :func:`fit_sentiment_model`, save, and
    load it again) or a function that builds a Python model. Without one, a model is trained.
    """
    model = model or fit_sentiment_model(spark, base_dir)
    rows = cleaned(spark, base_dir).select("ingest_seq", "review_id", "review")
    return S.model_logits(model, rows, "review").select("ingest_seq", "review_id", "logits")


def sentiment_scoring_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          model: S.AnyModel | None = None) -> DataFrame:
    """Score every cleaned review, write labels and scores plus label distributions,
    and return the written scored table. ``model`` is as for :func:`sentiment_score`."""
    out = out_dir or new_run_dir(spark, "sentiment_scoring")
    model = model or fit_sentiment_model(spark, base_dir)
    logits = S.model_logits(model, cleaned(spark, base_dir), "review")
    result = logits.select(*[c for c in logits.columns if c != "logits"],
                           label_of("logits").alias("sentiment_label"), score_of("logits").alias("sentiment_score"))
    result.write.parquet(f"{out}/scored")
    written = spark.read.parquet(f"{out}/scored")
    sentiment_distribution(written).coalesce(1).write.parquet(f"{out}/report/label_distribution")
    (sentiment_by_group(written, "bank").coalesce(1).write
     .parquet(f"{out}/report/label_distribution_by_bank"))
    reviews_per_group(written).coalesce(1).write.parquet(f"{out}/report/reviews_per_bank")
    return written


def supplied_model_scoring(spark: SparkSession, base_dir: str, model: S.AnyModel, out_dir: str | None = None) -> DataFrame:
    """Label and confidence of every cleaned review from a model of the caller's, as for :func:`sentiment_score`.

    The scored table and the label counts, overall and per bank, are written as by :func:`sentiment_scoring_job`.
    """
    return sentiment_scoring_job(spark, base_dir, out_dir, model).select("ingest_seq", "review_id", "sentiment_label", "sentiment_score")


def complaint_prediction_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, until: str = "2025-10-01",
                             model: PipelineModel | None = None) -> DataFrame:
    """Predict complaints among reviews from ``until`` on and those without date or rating, after learning from the others.

    Only the text is looked at. The trained model is saved under ``model`` in the run's folder; load it with
    ``PipelineModel.load`` and pass it as ``model`` to skip the training. The accuracy on later reviews with a
    rating goes to the run's report.
    """
    out = out_dir or new_run_dir(spark, "complaint_prediction")
    rows = dedup_keep_first(table(spark, base_dir, "review_rows")).where("review IS NOT NULL")
    rows = rows.select("ingest_seq", "review", S.complaint("rating").alias("complaint"), parse_review_date("date").alias("date"))
    known = F.col("complaint").isNotNull() & F.coalesce(F.col("date") < F.lit(until).cast("date"), F.lit(False))
    if model is None:
        model = S.fit_complaints(rows.where(known))
        if isinstance(model, PipelineModel):
            model.save(f"{out}/model")
    predicted = S.predict_complaints(model, rows.where(~known)).select("ingest_seq", "complaint", "probability", "predicted")
    predicted.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    (written.agg(F.count("complaint").alias("rated"), F.avg((F.col("complaint") == F.col("predicted")).cast("int")).alias("accuracy"))
     .write.parquet(f"{out}/report/accuracy"))
    return written


def model_evaluation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare each model's stored outputs with the reviewers' own stars, to decide which model to run."""
    return S.evaluate_models(table(spark, base_dir, "review_scores"), cleaned(spark, base_dir))


# ---------------------------------------------------------------- DuckDB statements of the same results

_LABEL = """CASE WHEN logits IS NULL THEN NULL
         WHEN 1 / (1 + exp(-abs(logits[2] - logits[1]))) < 0.6 THEN 'NEUTRAL'
         WHEN logits[2] > logits[1] THEN 'POSITIVE' ELSE 'NEGATIVE' END"""

SENTIMENT_LABEL_SQL = f"""
SELECT score_id, review_id, model, {_LABEL} AS sentiment_label,
       1 / (1 + exp(-abs(logits[2] - logits[1]))) AS sentiment_score
FROM review_scores"""

SCORED_REVIEW_TABLE_SQL = f"WITH {SCORED_CTE} SELECT * FROM scored"

SEGMENT_FILTER_SQL = f"""WITH {SCORED_CTE}
SELECT * FROM scored WHERE bank = 'Nozuli Bank' AND sentiment_label = 'NEGATIVE'"""

MODEL_LABEL_DISAGREEMENT_SQL = f"""
WITH lab AS (SELECT review_id, model, {_LABEL} AS label,
                    row_number() OVER (PARTITION BY review_id, model ORDER BY scored_at DESC, score_id DESC) AS r
             FROM review_scores),
v1 AS (SELECT review_id, label FROM lab WHERE r = 1 AND model = 'sentiment-v1'),
v2 AS (SELECT review_id, label FROM lab WHERE r = 1 AND model = 'sentiment-v2')
SELECT v1.review_id, v1.label AS label_v1, v2.label AS label_v2
FROM v1 JOIN v2 USING (review_id) WHERE v1.label IS DISTINCT FROM v2.label"""

ORPHAN_SCORES_SQL = """
SELECT score_id, review_id, model FROM review_scores s
WHERE NOT EXISTS (SELECT 1 FROM review_rows r WHERE r.review_id = s.review_id)"""

SENTIMENT_TREND_BY_MONTH_SQL = f"""WITH {SCORED_CTE}
SELECT bank, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS scored,
       count(*) FILTER (WHERE sentiment_label = 'POSITIVE') / count(*) AS positive_share,
       count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') / count(*) AS negative_share
FROM scored WHERE bank IS NOT NULL AND date IS NOT NULL AND sentiment_label IS NOT NULL
GROUP BY bank, month"""

MODEL_EVALUATION_JOB_SQL = f"""WITH {CLEANED_CTE},
last AS (SELECT * FROM review_scores QUALIFY row_number() OVER (PARTITION BY model, review_id ORDER BY scored_at DESC, score_id DESC) = 1),
m AS (SELECT model, rating >= 4 AS good, {_LABEL} AS label, round(logits[2] - logits[1], 6) AS margin
      FROM last JOIN cleaned USING (review_id)
      WHERE rating IN (1, 2, 4, 5) AND len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2])),
auc AS (SELECT p.model, avg(CASE WHEN p.margin > n.margin THEN 1 WHEN p.margin = n.margin THEN 0.5 ELSE 0 END) AS auc
        FROM m p JOIN m n ON p.model = n.model AND p.good AND NOT n.good GROUP BY p.model)
SELECT model, count(*) FILTER (WHERE good) AS positives, count(*) FILTER (WHERE NOT good) AS negatives,
       count(*) FILTER (WHERE label = 'NEUTRAL') AS neutral,
       count(*) FILTER (WHERE label = CASE WHEN good THEN 'POSITIVE' ELSE 'NEGATIVE' END) AS correct, any_value(auc) AS auc
FROM m LEFT JOIN auc USING (model) GROUP BY model"""
