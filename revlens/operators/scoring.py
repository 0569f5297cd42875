"""Sentiment scores: stored model outputs, labels, and batch inference.

Stored logits become labels with native expressions. Inference over review
text has two routes:

* ``predict_logits`` runs any caller-supplied Python model (for example an
  ONNX or transformer classifier) in an iterator pandas UDF: the model is built
  once per task, texts arrive as Arrow batches and are scored ``batch_size``
  at a time, so results do not depend on how rows are partitioned.
* ``fit_text_classifier`` / ``classifier_logits`` train and apply a Spark ML
  linear model on hashed terms, distilled from stored model outputs, so that
  scoring stays inside the JVM when no external model is at hand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from revlens.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, sentiment_label, sentiment_score

from revlens.session import checkpoint_root, ship_by_value

ship_by_value(__name__)

BATCH_SIZE = 32
LogitsModel = Callable[[Sequence[str]], Sequence[Sequence[float]]]
AnyModel = PipelineModel | Callable[[], LogitsModel]


def label_scores(scores: DataFrame, logits: str = "logits") -> DataFrame:
    """Add sentiment_label and sentiment_score computed from the stored logits."""
    return (scores.withColumn("sentiment_label", sentiment_label(logits))
            .withColumn("sentiment_score", sentiment_score(logits)))


def latest_logits(scores: DataFrame, key: str = "review_id") -> DataFrame:
    """Per review id, the logits of the latest output (scored_at, then score_id)."""
    return (scores.groupBy(key)
            .agg(F.max_by("logits", F.struct("scored_at", "score_id")).alias("logits")))


def scored_reviews(clean: DataFrame, scores: DataFrame) -> DataFrame:
    """Cleaned reviews with the label and score of their latest stored model output.

    Reviews without a score, or with null logits, get null label and score;
    score rows matching no review are ignored.
    """
    latest = latest_logits(scores.where(F.col("review_id").isNotNull()))
    return (clean.join(latest, "review_id", "left")
            .select(*clean.columns, sentiment_label("logits").alias("sentiment_label"),
                    sentiment_score("logits").alias("sentiment_score")))


def model_label_disagreement(scores: DataFrame, first: str = "sentiment-v1",
                             second: str = "sentiment-v2") -> DataFrame:
    """Reviews whose latest labels from two model versions differ (null-aware)."""
    labeled = label_scores(scores)
    order = F.struct("scored_at", "score_id")

    def latest_of(model: str) -> F.Column:
        return F.max_by("sentiment_label", F.when(F.col("model") == model, order))

    per = labeled.groupBy("review_id").agg(
        F.count_if(F.col("model") == first).alias("_n1"),
        F.count_if(F.col("model") == second).alias("_n2"),
        latest_of(first).alias("label_v1"),
        latest_of(second).alias("label_v2"),
    )
    return (per.where((F.col("_n1") > 0) & (F.col("_n2") > 0)
                      & ~F.col("label_v1").eqNullSafe(F.col("label_v2")))
            .select("review_id", "label_v1", "label_v2"))


def orphan_scores(scores: DataFrame, raw: DataFrame) -> DataFrame:
    """Score rows whose review id matches no raw review id."""
    ids = raw.select("review_id").where(F.col("review_id").isNotNull())
    return scores.join(ids, "review_id", "left_anti").select("score_id", "review_id", "model")


def predict_logits(df: DataFrame, text: str, model_factory: Callable[[], LogitsModel],
                   batch_size: int = BATCH_SIZE, out: str = "logits") -> DataFrame:
    """Add ``out``: two logits per row from a Python model built once per task.

    ``model_factory()`` returns a function from a list of texts to a list of
    (negative, positive) logit pairs. Null text is scored as the empty string.
    """

    @pandas_udf("array<double>")
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for texts in batches:
            values = texts.fillna("").astype(str).tolist()
            logits: list[list[float]] = []
            for start in range(0, len(values), batch_size):
                logits.extend([float(x) for x in pair] for pair in model(values[start:start + batch_size]))
            yield pd.Series(logits, dtype=object)

    return df.withColumn(out, infer(F.col(text)))


def fit_text_classifier(labeled: DataFrame, text: str = "review", label: str = "label",
                        num_features: int = 1 << 16, max_iter: int = 20,
                        reg_param: float = 0.01) -> PipelineModel:
    """Train a two-class linear model on hashed unigrams and bigrams of ``text``.

    ``label`` is 1.0 for positive and 0.0 for negative. Training is distributed
    (L-BFGS over partitions); the fitted model is a few MB of weights.
    """
    stages = [
        SQLTransformer(statement=f"SELECT *, lower(coalesce({text}, '')) AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^a-z']+", minTokenLength=1),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        LogisticRegression(featuresCol="_features", labelCol=label, maxIter=max_iter,
                           regParam=reg_param, rawPredictionCol="_raw", probabilityCol="_prob",
                           predictionCol="_pred"),
    ]
    checkpoint_root(labeled.sparkSession)
    # Each estimator stage re-reads its input; materialise it once so upstream
    # joins and cleaning run once and a lost executor restarts from here.
    data = labeled.select(text, label).checkpoint(eager=True)
    return Pipeline(stages=stages).fit(data)


def classifier_logits(model: PipelineModel, df: DataFrame, out: str = "logits") -> DataFrame:
    """Add ``out``: (negative, positive) logits whose softmax is the model's own probability."""
    scored = model.transform(df)
    return scored.withColumn(out, F.transform(vector_to_array("_raw"), lambda margin: margin / 2)).drop(
        "_text", "_words", "_pairs", "_terms", "_tf", "_features", "_raw", "_prob", "_pred")


def model_logits(model: AnyModel, df: DataFrame, text: str, out: str = "logits") -> DataFrame:
    """Add ``out`` from a fitted Spark ML model, or from a Python model that ``model()`` builds."""
    if isinstance(model, PipelineModel):
        return classifier_logits(model, df, out)
    return predict_logits(df, text, model, out=out)


def complaint(rating: str) -> Column:
    """True for one or two stars, false for three to five, else null."""
    return F.when(F.col(rating).isin(1.0, 2.0), True).when(F.col(rating).isin(3.0, 4.0, 5.0), False)


def predict_complaints(model: PipelineModel | float, rows: DataFrame, text: str = "review") -> DataFrame:
    """Add ``probability`` of a complaint and whether it is ``predicted`` to rows with a text.

    ``model`` is a fitted text classifier, or one probability for all texts where there was nothing to learn from.
    """
    if isinstance(model, PipelineModel):
        margin = F.col("logits")[1] - F.col("logits")[0]
        scored = classifier_logits(model, rows).withColumn("probability", 1 / (1 + F.exp(-margin))).drop("logits")
    else:
        scored = rows.withColumn("probability", F.lit(float(model)))
    return scored.withColumn("predicted", F.col("probability") >= 0.5)


def fit_complaints(labeled: DataFrame, text: str = "review") -> PipelineModel | float:
    """A text classifier of complaints from rows with ``complaint``; if all rows agree, the share that does; without rows, 0.5."""
    counts = {r["complaint"]: r["count"] for r in labeled.groupBy("complaint").count().collect()}
    if len(counts) < 2:
        return next((float(value) for value in counts), 0.5)
    return fit_text_classifier(labeled.select(text, F.col("complaint").cast("double").alias("label")), text, "label")


def evaluate_models(scores: DataFrame, rated: DataFrame) -> DataFrame:
    """Per model, how its latest output for each review agrees with the stars in ``rated`` (``review_id``, ``rating``).

    Four or five stars are positive, one or two negative; others don't count, nor do outputs that are not two finite numbers.
    ``auc`` is the share of pairs of a positive and a negative review in which the positive one has the larger margin, ties
    counting half; null without pairs. Margins are counted within narrow bins first, so that
    only one row per bin is put in order for a whole model.
    """
    truth = rated.where(F.col("rating").isin(1, 2, 4, 5)).select("review_id", (F.col("rating") >= 4).alias("good"))
    finite = F.forall("logits", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    latest = (scores.groupBy("model", "review_id").agg(F.max(F.struct("scored_at", "score_id", "logits"))["logits"].alias("logits"))
              .where((F.size("logits") == 2) & finite))
    label, good = sentiment_label("logits"), F.col("good")
    margin = F.round(F.get("logits", F.lit(1)) - F.get("logits", F.lit(0)), 6)
    counts = (latest.join(truth, "review_id").groupBy("model", margin.alias("margin"))
              .agg(F.count_if(good).alias("pos"), F.count_if(~good).alias("neg"), F.count_if(label == NEUTRAL).alias("neutral"),
                   F.count_if(label == F.when(good, POSITIVE).otherwise(NEGATIVE)).alias("correct"))
              .withColumn("bin", F.floor(F.col("margin") * 1000)))

    def below(*group: str, order: str) -> Column:
        """Negative reviews before the current row."""
        rows = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("neg").over(rows), F.lit(0)).cast("double")

    bins = (counts.withColumn("won", F.col("pos") * (below("model", "bin", order="margin") + F.col("neg") / 2))
            .groupBy("model", "bin").agg(*(F.sum(c).alias(c) for c in ("pos", "neg", "neutral", "correct", "won")))
            .withColumn("won", F.col("won") + F.col("pos") * below("model", order="bin")))
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    return bins.groupBy("model").agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("neutral").alias("neutral"),
                                     F.sum("correct").alias("correct"), F.try_divide(F.sum("won"), pairs).alias("auc"))
