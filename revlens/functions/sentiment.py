"""Sentiment labels from two-class logits, as native column expressions.

For logits (l0 negative, l1 positive) the softmax probability of the winning
class is 1 / (1 + exp(-|l1 - l0|)), which lies in [0.5, 1). A confidence below
the threshold means NEUTRAL; otherwise the larger logit decides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)
NEUTRAL_BELOW = 0.60


def _logits(c: Column | str) -> tuple[Column, Column]:
    arr = F.col(c) if isinstance(c, str) else c
    return F.get(arr, 0), F.get(arr, 1)


def sentiment_score(logits: Column | str) -> Column:
    """Winning-class probability; null when the logits are null."""
    l0, l1 = _logits(logits)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(l1 - l0)))


def sentiment_label(logits: Column | str, neutral_below: float = NEUTRAL_BELOW) -> Column:
    """POSITIVE, NEGATIVE, or NEUTRAL when the confidence is below ``neutral_below``."""
    l0, l1 = _logits(logits)
    score = sentiment_score(logits)
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score < neutral_below, F.lit(NEUTRAL))
        .when(l1 > l0, F.lit(POSITIVE))
        .otherwise(F.lit(NEGATIVE))
    )
