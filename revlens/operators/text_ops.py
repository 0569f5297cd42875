"""Token-level review text operators over DataFrames.

Stop-word removal and lemmatization keep token order and repeats. Both take
their word lists as tables; a list small enough to inline becomes a literal
hash-set or map lookup inside one projection (no shuffle), while a larger one
is applied by exploding tokens, joining, and regrouping by row key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import drop_words, replace_words, tokenize
from revlens.operators.lookups import word_list, word_map

MIN_TOKEN_LENGTH = 3


def _regroup(exploded: DataFrame, key: str, pos: str, token: str, out: str, rows: DataFrame) -> DataFrame:
    grouped = (exploded.groupBy(key)
               .agg(F.sort_array(F.collect_list(F.struct(pos, token))).alias("_pairs"))
               .select(key, F.col(f"_pairs.{token}").alias(out)))
    return (rows.drop(out).join(grouped, on=key, how="left")
            .withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>"))))


def remove_stopwords(rows: DataFrame, stop_words: DataFrame, tokens: str = "tokens",
                     key: str = "ingest_seq", min_length: int = MIN_TOKEN_LENGTH,
                     word_column: str = "word") -> DataFrame:
    """Drop tokens equal to a stop word (exact) or shorter than ``min_length``."""
    words = word_list(stop_words, word_column)
    if words is not None:
        return rows.withColumn(tokens, drop_words(tokens, words, min_length))
    exploded = (rows.select(key, F.posexplode(tokens).alias("_pos", "_tok"))
                .where(F.length("_tok") >= min_length)
                .join(stop_words.select(F.col(word_column).alias("_tok")).distinct(), "_tok", "left_anti"))
    return _regroup(exploded, key, "_pos", "_tok", tokens, rows)


def lemmatize(rows: DataFrame, lemmas: DataFrame, tokens: str = "tokens",
              key: str = "ingest_seq") -> DataFrame:
    """Replace each token found in the lemma table by its lemma, once."""
    mapping = word_map(lemmas)
    if mapping is not None:
        return rows.withColumn(tokens, replace_words(tokens, mapping))
    exploded = (rows.select(key, F.posexplode(tokens).alias("_pos", "_tok"))
                .join(lemmas.select(F.col("token").alias("_tok"), "lemma"), "_tok", "left")
                .select(key, "_pos", F.coalesce("lemma", "_tok").alias("_tok")))
    return _regroup(exploded, key, "_pos", "_tok", tokens, rows)


def tokenized(rows: DataFrame, text: str = "review", out: str = "tokens") -> DataFrame:
    return rows.withColumn(out, tokenize(text))


def content_tokens(rows: DataFrame, stop_words: DataFrame, text: str = "review",
                   out: str = "tokens", key: str = "ingest_seq") -> DataFrame:
    """Tokens after strict cleaning, tokenizing and stop-word/short-token removal."""
    return remove_stopwords(tokenized(rows, text, out), stop_words, out, key)


def preprocess(rows: DataFrame, stop_words: DataFrame, lemmas: DataFrame | None,
               text: str = "review", out: str = "clean_review", key: str = "ingest_seq") -> DataFrame:
    """The keyword-ranking text: cleaned, tokenized, stop words removed,
    lemmatized, and joined with single spaces ('' when no token is left)."""
    toks = content_tokens(rows, stop_words, text, "_tokens", key)
    if lemmas is not None:
        toks = lemmatize(toks, lemmas, "_tokens", key)
    return toks.withColumn(out, F.array_join("_tokens", " ")).drop("_tokens")
