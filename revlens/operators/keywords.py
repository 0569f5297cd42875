"""Term statistics and TF-IDF keyword ranking, fitted per group in one plan.

Scoring follows the usual smoothed TF-IDF of a bag-of-words vectorizer:

1. Terms are runs of two or more letters minus stop words, plus each adjacent
   pair of the remaining tokens joined by a space.
2. The vocabulary is the ``vocab_size`` terms with the largest total count,
   ties by term.
3. ``idf = ln((1 + N) / (1 + df)) + 1`` and a document's weight for a term is
   ``count * idf``, L2-normalised over the vocabulary terms of that document.
4. A term's score is the sum of its normalised weights over the group's N
   documents, divided by N (empty documents included).

Every group is fitted at once. Term statistics are one grouped aggregate with
map-side combining, and the vocabulary is a top-k per group that Spark limits per
partition before shuffling. Each document is then weighed inside its own row
against its group's vocabulary, so only partial sums per group and term are
shuffled, never term occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import clean_basic, letter_runs, with_bigrams
from revlens.operators.text_ops import remove_stopwords
from revlens.session import checkpoint_root

GLOBAL_GROUP = "_all"
# Vocabularies are broadcast up to this many groups, each of at most vocab_size terms; more are joined.
BROADCAST_GROUPS = 10_000


def with_terms(docs: DataFrame, text: Column | str, stop_words: DataFrame, key: str = "ingest_seq",
               out: str = "terms") -> DataFrame:
    """Add ``out``: letter-run tokens of ``text`` minus stop words, plus bigrams."""
    text_col = F.col(text) if isinstance(text, str) else text
    toks = remove_stopwords(docs.withColumn(out, letter_runs(text_col)), stop_words, out, key,
                            min_length=0)
    return toks.withColumn(out, with_bigrams(out))


def review_terms(clean: DataFrame, stop_words: DataFrame, group: str = "bank",
                 text: str = "review", key: str = "ingest_seq") -> DataFrame:
    """Documents of the per-group keyword reports: basic-cleaned text of rows with a group."""
    docs = clean.where(F.col(group).isNotNull()).select(group, key, text)
    return with_terms(docs, clean_basic(text), stop_words, key).select(group, key, "terms")


def term_counts(docs: DataFrame, group: list[str] | str, terms: str = "terms") -> DataFrame:
    """Per group and term: total occurrences and number of documents containing it."""
    g = [group] if isinstance(group, str) else list(group)
    tagged = F.concat(
        F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(0).alias("tag"))),
        F.transform(F.array_distinct(terms), lambda t: F.struct(t.alias("term"), F.lit(1).alias("tag"))),
    )
    return (docs.select(*g, F.inline(tagged))
            .groupBy(*g, "term")
            .agg(F.count_if(F.col("tag") == 0).alias("total_count"),
                 F.count_if(F.col("tag") == 1).alias("doc_count")))


def _term_stats(docs: DataFrame, g: list[str], terms: str) -> DataFrame:
    """Term statistics plus, in the same pass, the document count of each group
    (the row whose term is null)."""
    marker = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(2).alias("tag")))
    tagged = F.concat(
        marker,
        F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(0).alias("tag"))),
        F.transform(F.array_distinct(terms), lambda t: F.struct(t.alias("term"), F.lit(1).alias("tag"))),
    )
    stats = (docs.select(*g, F.inline(tagged))
             .groupBy(*g, "term")
             .agg(F.count_if(F.col("tag") == 0).alias("total_count"),
                  F.count_if(F.col("tag") == 1).alias("doc_count"),
                  F.count_if(F.col("tag") == 2).alias("n_docs")))
    return stats


def tfidf_keywords(docs: DataFrame, group: list[str] | str | None, key: str = "ingest_seq",
                   terms: str = "terms", vocab_size: int = 50, top_k: int = 50,
                   min_docs: int = 1) -> DataFrame:
    """Top ``top_k`` keywords by mean TF-IDF for every group with at least ``min_docs`` documents.

    ``group`` may be None for one corpus-wide ranking. Output: group columns,
    rank (1-based), term, score; ranked by score rounded to 9 places, then term.
    """
    g = [] if group is None else ([group] if isinstance(group, str) else list(group))
    if not g:
        docs = docs.withColumn(GLOBAL_GROUP, F.lit(0))
    gk = g or [GLOBAL_GROUP]
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*gk, terms)
    stats = _term_stats(docs, gk, terms)
    # The row without a term carries the group's document count and sorts first.
    by_count = Window.partitionBy(*gk).orderBy(F.col("term").isNotNull(), F.desc("total_count"), F.asc("term"))
    vocab = (stats.withColumn("_r", F.row_number().over(by_count)).where(F.col("_r") <= vocab_size + 1)
             .groupBy(*gk).agg(F.max("n_docs").alias("N"), F.collect_list(
                 F.when(F.col("term").isNotNull(), F.struct("term", "doc_count"))).alias("_v"))
             .where((F.col("N") >= min_docs) & (F.size("_v") > 0))
             .select(*gk, "N", F.map_from_entries(F.transform("_v", lambda v: F.struct(
                 v["term"], F.log((F.col("N") + 1) / (v["doc_count"] + 1)) + 1))).alias("idf"))
             .checkpoint(eager=True))
    if vocab.count() <= BROADCAST_GROUPS:
        vocab = F.broadcast(vocab)

    hits = F.array_intersect(terms, F.map_keys("idf"))
    docs = docs.join(vocab, gk).select(*gk, "N", terms, "idf", hits.alias("_hits")).where(F.size("_hits") > 0)
    weights = F.transform("_hits", lambda t: F.struct(
        t.alias("term"), ((F.size(terms) - F.size(F.array_remove(terms, t))) * F.element_at("idf", t)).alias("w")))
    docs = docs.select(*gk, "N", weights.alias("_w"))
    norm = F.sqrt(F.aggregate("_w", F.lit(0.0), lambda total, w: total + w["w"] * w["w"]))
    scored = (docs.select(*gk, "N", norm.alias("_norm"), F.inline("_w"))
              .groupBy(*gk, "term").agg((F.sum(F.col("w") / F.col("_norm")) / F.max("N")).alias("score")))
    by_score = Window.partitionBy(*gk).orderBy(F.desc(F.round("score", 9)), F.asc("term"))
    ranked = (scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top_k)
              .select(*g, "rank", "term", "score"))
    return ranked


def top_terms_by_count(counts: DataFrame, group: str = "bank", top_k: int = 10) -> DataFrame:
    """Per group, the ``top_k`` terms by total count, then term."""
    w = Window.partitionBy(group).orderBy(F.desc("total_count"), F.asc("term"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_k)
            .select(group, "rank", "term", "total_count"))
