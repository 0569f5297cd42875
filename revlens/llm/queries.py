"""Corpus operators applied to the tables of one folder.

Each function takes ``(spark, base_dir)`` and works on a whole table of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import audit, bpe, html_text, jaccard, licenses, lines, mixing, neighbours, quality, rules, toxicity
from revlens.llm.corpus import held_out, read, training_sample

QUALITY_SAMPLE = 8_000
TOXICITY_SAMPLE = 20_000


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: score from 0 to 1 and whether it is at least 0.3."""
    docs = read(spark, base_dir, "documents")
    weights = quality.fit(training_sample(docs, read(spark, base_dir, "labels"), "quality", QUALITY_SAMPLE))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), weights, docs).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: score from 0 to 1, whether it is at least 0.5, and the toxic passages."""
    docs = read(spark, base_dir, "documents")
    model = toxicity.fit(training_sample(docs, read(spark, base_dir, "labels"), "toxic", TOXICITY_SAMPLE))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.passages(F.col("text"), model, docs).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    F.col("found.segments").alias("passages")))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return read(spark, base_dir, "documents").select("doc_id", licenses.scan(F.col("text")).alias("licenses"))


def repeated_lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier passages of three lines or more."""
    return lines.drop_repeated_lines(read(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document go into a mix of sources weighted 5, 2, 1 in turn."""
    mixed = mixing.mix(read(spark, base_dir, "documents"))
    return mixed.select("row.doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.size("mix.shards")).alias("taken"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read(spark, base_dir, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs, ranks = read(spark, base_dir, "documents"), bpe.load_ranks(rank_file)
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), ranks, docs).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(F.col("ids"), ranks, docs), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return neighbours.nearest(read(spark, base_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count of every document and the smallest id among the documents it is similar to."""
    return jaccard.similar_documents(read(spark, base_dir, "documents"), percent=75)


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether to keep it: not if a base rule fails, else if its quality is 0.5 or more."""
    judged = rules.judge(read(spark, base_dir, "documents"), ["doc_id"])
    m = F.col("measures")
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return judged.select("doc_id", *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five text filters removes from each source in every order of applying them."""
    checked = audit.check_documents(read(spark, base_dir, "documents"), ["doc_id", "source"])
    labels = read(spark, base_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    parts = checked.join(labels, "doc_id", "left").select(F.coalesce("source", F.lit("")).alias("source"), "fails", "good", "toxic")
    return audit.audit_orders(parts, "source", {"good_lost": "good", "toxic_lost": "toxic"})
