"""Small hand-worked cases for cleaning, text, sentiment, TF-IDF and themes.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from revlens.functions import text as X
from revlens.functions.numeric import round_ratio_half_away
from revlens.functions.sentiment import sentiment_label, sentiment_score
from revlens.operators import cleaning as C
from revlens.operators import keywords as K
from revlens.operators import themes as TH
from revlens.operators.text_ops import lemmatize, preprocess, remove_stopwords, tokenized
from revlens.sources.catalog import REVIEW_ROWS


def raw(spark, rows):
    return spark.createDataFrame(rows, REVIEW_ROWS)


def test_cleaning_order_and_values(spark):
    rows = [
        (0, "\tGood app\n", 5.0, "2024-03-05 23:59:59", "a", "alpha", "store"),
        (1, "Later copy", 1.0, "2024-03-06 10:00:00", "a", "alpha", "store"),
        (2, "No rating", None, "2024-03-07 10:00:00", "b", "alpha", "store"),
        (3, "Has rating", 4.0, "2024-03-07 11:00:00", "b", "alpha", "store"),
        (4, "  ", 3.0, "2024-03-08T10:00:00.123456", "c", "beta", "store"),
        (5, None, 2.0, "2024-03-09", "d", "beta", "store"),
        (6, "null id one", 0.0, None, None, None, None),
        (7, "null id two", 2.0, "2024-03-10", None, None, None),
    ]
    out = {r["ingest_seq"]: r for r in C.clean_reviews(raw(spark, rows)).collect()}
    assert sorted(out) == [0, 4, 6]
    assert out[0]["review"] == "Good app" and out[0]["rating"] == 5 and out[0]["date"] == dt.date(2024, 3, 5)
    assert out[4]["review"] == "" and out[4]["date"] == dt.date(2024, 3, 8)
    assert out[6]["rating"] == 0 and out[6]["date"] is None
    counts = C.stage_row_counts(raw(spark, rows)).first().asDict()
    assert counts == {"rows_read": 8, "duplicates_removed": 3, "missing_dropped": 2, "rows_kept": 3}


def test_strip_keeps_inner_and_unicode_space(spark):
    df = spark.createDataFrame([("   a \t b　\x1c",), (None,), ("\n\n",)], "t string")
    got = [r[0] for r in df.select(X.strip_whitespace("t")).collect()]
    assert got == ["a \t b", None, ""]


@pytest.mark.parametrize("text,basic,strict,tokens", [
    ("The transfers are SLOW!! 5/5", "the transfers are slow ", "the transfers are slow",
     ["the", "transfers", "are", "slow"]),
    ("good,fast", "goodfast", "goodfast", ["goodfast"]),
    ("Don't go", "dont go", "dont go", ["dont", "go"]),
    ("ጥሩ 👍", " ", "", []),
    (None, "", "", []),
    ("I cannot wanna GONNA gimme lemme gotta canner", None, None,
     ["i", "can", "not", "wan", "na", "gon", "na", "gim", "me", "lem", "me", "got", "ta", "canner"]),
])
def test_text_cleaning(spark, text, basic, strict, tokens):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(X.clean_basic("t").alias("b"), X.clean_strict("t").alias("s"), X.tokenize("t").alias("k")).first()
    if basic is not None:
        assert row["b"] == basic and row["s"] == strict
    assert row["k"] == tokens


def test_stopwords_and_lemmas(spark):
    docs = spark.createDataFrame([(0, "The transfers are SLOW!! 5/5"), (1, "good,fast"), (2, "Don't go"),
                                  (3, None), (4, "slow slow the app")], "ingest_seq long, review string")
    stops = spark.createDataFrame([("the",), ("are",), ("the",), ("Slow",), ("app ",)], "word string")
    lemmas = spark.createDataFrame([("transfers", "transfer"), ("transfer", "transfers")], "token string, lemma string")
    toks = remove_stopwords(tokenized(docs), stops)
    got = {r[0]: r[1] for r in toks.select("ingest_seq", "tokens").collect()}
    assert got == {0: ["transfers", "slow"], 1: ["goodfast"], 2: ["dont"], 3: [], 4: ["slow", "slow", "app"]}
    lem = {r[0]: r[1] for r in lemmatize(toks, lemmas).select("ingest_seq", "tokens").collect()}
    assert lem[0] == ["transfer", "slow"]
    pre = {r[0]: r[1] for r in preprocess(docs, stops, lemmas).select("ingest_seq", "clean_review").collect()}
    assert pre[0] == "transfer slow" and pre[3] == ""


def test_stopwords_join_path_matches_literal_path(spark, monkeypatch):
    import revlens.operators.text_ops as T

    docs = spark.createDataFrame([(i, f"the quick brown fox {i} jumps over the lazy dog dog")
                                  for i in range(20)] + [(99, None)], "ingest_seq long, review string")
    stops = spark.createDataFrame([("the",), ("over",)], "word string")
    lemmas = spark.createDataFrame([("jumps", "jump"), ("dog", "hound")], "token string, lemma string")
    literal = sorted(preprocess(docs, stops, lemmas).collect())
    monkeypatch.setattr(T, "word_list", lambda *a, **k: None)
    monkeypatch.setattr(T, "word_map", lambda *a, **k: None)
    joined = sorted(preprocess(docs, stops, lemmas).collect())
    assert literal == joined


@pytest.mark.parametrize("logits,label,score", [
    ([0.0, 0.0], "NEUTRAL", 0.5),
    ([0.0, 0.40], "NEUTRAL", 0.598688),
    ([0.0, 0.41], "POSITIVE", 0.601088),
    ([2.0, -2.0], "NEGATIVE", 0.982014),
    (None, None, None),
])
def test_sentiment_labels(spark, logits, label, score):
    df = spark.createDataFrame([(logits,)], "l array<double>")
    row = df.select(sentiment_label("l").alias("a"), sentiment_score("l").alias("b")).first()
    assert row["a"] == label
    assert (row["b"] is None) if score is None else math.isclose(row["b"], score, abs_tol=1e-6)


def test_tfidf_worked_case(spark):
    docs = spark.createDataFrame([(0, "g", "good app"), (1, "g", "good good"), (2, "g", "slow app"), (3, "g", "")],
                                 "ingest_seq long, grp string, text string")
    no_stops = spark.createDataFrame([], "word string")
    terms = K.with_terms(docs, F.col("text"), no_stops)
    got = [(r["rank"], r["term"], round(r["score"], 6)) for r in
           K.tfidf_keywords(terms, "grp", vocab_size=50, top_k=10).orderBy("rank").collect()]
    assert got == [(1, "good", 0.342725), (2, "app", 0.253335), (3, "good app", 0.16692),
                   (4, "slow", 0.154404), (5, "slow app", 0.154404), (6, "good good", 0.133892)]
    two = [(r["term"], round(r["score"], 6)) for r in
           K.tfidf_keywords(terms, "grp", vocab_size=2, top_k=10).orderBy("rank").collect()]
    assert two == [("app", 0.426777), ("good", 0.426777)]
    assert K.tfidf_keywords(terms, None, min_docs=5).count() == 0


def test_tfidf_does_not_depend_on_partitioning(spark):
    rows = [(i, f"b{i % 3}", " ".join(["alpha", "beta", "gamma", "delta"][: 1 + i % 4]) + f" w{i % 7}")
            for i in range(60)]
    docs = spark.createDataFrame(rows, "ingest_seq long, grp string, text string")
    stops = spark.createDataFrame([("gamma",)], "word string")
    a = sorted(K.tfidf_keywords(K.with_terms(docs, F.col("text"), stops), "grp", vocab_size=6, top_k=5).collect())
    b = sorted(K.tfidf_keywords(K.with_terms(docs.repartition(7), F.col("text"), stops), "grp",
                                vocab_size=6, top_k=5).collect())
    assert [(r["grp"], r["rank"], r["term"]) for r in a] == [(r["grp"], r["rank"], r["term"]) for r in b]
    assert all(math.isclose(x["score"], y["score"], rel_tol=1e-9) for x, y in zip(a, b))


def test_char_ngrams_and_names(spark):
    df = spark.createDataFrame([("app",), ("a",), ("doesn't load, x",)], "k string")
    grams = [sorted(r[0]) for r in df.select(X.char_ngrams("k")).collect()]
    assert grams[0] == ["ap", "app", "pp"] and grams[1] == []
    names = spark.createDataFrame([(["doesn't load", "slow APP", "x1y", "zzz"],), ([],), (["one"],)], "kw array<string>")
    got = [r[0] for r in names.select(TH.cluster_name(F.col("kw"))).collect()]
    assert got == ["Doesn'T Load, Slow App, X1Y", "", "One"]


def test_theme_assignment(spark):
    rules = spark.createDataFrame([(1, "T1", ["app", "login"]), (2, "T2", ["slow"])],
                                  "theme_rank int, theme string, keywords array<string>")
    rows = spark.createDataFrame([(0, "Slow LOGIN"), (1, "so happy"), (2, "slowly"), (3, "fine"), (4, None), (5, "")],
                                 "ingest_seq long, review string")
    got = {r[0]: r["identified_theme"] for r in TH.assign_themes(rows, rules).collect()}
    assert got == {0: "T1", 1: "T1", 2: "T2", 3: "Other", 4: "Other", 5: "Other"}
    assert {r["identified_theme"] for r in TH.assign_themes(rows, None).collect()} == {"Not Fitted"}


def _keywords(spark, terms, group="g"):
    return spark.createDataFrame([(group, i + 1, t) for i, t in enumerate(terms)], "g string, rank int, term string")


def test_cluster_fallbacks(spark):
    five = _keywords(spark, ["a1", "b2", "c3", "d4", "e5"])
    pipe = TH.cluster_keywords(five, ["g"], "pipeline").collect()
    assert [(r["theme"], r["keywords"]) for r in pipe] == [("General Themes", ["a1", "b2", "c3", "d4", "e5"])]
    four = _keywords(spark, ["w", "x", "y", "z"])
    rep = sorted((r["theme_rank"], r["theme"], r["keywords"]) for r in TH.cluster_keywords(four, ["g"], "report").collect())
    assert rep == [(1, "Theme 1", ["w", "x", "y"]), (2, "Theme 2", ["x", "y", "z"])]
    spark_side = sorted((r["theme_rank"], r["theme"], r["keywords"]) for r in TH.fallback_themes(four, ["g"]).collect())
    assert spark_side == rep


def test_cluster_invariants(spark):
    words = ["login", "logins", "login fail", "payment", "payments", "pay bill", "crash", "crashes", "crashing",
             "slow", "slower", "slowly"]
    kws = _keywords(spark, words)
    themes = TH.cluster_keywords(kws, ["g"], "pipeline").collect()
    assert 2 <= len(themes) <= 4
    members = [k for r in themes for k in r["keywords"]]
    assert sorted(members) == sorted(words)
    ranks = sorted(r["theme_rank"] for r in themes)
    assert ranks == list(range(1, len(themes) + 1))
    best = {r["theme_rank"]: min(words.index(k) for k in r["keywords"]) for r in themes}
    assert [best[k] for k in sorted(best)] == sorted(best.values())
    by_kw = {k: r["theme_rank"] for r in themes for k in r["keywords"]}
    assert by_kw["crash"] == by_kw["crashes"] == by_kw["crashing"]


def test_exact_half_away_rounding(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (10049, 10000), (2, 3), (0, 5), (5, 0)], "s long, n long")
    got = [r[0] for r in df.select(round_ratio_half_away(F.col("s"), F.col("n"), 2)).collect()]
    assert [None if g is None else str(g) for g in got] == ["0.13", "0.38", "1.00", "0.67", "0.00", None]
