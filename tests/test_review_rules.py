"""Rules of scoring, themes, CSV text and warehouse loads on small rows that the tests make up."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import title_case
from revlens.operators import keywords, scoring, themes, warehouse
from revlens.sources.csv_io import read_csv, write_csv


def test_logits_give_the_models_own_probability(spark):
    rows = [("good fine good", 1.0), ("bad poor bad", 0.0), ("good bad", 1.0), ("poor", 0.0)] * 5
    train = spark.createDataFrame(rows, "review string, label double")
    model = scoring.fit_text_classifier(train, num_features=256)
    own = [r._prob[1] for r in model.transform(train).collect()]
    logits = [r.logits for r in scoring.classifier_logits(model, train).collect()]
    assert [1 / (1 + math.exp(n - p)) for n, p in logits] == pytest.approx(own)


def test_few_and_many_theme_keywords_follow_one_rule(spark):
    texts = spark.createDataFrame([(1, "Login FAILS"), (2, "nice"), (3, ""), (4, None)], "id int, review string")
    for extra in (0, 10_000):
        rules = [(2, "Rest", [""]), (1, "Access", ["login", None] + [f"zz{i}" for i in range(extra)]), (3, "None", None)]
        table = spark.createDataFrame(rules, "theme_rank int, theme string, keywords array<string>")
        assert {r.id: r.identified_theme for r in themes.assign_themes(texts, table).collect()} == {1: "Access", 2: "Rest", 3: "Other", 4: "Other"}
        assert sorted((r.id, r.theme) for r in themes.theme_mentions(texts, table).collect()) == [(1, "Access"), (1, "Rest"), (2, "Rest")]


def test_fallback_only_covers_short_keyword_lists(spark):
    words = [("few", i, f"w{i}") for i in range(1, 5)] + [("many", i, f"w{i}") for i in range(1, 6)]
    out = themes.fallback_themes(spark.createDataFrame(words, "bank string, rank int, term string"), ["bank"]).collect()
    assert sorted((r.bank, r.theme, r.keywords) for r in out) == [("few", "Theme 1", ["w1", "w2", "w3"]), ("few", "Theme 2", ["w2", "w3", "w4"])]


def test_tfidf_is_the_same_with_joined_vocabularies(spark, monkeypatch):
    docs = spark.createDataFrame([("b", i, ["x", "y", "x"] if i % 2 else ["y"]) for i in range(20)], "bank string, ingest_seq int, terms array<string>")
    want = [(r.rank, r.term, pytest.approx(r.score)) for r in keywords.tfidf_keywords(docs, "bank").orderBy("rank").collect()]
    monkeypatch.setattr(keywords, "BROADCAST_GROUPS", 0)
    assert [(r.rank, r.term, r.score) for r in keywords.tfidf_keywords(docs, "bank").orderBy("rank").collect()] == want
    assert [w[1] for w in want] == ["y", "x"]


def test_letters_without_case_are_letters(spark):
    words = ["ሰab cd", "doesn't LOAD", "ñandú", ""]
    got = spark.createDataFrame([(w,) for w in words], "w string").select(title_case("w")).collect()
    assert [r[0] for r in got] == ["ሰab Cd", "Doesn'T Load", "Ñandú", ""]


def test_control_characters_survive_csv(spark, tmp_path):
    rows = [("\u0000",), ("",), (None,), ("a\u0000b",)]
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("n", T.IntegerType())])
    write_csv(spark.createDataFrame([(t, i) for i, (t,) in enumerate(rows)], schema), str(tmp_path / "csv"))
    back = {r.n: r.text for r in read_csv(spark, str(tmp_path / "csv"), schema).collect()}
    assert back == {i: t for i, (t,) in enumerate(rows)}


RAW = "ingest_seq long, review string, rating double, date string, review_id string, bank string, source string"


@pytest.fixture
def fact(spark, tmp_path):
    kinds = ("review_id string, bank_id long, review_text string, rating int, review_date date, sentiment_label string, "
             "sentiment_score decimal(5,4), identified_theme string, source string, created_at timestamp_ntz")
    path = str(tmp_path / "reviews")
    spark.createDataFrame([("old", 1, "t", 5, dt.date(2024, 1, 1), None, None, None, "s", None)], kinds).write.parquet(path)
    return path


def test_strict_load_writes_all_or_nothing(spark, fact):
    banks = spark.createDataFrame([(1, "A")], "bank_id long, bank_name string")
    good = (1, "fine", 4.0, "2024-02-03", "new", "A", "Google Play")
    for bad in ((2, None, 4.0, None, "x", "A", "s"), (2, "t", 7.0, None, "x", "A", "s"), (2, "t", 4.0, None, "x", "B", "s"),
                (2, "t", 4.0, None, "new", "A", "s"), (2, "t", 4.0, None, "old", "A", "s")):
        with pytest.raises(warehouse.ConstraintError):
            warehouse.append_valid(spark.createDataFrame([good, bad], RAW), banks, fact)
        assert spark.read.parquet(fact).count() == 1
    assert warehouse.append_valid(spark.createDataFrame([good], RAW), banks, fact) == 1
    row = spark.read.parquet(fact).where(F.col("review_id") == "new").first()
    assert (row.bank_id, row.review_text, row.rating) == (1, "fine", 4)


def test_bank_with_taken_id_is_an_error(spark, tmp_path):
    kinds = "bank_id long, bank_name string, app_name string, created_at timestamp_ntz"
    banks = spark.createDataFrame([(1, "A", None, None)], kinds)
    banks.write.parquet(str(tmp_path / "banks"))
    with pytest.raises(ValueError, match="'B' has id 1"):
        warehouse.insert_missing_banks(spark, str(tmp_path), spark.createDataFrame([(1, "B", None, None)], kinds))
