"""Round trips, restarts and reruns: CSV, streaming ingest, warehouse loads, inference.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pandas as pd
from pyspark.sql import functions as F

from revlens.operators import landing as L
from revlens.operators import scoring as S
from revlens.operators import warehouse as W
from revlens.plans import warehouse as WP
from revlens.session import new_run_dir
from revlens.sources.catalog import APP_REVIEWS, REVIEW_ROWS
from revlens.sources.csv_io import read_csv, write_csv
from revlens.streaming import landed as ST
from tests.helpers import data_dir


def test_csv_round_trip_keeps_every_value(spark):
    rows = [
        (0, ' comma, "quotes", back\\slash\nnew line ', 5.0, "2024-01-01", "id,1", "Bank ", "Google Play"),
        (1, "", None, None, None, None, ""),
        (2, "emoji 👍 and tab\t", 0.0, "2024-01-02 10:00:00", '"q"', "b", None),
        (3, "null", 2.5, "n/a", "NULL", "None", "N/A"),
    ]
    df = spark.createDataFrame(rows, REVIEW_ROWS)
    path = new_run_dir(spark, "test_csv")
    write_csv(df.repartition(3), path, mode="overwrite")
    back = sorted(read_csv(spark, path, REVIEW_ROWS).collect())
    assert back == sorted(df.collect())
    write_csv(df.limit(1), path, mode="overwrite")
    assert read_csv(spark, path, REVIEW_ROWS).count() == 1


def test_csv_scan_missing_path_is_an_error(spark):
    import pytest

    with pytest.raises(FileNotFoundError):
        read_csv(spark, f"/tmp/does-not-exist-{uuid.uuid4().hex}", REVIEW_ROWS)


def _landed(spark):
    t = dt.datetime(2024, 5, 1, 10, 0, 0)
    h = dt.timedelta(hours=1)
    d = dt.timedelta(days=1)
    rows = [
        ("r1", "app.a", "first", 5, 0, "1.0.0", t, None, None, "en", t + h),
        ("r1", "app.a", "edited", 1, 0, "1.0.1", t + d, None, None, "en", t + 2 * d),
        ("r1", "app.a", "late but earliest fetch", 3, 0, "1.0.0", t, None, None, "en", t + 0.5 * h),
        ("r2", "app.b", None, None, 2, None, t, None, None, "en", t + 40 * d),
        ("r2", "app.b", "dup", 4, 2, None, t, None, None, "en", t + 40 * d),
        ("r3", "app.a", "slow login", 2, 9, "2.0.0", t + 3 * d, None, None, "am", t + 3 * d + h),
        ("r4", "app.c", "", 4, 0, "2.0.0", t + 4 * d, "thanks", t + 5 * d, "en", t + 4 * d + h),
    ]
    return spark.createDataFrame(rows, APP_REVIEWS)


def test_stream_ingest_restart_matches_batch(spark):
    records = _landed(spark)
    src = new_run_dir(spark, "test_landing_src")
    out = new_run_dir(spark, "test_landing_out")
    parts = [records.where(F.col("review_id").isin(*ids)) for ids in (["r3", "r4"], ["r1"], ["r2"])]
    parts[0].coalesce(1).write.parquet(f"{src}/part=0")
    # The record with the earliest fetch of r1 arrives in a later file.
    parts[1].where(F.col("content") != "late but earliest fetch").coalesce(1).write.parquet(f"{src}/part=1")
    rules = spark.createDataFrame([(1, "Speed", ["slow"])], "theme_rank int, theme string, keywords array<string>")
    kwargs = dict(schema=APP_REVIEWS, table=f"{out}/reviews", checkpoint=f"{out}/ckpt", themes=rules, max_files_per_trigger=1)
    ST.ingest_first_fetched(spark, f"{src}/*/*.parquet", **kwargs)
    parts[1].where(F.col("content") == "late but earliest fetch").coalesce(1).write.parquet(f"{src}/part=2")
    parts[2].coalesce(1).write.parquet(f"{src}/part=3")
    ST.ingest_first_fetched(spark, f"{src}/*/*.parquet", **kwargs)
    ST.ingest_first_fetched(spark, f"{src}/*/*.parquet", **kwargs)

    want = sorted(L.first_fetched(records.select(*ST.STREAM_COLUMNS)).collect())
    # A batch that is replayed after a crash appends its rows once more.
    again = spark.read.parquet(f"{out}/reviews/batch_id=1")
    again.write.mode("append").parquet(f"{out}/reviews/batch_id=1")
    current = ST.current_reviews(spark, f"{out}/reviews")
    got = sorted(current.select(*ST.STREAM_COLUMNS).collect())
    assert got == want
    assert {r["review_id"]: r["content"] for r in got}["r1"] == "late but earliest fetch"
    pdf = pd.DataFrame([r.asDict() for r in want])
    pdf["day"] = pdf["at"].dt.date
    brute = {(a, d): (len(g), int(g["score"].fillna(0).sum()), int(g["score"].notna().sum()))
             for (a, d), g in pdf.groupby(["app_id", "day"])}
    daily = {(r["app_id"], r["day"]): (r["reviews"], r["score_sum"], r["rated"])
             for r in ST.daily_counts(current).collect()}
    assert daily == brute
    assert sorted(tuple(r) for r in ST.theme_counts(current).collect()) == [
        ("app.a", "Other", 1), ("app.a", "Speed", 1), ("app.b", "Other", 1), ("app.c", "Other", 1)]


def test_dense_index_numbers_without_gaps(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    out = L.dense_index(df, [F.asc("k")]).orderBy("ingest_seq").collect()
    assert [r["ingest_seq"] for r in out] == list(range(1000))
    assert [r["k"] for r in out] == sorted(r["k"] for r in out)


def test_warehouse_rerun_after_partial_load(spark):
    base = data_dir("sf0.001")
    full_root = new_run_dir(spark, "test_wh_full")
    full = WP.warehouse_load(spark, base, full_root)
    assert full.inserted > 0
    want = sorted(full.fact.collect())

    partial_root = new_run_dir(spark, "test_wh_partial")
    first = WP.warehouse_load(spark, base, partial_root)
    stored_ids = [r[0] for r in spark.read.parquet(f"{partial_root}/reviews").select("review_id").collect()]
    seeded = {r[0] for r in spark.read.parquet(f"{base}/stored_reviews.parquet").select("review_id").collect()}
    appended = sorted(set(stored_ids) - seeded)
    assert len(appended) == first.inserted
    keep = set(stored_ids) - set(appended[::2])
    # Rebuild the fact table as if the first run had stopped halfway through its append.
    trimmed = spark.read.parquet(f"{partial_root}/reviews").where(F.col("review_id").isin(*keep))
    trimmed_root = new_run_dir(spark, "test_wh_trimmed")
    trimmed.write.parquet(f"{trimmed_root}/reviews")
    spark.read.parquet(f"{partial_root}/banks").write.parquet(f"{trimmed_root}/banks")
    resumed = WP.warehouse_load(spark, base, trimmed_root)
    assert resumed.inserted == len(stored_ids) - len(keep)
    assert sorted(resumed.fact.collect()) == want
    again = WP.warehouse_load(spark, base, trimmed_root)
    assert again.inserted == 0 and sorted(again.fact.collect()) == want
    banks = spark.read.parquet(f"{trimmed_root}/banks")
    assert banks.count() == banks.select("bank_name").distinct().count()


def test_conform_schema_defaults_only_absent_columns(spark):
    batch = spark.createDataFrame([(5, "Bank A", "x", None), (3, "Bank B", None, "NEGATIVE")],
                                  "ingest_seq long, bank_name string, review_text string, sentiment_label string")
    out = W.conform_schema(batch).orderBy("ingest_seq").collect()
    assert [r["review_id"] for r in out] == ["review_0", "review_1"]
    assert [r["sentiment_label"] for r in out] == ["NEGATIVE", None]
    assert [r["review_text"] for r in out] == [None, "x"]
    assert {r["identified_theme"] for r in out} == {"Other"} and {r["sentiment_score"] for r in out} == {0.5}
    assert {r["source"] for r in out} == {"Google Play"}


def _stand_in_model():
    # A made-up model for plumbing tests: logits from text length only.
    def model(texts):
        return [(0.0, (len(t) % 21 - 10) / 5.0) for t in texts]
    return model


def test_predict_logits_does_not_depend_on_batching(spark):
    rows = spark.createDataFrame([(i, "x" * (i % 50) if i % 7 else None) for i in range(300)],
                                 "ingest_seq long, review string")
    a = {r[0]: r[1] for r in S.predict_logits(rows, "review", _stand_in_model, batch_size=32)
         .select("ingest_seq", "logits").collect()}
    b = {r[0]: r[1] for r in S.predict_logits(rows.repartition(5), "review", _stand_in_model, batch_size=7)
         .select("ingest_seq", "logits").collect()}
    assert a == b
    assert a[0] == [0.0, -2.0] and a[3] == [0.0, (3 % 21 - 10) / 5.0]


def test_text_classifier_learns_polarity(spark):
    good = [f"great fast app {i}" for i in range(40)]
    bad = [f"slow broken crash {i}" for i in range(40)]
    train = spark.createDataFrame([(t, 1.0) for t in good] + [(t, 0.0) for t in bad], "review string, label double")
    model = S.fit_text_classifier(train, "review", "label")
    test = spark.createDataFrame([("great fast",), ("broken crash",)], "review string")
    logits = [r["logits"] for r in S.classifier_logits(model, test).collect()]
    assert logits[0][1] > logits[0][0] and logits[1][0] > logits[1][1]
    assert os.environ.get("TEST_DATA_DIR")


def test_reply_latency_against_brute_force(spark):
    records = _landed(spark)
    got = {r["app_id"]: r for r in L.reply_latency_by_app(records).collect()}
    latest = L.latest_versions(records).toPandas()
    for app, g in latest.groupby("app_id"):
        row = got[app]
        assert row["reviews"] == len(g) and row["replied"] == int(g["replied_at"].notna().sum())
        delays = sorted(((g["replied_at"] - g["at"]).dt.total_seconds() / 3600).dropna())
        if delays:
            assert row["p50_delay_hours"] in delays
        else:
            assert row["p50_delay_hours"] is None
