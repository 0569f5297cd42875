"""Version histories, near copies, complaints and warehouse versions on small rows that the tests make up."""

import datetime as dt
import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from revlens.operators import history, near_copies, scoring
from revlens.operators import warehouse as W
from revlens.plans import warehouse as WP
from revlens.session import new_run_dir
from revlens.sources.versions import Conflict, open_warehouse
from tests.helpers import data_dir, stored_bytes

RECORDS = ("review_id string, app_id string, content string, score int, at timestamp_ntz, fetched_at timestamp_ntz, "
           "replied_at timestamp_ntz, thumbs_up_count long")


def day(n, hour=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n, hours=hour)


def made_up_records(rng, n):
    """Store records of a few reviews, edited and fetched at random times."""
    return [(f"r{rng.randrange(12)}", "ab"[rng.randrange(2)], rng.choice([None, "x", "y"]), rng.choice([None, 1, 2, 4, 5]), day(rng.randrange(9)),
             day(rng.randrange(10, 14)), rng.choice([None, day(rng.randrange(9)), day(rng.randrange(9), 5)]), 0) for _ in range(n)]


def test_history_does_not_depend_on_arrival(spark):
    rng = random.Random(1)
    rows = made_up_records(rng, 120)
    want = sorted(map(tuple, history.version_history(spark.createDataFrame(rows, RECORDS)).collect()))
    for _ in range(2):
        rng.shuffle(rows)
        grown = history.version_history(spark.createDataFrame(rows[:40], RECORDS))
        for at in (40, 80):
            grown = history.extend_history(grown, spark.createDataFrame(rows[at:at + 40] + rows[:5], RECORDS))
        assert sorted(map(tuple, grown.collect()), key=repr) == sorted(want, key=repr)
    spans = {}
    for r in sorted(want, key=lambda r: (r[0], r[1])):
        spans.setdefault(r[0], []).append(r)
    for versions in spans.values():
        assert [v[1] for v in versions] == list(range(1, len(versions) + 1)) and [v[7] for v in versions].count(True) == 1
        assert all(a[6] == b[5] for a, b in zip(versions, versions[1:]))


def test_star_changes_match_nested_loops(spark):
    rows = made_up_records(random.Random(2), 200)
    df = spark.createDataFrame(rows, RECORDS)
    versions = sorted(map(tuple, history.version_history(df).collect()), key=lambda r: (r[0], r[1]))
    want = {}
    for a, b in zip(versions, versions[1:]):
        if a[0] == b[0] and a[4] is not None and b[4] is not None:
            replied = any(r[0] == a[0] and r[6] is not None and a[5] <= r[6] < b[5] for r in rows)
            want.setdefault((a[2], replied), []).append(b[4] - a[4])
    got = {(r.app_id, r.replied): (r.edits, round(r.mean_change, 9), r.raised) for r in history.star_changes(history.version_history(df), df).collect()}
    assert got == {k: (len(v), round(sum(v) / len(v), 9), sum(x > 0 for x in v)) for k, v in want.items()}


def test_spikes_count_missing_days_as_zero(spark):
    low = {0: 1, 27: 5, 28: 1, 40: 9, 68: 1, 69: 1}
    rows = [(f"{d}-{i}", "a", "t", 1, day(d), day(99), None, 0) for d, n in low.items() for i in range(n)]
    rows += [("fine", "b", "t", 5, day(0), day(99), None, 0), ("bad", "b", "t", 2, day(29), day(99), None, 0), ("unrated", "b", "t", None, day(30), day(99), None, 0)]
    got = {(r.app_id, (r.day - dt.date(2024, 1, 1)).days): (r.low, r.baseline, r.spike) for r in history.complaint_spikes(spark.createDataFrame(rows, RECORDS)).collect()}
    assert got == {("a", 0): (1, None, False), ("a", 27): (5, None, False), ("a", 28): (1, 6 / 28, False), ("a", 40): (9, 6 / 28, True),
                   ("a", 68): (1, 9 / 28, False), ("a", 69): (1, 1 / 28, True), ("b", 29): (1, 0.0, True)}


def test_near_copies_match_brute_force(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = ["".join(rng.choices(letters, k=4)) for _ in range(60)]
    base = [rng.sample(vocabulary, rng.randint(7, 16)) for _ in range(40)]
    texts = base + [b[:] for b in base]
    for text in texts[40:]:
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        rng.shuffle(text)
    texts += [base[0]] * 30 + [base[1][:-1] + ["q" * (i + 1)] for i in range(25)]  # one very common text, and one varied in a word
    rows = [(f"r{i:03}", "a", " ".join(t).upper() + "!", 1, day(rng.randrange(5)), day(9), None, 0) for i, t in enumerate(texts)]
    rows += [("null", "a", None, 1, day(0), day(9), None, 0), ("short", "a", "too few words", 1, day(0), day(9), None, 0)]
    words = {r[0]: set(t) for r, t in zip(rows, texts)}
    age = {r[0]: (r[4], r[0]) for r in rows}
    alike = lambda a, b: len(words[a] & words[b]) / len(words[a] | words[b])
    able = [i for i in words if len(words[i]) >= 8]
    want = {i for i in able if any(age[j] < age[i] and alike(i, j) >= 0.8 for j in able)}
    got = near_copies.near_copies(spark.createDataFrame(rows, RECORDS)).collect()
    assert len(got) == len(want) and {r.review_id for r in got} == want and len(want) > 60
    assert all(age[r.copy_of] < age[r.review_id] and r.similarity == alike(r.review_id, r.copy_of) >= 0.8 for r in got)


def test_near_copies_move_long_texts_few_times(spark):
    """Candidates are found without sending a text's words along with each of its keys."""
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [["".join(rng.choices(letters, k=2)) for _ in range(600)] for _ in range(60)]  # made up for the test
    texts.append(texts[0][:-20])
    rows = spark.createDataFrame([(f"r{i:02}", "a", " ".join(t), 1, day(i), day(99), None, 0) for i, t in enumerate(texts)], RECORDS)
    before = stored_bytes(spark)
    assert [(r.review_id, r.copy_of) for r in near_copies.near_copies(rows).collect()] == [("r60", "r00")]
    assert stored_bytes(spark) - before < 20 * sum(8 * len(set(t)) for t in texts)


def test_complaints_without_examples_of_both_kinds(spark):
    rows = spark.createDataFrame([("t", True), ("u", True)], "review string, complaint boolean")
    assert scoring.fit_complaints(rows) == 1.0 and scoring.fit_complaints(rows.where("false")) == 0.5
    assert scoring.predict_complaints(0.5, rows).select("probability", "predicted").first() == (0.5, True)


# ---------------------------------------------------------------- warehouse versions

@pytest.fixture
def root(spark):
    return new_run_dir(spark, "test_versions")


def test_killed_change_leaves_the_old_table(spark, root):
    start = open_warehouse(spark, root).create_absent(t=spark.range(3))
    boom = F.when(F.col("id") == 2, F.raise_error(F.lit("killed"))).otherwise(F.col("id")).cast("long").alias("id")
    with pytest.raises(Exception, match="killed"):
        start.replace(t=start.read("t").select(boom))
    assert open_warehouse(spark, root).read("t").count() == 3
    # A snapshot file without its last line is a change that never came to its end.
    spark.sparkContext._jvm.java.io.File(f"{root.removeprefix('file:')}/snapshots").mkdirs()
    with open(f"{root.removeprefix('file:')}/snapshots/{1:012}", "w") as half:
        half.write("t versions/none")
    assert open_warehouse(spark, root).read("t").count() == 3
    replaced = open_warehouse(spark, root).replace(t=start.read("t").where("id > 0"))
    assert open_warehouse(spark, root).read("t").count() == 2
    assert replaced.append(t=spark.range(5)).read("t").count() == 7 and open_warehouse(spark, root).read("t").count() == 7
    with pytest.raises(Conflict):
        replaced.replace(t=spark.range(1))


def test_unfinished_tables_are_created_again(spark, root):
    base = data_dir("sf0.001")
    for job in (WP.star_schema_create, WP.warehouse_load_job, WP.dimension_upsert, WP.fact_insert_new):
        out = f"{root}/{job.__name__}"
        for name in ("banks", "reviews"):
            os.makedirs(f"{out.removeprefix('file:')}/{name}/_temporary/0")
        want = job(spark, base).count()
        assert job(spark, base, out).count() == want


def test_jobs_can_be_repeated(spark, root):
    base = data_dir("sf0.001")
    report = lambda job: [tuple(r) for r in spark.read.parquet(f"{root}/{job}/reports/*/*").collect()]
    merged = WP.warehouse_merge_job(spark, base, f"{root}/merge").drop("action")
    again = WP.warehouse_merge_job(spark, base, f"{root}/merge")
    assert again.where("action <> 'kept'").isEmpty() and again.drop("action").exceptAll(merged).isEmpty()
    assert sorted(report("merge"))[0][:2] == (0, 0) and len(report("merge")) == 2
    assert not WP.warehouse_relabel_job(spark, base, f"{root}/relabel").where("changed").isEmpty()
    assert WP.warehouse_relabel_job(spark, base, f"{root}/relabel").where("changed").isEmpty()
    first = WP.all_or_nothing_load(spark, base, f"{root}/batches").agg(F.sum("inserted")).first()[0]
    second = WP.all_or_nothing_load(spark, base, f"{root}/batches").agg(F.sum("inserted")).first()[0]
    assert first > 0 and second == 0
    banks = WP.dimension_upsert(spark, base, f"{root}/upsert").collect()
    assert sorted(WP.dimension_upsert(spark, base, f"{root}/upsert").collect()) == sorted(banks)
    WP.fact_insert_new(spark, base, f"{root}/insert")
    assert {r.outcome for r in WP.fact_insert_new(spark, base, f"{root}/insert").collect()} >= {"conflict"}
    fact = W.read_fact(spark, f"{root}/insert")
    new = fact.join(spark.read.parquet(f"{base}/stored_reviews.parquet"), "review_id", "left_anti")
    assert new.count() > 0 and new.where("bank_id IS NULL OR review_text IS NULL").isEmpty()
    assert fact.select("review_id").distinct().count() == fact.count()


def test_refused_batches_store_nothing(spark, root):
    fact = spark.read.parquet(f"{data_dir('sf0.001')}/stored_reviews.parquet").limit(0)
    warehouse = open_warehouse(spark, root).create_absent(reviews=fact)
    raw = "ingest_seq long, review string, rating double, date string, review_id string, bank string, source string"
    rows = [(1, "t", 4.0, "2024-02-03", "a", "A", "s"), (2, None, 4.0, "2024-02-03", "b", "A", "s"), (3, "t", None, None, "a", "A", "s"),
            (4, "t", 5.0, "2024-02-04T10:00", "c", "A", "s"), (5, "t", 5.0, "2024-02-30", "d", "A", "s"), (6, "t", 5.0, None, "e", "a", "s")]
    report = W.load_batches(warehouse, spark.createDataFrame(rows, raw), spark.createDataFrame([(1, "A")], "bank_id long, bank_name string")).collect()
    assert {(r.bank, r.day): r[2:] for r in report} == {
        ("A", "2024-02-03"): (2, 1, "refused", 0, 0), ("A", None): (1, 0, "loaded", 1, 0), ("A", "2024-02-04"): (1, 0, "loaded", 1, 0),
        ("A", "2024-02-30"): (1, 1, "refused", 0, 0), ("a", None): (1, 0, "skipped", 0, 0)}
    stored = open_warehouse(spark, root).read("reviews").collect()
    assert sorted((r.review_id, r.bank_id, r.review_date) for r in stored) == [("a", 1, None), ("c", 1, dt.date(2024, 2, 4))]


def test_recreated_tables_refuse_nulls(spark, root):
    WP.star_schema_create(spark, data_dir("sf0.001"), root)
    bad = spark.createDataFrame([(None, "no id")], "bank_id long, bank_name string").selectExpr("*", "'x' AS app_name", "NULL AS created_at")
    with pytest.raises(Exception, match="bank_id must not be null"):
        W.append_rows(spark, root, "banks", bad)


def test_local_session_on_a_plain_installation(tmp_path):
    code = "from revlens.session import local_session, new_run_dir\ns = local_session(2)\ns.range(3).write.parquet(new_run_dir(s, 'x'))\nprint('works')"
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    env.pop("PYSPARK_SUBMIT_ARGS", None)
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert "works" in done.stdout, done.stderr[-2000:]
