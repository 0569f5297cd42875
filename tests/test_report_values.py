"""Values of reports and learned themes, checked against plain computations over the same rows."""

from __future__ import annotations

from collections import defaultdict
from math import ceil

import pytest

from revlens.plans import cleaning, keywords, sentiment, themes
from revlens.plans.common import cleaned, cleaned_tokens
from revlens.session import new_run_dir
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_length_quantiles_stay_within_one_percent_of_rank(spark, base):
    lengths = defaultdict(list)
    for r in cleaned(spark, base).where("bank is not null").select("bank", "review").collect():
        lengths[r.bank].append(len(r.review))
    got = {r.bank: r for r in cleaning.review_length_quantiles(spark, base).collect()}
    assert got.keys() == lengths.keys()
    for bank, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[bank].n == n
        for q, value in zip((0.5, 0.9, 0.99), (got[bank].p50, got[bank].p90, got[bank].p99)):
            first, last = values.index(value) + 1, n - values[::-1].index(value)
            assert first - 0.01 * n <= ceil(q * n) <= last + 0.01 * n


def test_distinct_tokens_stay_within_five_percent(spark, base):
    tokens, rows = defaultdict(set), defaultdict(int)
    for r in cleaned_tokens(spark, base).where("bank is not null").select("bank", "tokens").collect():
        tokens[r.bank].update(r.tokens)
        rows[r.bank] += 1
    got = {r.bank: r for r in cleaning.approx_distinct_terms_by_bank(spark, base).collect()}
    assert {b: r.exact_rows for b, r in got.items()} == rows
    assert all(abs(got[b].distinct_tokens - len(t)) <= 0.05 * len(t) for b, t in tokens.items())


def test_learned_themes_hold_each_keyword_once(spark, base):
    ranked = {r.term for r in themes.corpus_keywords(spark, base).collect()}
    learned = themes.theme_fit(spark, base).collect()
    members = [k for r in learned for k in r.keywords]
    assert len(learned) <= 5 and len(members) == len(set(members)) and set(members) == ranked
    by_bank = defaultdict(list)
    for r in themes.themes_by_group(spark, base).collect():
        by_bank[r.bank] += r.keywords
    assert by_bank and all(len(k) == len(set(k)) <= 25 for k in by_bank.values())
    reviews = {r.bank: r["count"] for r in cleaned(spark, base).groupBy("bank").count().collect()}
    assert all(reviews[bank] >= 20 for bank in by_bank)


def test_written_keyword_report_keeps_its_limits(spark, base):
    counts = {r.bank: r["count"] for r in cleaned(spark, base).where("bank is not null").groupBy("bank").count().collect()}
    ranked = defaultdict(list)
    for r in keywords.tfidf_keywords_by_group(spark, base).orderBy("bank", "rank").collect():
        ranked[r.bank].append(r.term)
    report = themes.keyword_report_job(spark, base).collect()
    assert {r.bank: r.reviews for r in report} == counts
    for r in report:
        assert [k.term for k in r.keywords] == ranked[r.bank][:10]
        assert len(r.likes) <= 8 and len(r.complaints) <= 8 and all(len(t.keywords) <= 5 for t in r.themes)
        assert (not r.likes or r.positive) and (not r.complaints or r.negative)


def test_scoring_job_takes_a_python_model_and_reports_agree(spark, base):
    def length_model():
        # A made-up model: long texts are negative.
        return lambda texts: [(len(t) / 50, 1.0) for t in texts]

    out = new_run_dir(spark, "test_scoring")
    rows = sentiment.sentiment_scoring_job(spark, base, out, length_model).select("review", "sentiment_label").collect()
    want = defaultdict(int)
    for r in rows:
        margin = 1.0 - len(r.review) / 50
        label = "NEUTRAL" if abs(margin) < 0.4054651 else "POSITIVE" if margin > 0 else "NEGATIVE"
        assert r.sentiment_label == label
        want[label] += 1
    written = spark.read.parquet(f"{out}/report/label_distribution").collect()
    assert {r.sentiment_label: r[1] for r in written} == want


def test_discovered_themes_agree_with_the_written_distribution(spark, base):
    out = new_run_dir(spark, "test_discovery")
    themed = themes.theme_discovery_job(spark, base, out)
    want = {r.identified_theme: r["count"] for r in themed.groupBy("identified_theme").count().collect()}
    assert {r.identified_theme: r[1] for r in spark.read.parquet(f"{out}/report/theme_distribution").collect()} == want
    names = {r.theme for r in spark.read.parquet(f"{out}/themes").collect()}
    assert set(want) <= names | {"Other"} and themed.count() == cleaned(spark, base).count()
