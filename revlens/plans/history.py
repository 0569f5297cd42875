"""Queries over the versions of landed reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import history as H
from revlens.operators.near_copies import near_copies
from revlens.operators.replies import suggested_replies
from revlens.plans.common import table
from revlens.plans.expected_sql import LATEST_RECORD_CTE, STOP_LIST_CTE, content_tokens_sql
from revlens.session import new_run_dir
from revlens.sources.versions import open_warehouse


def review_version_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write or extend the version history of landed reviews, and return it."""
    out = open_warehouse(spark, out_dir or new_run_dir(spark, "review_history"))
    records = table(spark, base_dir, "app_reviews")
    history = H.extend_history(out.read("history"), records) if out.holds("history") else H.version_history(records)
    return out.replace(history=history).read("history").select(*H.HISTORY)


def star_change_after_reply(spark: SparkSession, base_dir: str) -> DataFrame:
    """How reviewers change their stars after a developer reply and without one."""
    records = table(spark, base_dir, "app_reviews")
    return H.star_changes(H.version_history(records), records.select("review_id", "replied_at"))


def complaint_spike_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which an app got far more low ratings than in the four weeks before."""
    return H.complaint_spikes(table(spark, base_dir, "app_reviews"))


def complaint_word_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that became markedly more common in an app's complaints than in the three months before."""
    return H.word_surges(table(spark, base_dir, "app_reviews"), table(spark, base_dir, "stop_words"))


def helpful_reviews_per_app(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The reviews of each app that other users found most helpful."""
    return H.most_helpful(table(spark, base_dir, "app_reviews"), n)


def near_copied_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews that nearly repeat an older review's words, a sign of bought or automated ones."""
    return near_copies(table(spark, base_dir, "app_reviews"))


def reply_suggestion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each unanswered complaint, the reply that the most similar answered review of the same app got."""
    return suggested_replies(table(spark, base_dir, "app_reviews"))


# ---------------------------------------------------------------- DuckDB statements of the same results

_VERSIONS = """v AS (SELECT * FROM app_reviews QUALIFY row_number() OVER (PARTITION BY review_id, "at"
    ORDER BY fetched_at DESC, content IS NULL, content, app_id, score NULLS LAST) = 1),
h AS (SELECT review_id, CAST(row_number() OVER w AS INTEGER) AS version, app_id, content, score, "at" AS valid_from, lead("at") OVER w AS valid_to,
             lead(score) OVER w AS next_score
      FROM v WINDOW w AS (PARTITION BY review_id ORDER BY "at"))"""

REVIEW_VERSION_HISTORY_SQL = f"""WITH {_VERSIONS}
SELECT review_id, version, app_id, content, score, valid_from, valid_to, valid_to IS NULL AS is_current FROM h"""

STAR_CHANGE_AFTER_REPLY_SQL = f"""WITH {_VERSIONS},
e AS (SELECT app_id, next_score - score AS change, EXISTS (SELECT 1 FROM app_reviews a WHERE a.review_id = h.review_id
             AND a.replied_at >= valid_from AND a.replied_at < valid_to) AS replied
      FROM h WHERE score IS NOT NULL AND next_score IS NOT NULL)
SELECT app_id, replied, count(*) AS edits, avg(change) AS mean_change, count(*) FILTER (WHERE change > 0) AS raised FROM e GROUP BY app_id, replied"""

COMPLAINT_SPIKE_DAYS_SQL = f"""WITH {LATEST_RECORD_CTE},
r AS (SELECT app_id, CAST("at" AS DATE) AS day, score FROM latest_record),
d AS (SELECT app_id, day, count(*) AS low FROM r WHERE score <= 2 GROUP BY app_id, day),
b AS (SELECT d.*, CASE WHEN day - (SELECT min(day) FROM r WHERE r.app_id = d.app_id) >= 28 THEN
             (SELECT count(*) FROM r WHERE r.app_id = d.app_id AND score <= 2 AND r.day >= d.day - 28 AND r.day < d.day) / 28 END AS baseline FROM d)
SELECT *, coalesce(low > baseline + 3 * sqrt(baseline), false) AS spike FROM b"""

HELPFUL_REVIEWS_PER_APP_SQL = """
WITH l AS (SELECT * FROM app_reviews QUALIFY row_number() OVER (PARTITION BY review_id
               ORDER BY "at" DESC, fetched_at DESC, content IS NULL, content, thumbs_up_count DESC, app_id, score NULLS LAST) = 1)
SELECT app_id, CAST(row_number() OVER (PARTITION BY app_id ORDER BY thumbs_up_count DESC, "at" DESC, review_id) AS INTEGER) AS rank,
       review_id, thumbs_up_count, "at", score, content
FROM l QUALIFY rank <= 10"""

COMPLAINT_WORD_SURGES_SQL = f"""WITH {LATEST_RECORD_CTE}, {STOP_LIST_CTE},
low AS (SELECT app_id, CAST(date_trunc('month', "at") AS DATE) AS month, list_distinct({content_tokens_sql('content')}) AS words
        FROM latest_record, stop_list WHERE score <= 2),
t AS (SELECT app_id, month, count(*) AS n FROM low GROUP BY ALL),
w AS (SELECT app_id, month, word, count(*) AS k FROM (SELECT app_id, month, unnest(words) AS word FROM low) GROUP BY ALL),
c AS (SELECT w.*, t.n,
        (SELECT coalesce(sum(o.n), 0) FROM t o WHERE o.app_id = w.app_id AND o.month < w.month AND o.month >= w.month - INTERVAL 3 MONTH) AS n0,
        (SELECT coalesce(sum(o.k), 0) FROM w o WHERE o.app_id = w.app_id AND o.word = w.word AND o.month < w.month AND o.month >= w.month - INTERVAL 3 MONTH) AS k0
      FROM w JOIN t USING (app_id, month) WHERE k >= 3),
s AS (SELECT *, (k + k0) / (n + n0) AS p FROM c WHERE n0 > 0 AND k + k0 < n + n0)
SELECT * FROM (SELECT app_id, month, word, k AS complaints, CAST(k0 AS BIGINT) AS earlier,
                      round((k / n - k0 / n0) / sqrt(p * (1 - p) * (1 / n + 1 / n0)), 6) AS z FROM s) WHERE z >= 3"""
