"""Warehouse queries: conforming and validating batches, loading, and verification."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import reports as R
from revlens.operators import warehouse as W
from revlens.plans.common import cleaned, scored, table
from revlens.session import local_path, new_run_dir
from revlens.sources import jdbc
from revlens.sources.versions import REQUIRED, Snapshot, open_warehouse
from revlens.plans.expected_sql import CLEANED_CTE, LATEST_RECORD_CTE, SCORED_CTE, WS, strip_sql

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.conform_schema(table(spark, base_dir, "review_rows"))


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.constraint_violations(table(spark, base_dir, "review_rows"), table(spark, base_dir, "bank_apps"))


def dimension_lookup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bank ids of incoming rows; rejected (unmatched) rows are written with their bank value."""
    out = out_dir or new_run_dir(spark, "dimension_lookup")
    looked = W.dimension_lookup(table(spark, base_dir, "review_rows"), table(spark, base_dir, "bank_apps"))
    looked.where(~F.col("matched")).select("ingest_seq", "bank").write.parquet(f"{out}/rejected")
    return looked


def dimension_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append banks named in incoming rows that the warehouse's dimension lacks; return the dimension.

    The dimension is created from the known banks if ``out_dir`` has none, so the job can be repeated.
    """
    out = out_dir or new_run_dir(spark, "dimension_upsert")
    banks = table(spark, base_dir, "bank_apps").select("bank_id", "bank_name", "app_name")
    open_warehouse(spark, out).create_absent(banks=banks)
    new = W.new_dimension_rows(W.read_banks(spark, out), table(spark, base_dir, "review_rows")).checkpoint(eager=True)
    W.append_rows(spark, out, "banks", new)
    return W.read_banks(spark, out)


def _seeded(spark: SparkSession, base_dir: str, root: str) -> Snapshot:
    """The warehouse at ``root``, created from the stored reviews and known banks if absent."""
    return W.create_tables(spark, root, table(spark, base_dir, "bank_apps"), table(spark, base_dir, "stored_reviews"))


def fact_insert_new(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per incoming id, inserted or conflict; valid first copies are appended to the fact table.

    The fact table is created from the stored reviews if ``out_dir`` has none, so the job can be repeated.
    """
    out = out_dir or new_run_dir(spark, "fact_insert")
    _seeded(spark, base_dir, out)
    return W.insert_new_rows(spark, out, table(spark, base_dir, "review_rows"), table(spark, base_dir, "bank_apps"))


def star_schema_create(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop the warehouse's tables and create both anew, with the banks alone; returns their columns and row counts.

    A given ``out_dir`` may hold tables, none, or what a killed run left.
    """
    root = out_dir or new_run_dir(spark, "star_schema")
    stored = table(spark, base_dir, "stored_reviews")
    new = W.recreate_tables(_seeded(spark, base_dir, root), table(spark, base_dir, "bank_apps"), stored)
    parts = []
    for name in ("banks", "reviews"):
        rows = new.read(name)
        columns = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                                     F.lit(f.dataType.simpleString().replace("timestamp_ntz", "timestamp")).alias("data_type"),
                                     F.lit(f.metadata == REQUIRED).alias("required")) for i, f in enumerate(rows.schema, 1)))
        parts.append(rows.agg(F.count("*").alias("table_rows")).select(F.lit(name).alias("table_name"), "table_rows", F.explode(columns).alias("c"))
                     .select("table_name", "c.*", "table_rows"))
    return parts[0].union(parts[1])


def warehouse_merge_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert new and replace edited reviews of the fact table from landed store records; returns the table with each row's action.

    The number of rows inserted, updated and kept goes to a report folder of the run.
    """
    root = out_dir or new_run_dir(spark, "warehouse_merge")
    snapshot = _seeded(spark, base_dir, root)
    merged = W.merge_records(snapshot.read("reviews"), table(spark, base_dir, "app_reviews"), table(spark, base_dir, "bank_apps"))
    rows, counts = W.replace_fact(snapshot, merged, "action")
    _write_counts(spark, root, "merge", {action: counts.get(action, 0) for action in ("inserted", "updated", "kept")})
    return rows.drop("created_at")


def warehouse_relabel_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Derive sentiment and theme of every stored review anew and replace the fact table; returns it with what changed."""
    root = out_dir or new_run_dir(spark, "warehouse_relabel")
    snapshot = _seeded(spark, base_dir, root)
    relabelled = W.relabel(snapshot.read("reviews"), table(spark, base_dir, "review_scores"), table(spark, base_dir, "theme_rules"))
    rows, counts = W.replace_fact(snapshot, relabelled, "changed")
    _write_counts(spark, root, "relabel", {"changed": counts.get(True, 0), "unchanged": counts.get(False, 0)})
    return rows.drop("created_at")


def all_or_nothing_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load incoming reviews in daily batches per bank, each as a whole or not at all; returns and writes the batch report."""
    root = out_dir or new_run_dir(spark, "batch_load")
    report = W.load_batches(_seeded(spark, base_dir, root), table(spark, base_dir, "review_rows"), table(spark, base_dir, "bank_apps"))
    path = f"{root}/reports/batches/run={uuid.uuid4().hex}"
    report.write.parquet(path)
    return spark.read.parquet(path)


def _write_counts(spark: SparkSession, root: str, job: str, counts: dict[str, int]) -> None:
    row = spark.range(1).select(*(F.lit(n).cast("long").alias(name) for name, n in counts.items()))
    row.write.parquet(f"{root}/reports/{job}/run={uuid.uuid4().hex}")


def rejected_bank_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.rejected_bank_names(table(spark, base_dir, "review_rows"), table(spark, base_dir, "bank_apps"))


def stored_vs_incoming_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.incoming_changes(cleaned(spark, base_dir), table(spark, base_dir, "stored_reviews"))


def jdbc_exchange(spark: SparkSession, base_dir: str, url: str | None = None) -> DataFrame:
    """Write the stored fact rows to a database table over JDBC and read them back.

    Without ``url`` the rows go to an embedded Derby database in a fresh folder,
    which only this Spark process can open.
    """
    driver, mode = None, "errorifexists"
    if url is None:
        url = f"jdbc:derby:{local_path(new_run_dir(spark, 'jdbc'))}/db;create=true"
        driver, mode = DERBY_DRIVER, "overwrite"
    stored = table(spark, base_dir, "stored_reviews")
    jdbc.write_table(stored, url, "reviews", driver=driver, mode=mode)
    lower, upper = stored.agg(F.min("bank_id"), F.max("bank_id")).first()
    back = jdbc.read_table(spark, url, "reviews", driver=driver, partition_column="bank_id", lower=lower, upper=upper)
    return back.select(
        F.col("review_id"), F.col("bank_id").cast("long"), F.col("review_text"), F.col("rating").cast("int"),
        F.col("review_date").cast("date"), F.col("sentiment_label"),
        F.col("sentiment_score").cast("decimal(5,4)"), F.col("identified_theme"), F.col("source"),
        F.col("created_at").cast("timestamp_ntz"))


def warehouse_load(spark: SparkSession, base_dir: str, root: str) -> W.LoadResult:
    return W.load_reviews(spark, root, scored(spark, base_dir), table(spark, base_dir, "theme_rules"),
                          table(spark, base_dir, "bank_apps"), table(spark, base_dir, "stored_reviews"),
                          run_id=uuid.uuid4().hex)


def _write_reports(result: W.LoadResult, root: str) -> None:
    for name, df in result.verification.items():
        df.coalesce(1).write.parquet(f"{root}/verification/run={result.run_id}/{name}")


def warehouse_load_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load scored, themed reviews into a warehouse folder; return the fact table."""
    root = out_dir or new_run_dir(spark, "warehouse")
    result = warehouse_load(spark, base_dir, root)
    _write_reports(result, root)
    return result.fact


def warehouse_load_rerun(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load twice into the same warehouse; the second run must insert nothing."""
    root = out_dir or new_run_dir(spark, "warehouse_rerun")
    _write_reports(warehouse_load(spark, base_dir, root), root)
    second = warehouse_load(spark, base_dir, root)
    _write_reports(second, root)
    if second.inserted:
        raise RuntimeError(f"rerun inserted {second.inserted} rows")
    return second.fact


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "stored_reviews")


def review_count_by_bank(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.review_count_by_bank(table(spark, base_dir, "bank_apps"), _stored(spark, base_dir))


def avg_rating_by_bank(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.avg_rating_by_bank(table(spark, base_dir, "bank_apps"), _stored(spark, base_dir))


def sentiment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.sentiment_distribution(_stored(spark, base_dir))


def sentiment_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.sentiment_by_group(_stored(spark, base_dir))


def polarity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.polarity_totals(_stored(spark, base_dir))


def theme_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.theme_distribution(_stored(spark, base_dir))


def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.null_audit(_stored(spark, base_dir))


def top_themes(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_themes(_stored(spark, base_dir))


def rating_sentiment_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rating_sentiment_crosstab(_stored(spark, base_dir))


def theme_sentiment_by_bank(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.theme_sentiment_by_bank(table(spark, base_dir, "bank_apps"), _stored(spark, base_dir))


# ---------------------------------------------------------------- DuckDB statements of the same results

CONFORM_SCHEMA_SQL = """
SELECT ingest_seq, review_id, bank AS bank_name, review AS review_text, CAST(rating AS INTEGER) AS rating,
       TRY_CAST(substr(date, 1, 10) AS DATE) AS review_date, 'NEUTRAL' AS sentiment_label,
       0.5 AS sentiment_score, 'Other' AS identified_theme, 'Google Play' AS source
FROM review_rows"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH rep AS (SELECT review_id FROM review_rows WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1),
r AS (SELECT x.*, rep.review_id IS NOT NULL AS repeated,
             EXISTS (SELECT 1 FROM bank_apps b WHERE b.bank_name = x.bank) AS known
      FROM review_rows x LEFT JOIN rep ON x.review_id = rep.review_id)
SELECT ingest_seq, 'review_id_null' AS rule FROM r WHERE review_id IS NULL
UNION ALL SELECT ingest_seq, 'review_id_repeated' FROM r WHERE repeated
UNION ALL SELECT ingest_seq, 'review_id_length' FROM r WHERE length(review_id) > 100
UNION ALL SELECT ingest_seq, 'review_text_null' FROM r WHERE review IS NULL
UNION ALL SELECT ingest_seq, 'rating_range' FROM r WHERE rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5)
UNION ALL SELECT ingest_seq, 'bank_unknown' FROM r WHERE NOT known
UNION ALL SELECT ingest_seq, 'source_length' FROM r WHERE length(source) > 50"""

DIMENSION_LOOKUP_SQL = """
SELECT r.ingest_seq, r.bank, b.bank_id, b.bank_id IS NOT NULL AS matched
FROM review_rows r LEFT JOIN bank_apps b ON r.bank = b.bank_name"""

DIMENSION_UPSERT_SQL = """
WITH cand AS (SELECT bank AS bank_name, min(ingest_seq) AS f FROM review_rows
              WHERE bank IS NOT NULL AND bank NOT IN (SELECT bank_name FROM bank_apps) GROUP BY bank)
SELECT bank_id, bank_name, app_name FROM bank_apps
UNION ALL
SELECT (SELECT max(bank_id) FROM bank_apps) + row_number() OVER (ORDER BY f, bank_name), bank_name, NULL FROM cand"""

FACT_INSERT_NEW_SQL = """
SELECT review_id, min(ingest_seq) AS chosen_seq,
       CASE WHEN review_id IN (SELECT review_id FROM stored_reviews) THEN 'conflict' ELSE 'inserted' END AS outcome
FROM review_rows WHERE review_id IS NOT NULL GROUP BY review_id"""

STAR_SCHEMA_CREATE_SQL = """
WITH b AS (SELECT count(DISTINCT bank_name) AS n FROM bank_apps),
kinds AS (SELECT column_name AS c, CASE WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' WHEN column_type = 'VARCHAR' THEN 'string'
                 WHEN column_type = 'INTEGER' THEN 'int' ELSE lower(column_type) END AS t
          FROM (DESCRIBE stored_reviews) UNION
          SELECT column_name, CASE WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' WHEN column_type = 'VARCHAR' THEN 'string' ELSE lower(column_type) END
          FROM (DESCRIBE bank_apps)),
cols AS (SELECT 'banks' AS table_name, unnest(['bank_id', 'bank_name', 'app_name', 'created_at']) AS c, unnest([1, 2, 3, 4]) AS position
         UNION ALL SELECT 'reviews', unnest(['review_id', 'bank_id', 'review_text', 'rating', 'review_date', 'sentiment_label', 'sentiment_score',
                                             'identified_theme', 'source', 'created_at']), unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10]))
SELECT table_name, position, c AS column_name, t AS data_type,
       (table_name = 'banks' AND c IN ('bank_id', 'bank_name')) OR (table_name = 'reviews' AND c IN ('review_id', 'review_text')) AS required,
       CASE table_name WHEN 'banks' THEN b.n ELSE 0 END AS table_rows
FROM cols JOIN kinds USING (c), b"""

WAREHOUSE_MERGE_JOB_SQL = f"""
WITH {LATEST_RECORD_CTE},
new AS (SELECT r.review_id, b.bank_id, {strip_sql('r.content')} AS review_text, r.score AS rating, CAST(r.at AS DATE) AS review_date,
               'NEUTRAL' AS sentiment_label, CAST(0.5 AS DECIMAL(5,4)) AS sentiment_score, 'Other' AS identified_theme, 'Google Play' AS source
        FROM latest_record r JOIN bank_apps b ON r.app_id = b.app_id WHERE r.content IS NOT NULL AND coalesce(r.score, 1) BETWEEN 1 AND 5),
replaced AS (SELECT s.review_id FROM stored_reviews s JOIN new USING (review_id) WHERE s.review_date IS NULL OR s.review_date < new.review_date)
SELECT review_id, bank_id, review_text, rating, review_date, sentiment_label, sentiment_score, identified_theme, source, 'kept' AS action
FROM stored_reviews WHERE review_id NOT IN (FROM replaced)
UNION ALL
SELECT *, CASE WHEN review_id IN (FROM replaced) THEN 'updated' ELSE 'inserted' END FROM new
WHERE review_id IN (FROM replaced) OR review_id NOT IN (SELECT review_id FROM stored_reviews)"""

WAREHOUSE_RELABEL_JOB_SQL = """
WITH s AS (SELECT review_id, logits[1] AS l0, logits[2] AS l1, 1 / (1 + exp(-abs(logits[2] - logits[1]))) AS p FROM review_scores
           WHERE review_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY scored_at DESC, score_id DESC) = 1),
n AS (SELECT f.*, coalesce(CASE WHEN p < 0.6 THEN 'NEUTRAL' WHEN l1 > l0 THEN 'POSITIVE' WHEN p IS NOT NULL THEN 'NEGATIVE' END, sentiment_label) AS label,
             coalesce(CAST(round(p, 4) AS DECIMAL(5,4)), sentiment_score) AS score,
             coalesce((SELECT t.theme FROM theme_rules t WHERE len(list_filter(t.keywords, lambda k: contains(lower(f.review_text), k))) > 0
                       ORDER BY t.theme_rank LIMIT 1), 'Other') AS theme
      FROM stored_reviews f LEFT JOIN s USING (review_id))
SELECT review_id, bank_id, review_text, rating, review_date, label AS sentiment_label, score AS sentiment_score, theme AS identified_theme, source,
       label IS DISTINCT FROM sentiment_label OR score IS DISTINCT FROM sentiment_score OR theme IS DISTINCT FROM identified_theme AS changed
FROM n"""

ALL_OR_NOTHING_LOAD_SQL = """
WITH r AS (SELECT *, substr(date, 1, 10) AS day, bank IN (SELECT bank_name FROM bank_apps) AS known FROM review_rows),
b AS (SELECT bank, day, count(*) AS n_rows, coalesce(bool_or(known), false) AS known, count(*) FILTER (WHERE review_id IS NULL OR length(review_id) > 100
          OR review IS NULL OR (rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5))
          OR (day IS NOT NULL AND (TRY_CAST(day AS DATE) IS NULL OR NOT regexp_full_match(day, '\\d{4}-\\d{2}-\\d{2}')))) AS bad_rows
      FROM r GROUP BY bank, day),
o AS (SELECT bank, day, n_rows, bad_rows, CASE WHEN NOT known THEN 'skipped' WHEN bad_rows > 0 THEN 'refused' ELSE 'loaded' END AS outcome FROM b),
l AS (SELECT r.* FROM r JOIN o ON r.bank = o.bank AND r.day IS NOT DISTINCT FROM o.day WHERE outcome = 'loaded'),
i AS (SELECT bank, day, count(*) AS n FROM l WHERE ingest_seq IN (SELECT min(ingest_seq) FROM l GROUP BY review_id)
        AND review_id NOT IN (SELECT review_id FROM stored_reviews) GROUP BY bank, day)
SELECT o.*, coalesce(i.n, 0) AS inserted, CASE WHEN outcome = 'loaded' THEN n_rows - coalesce(i.n, 0) ELSE 0 END AS conflicting
FROM o LEFT JOIN i ON o.bank = i.bank AND o.day IS NOT DISTINCT FROM i.day"""

REJECTED_BANK_NAMES_SQL = f"""
WITH c AS (SELECT bank, count(*) AS n FROM review_rows GROUP BY bank),
norm AS (SELECT lower(regexp_replace(bank_name, '^[{WS}]+|[{WS}]+$', '', 'g')) AS k, min(bank_name) AS candidate
         FROM bank_apps GROUP BY k)
SELECT c.bank, c.n, norm.candidate FROM c
LEFT JOIN norm ON lower(regexp_replace(c.bank, '^[{WS}]+|[{WS}]+$', '', 'g')) = norm.k
WHERE c.bank IS NULL OR c.bank NOT IN (SELECT bank_name FROM bank_apps)"""

STORED_VS_INCOMING_CHANGES_SQL = f"""WITH {CLEANED_CTE}
SELECT c.review_id, c.review IS DISTINCT FROM s.review_text AS text_changed,
       c.rating IS DISTINCT FROM s.rating AS rating_changed
FROM cleaned c JOIN stored_reviews s ON c.review_id = s.review_id"""

JDBC_EXCHANGE_SQL = "SELECT * FROM stored_reviews"

_LOADED = f"""WITH {SCORED_CTE},
themed AS (SELECT s.*, coalesce((SELECT t.theme FROM theme_rules t
    WHERE length(s.review) > 0 AND len(list_filter(t.keywords, lambda k: contains(lower(s.review), k))) > 0
    ORDER BY t.theme_rank LIMIT 1), 'Other') AS identified_theme FROM scored s),
batch AS (SELECT t.review_id, b.bank_id, t.review AS review_text, t.rating, t.date AS review_date,
                 t.sentiment_label, CAST(round(t.sentiment_score, 4) AS DECIMAL(5,4)) AS sentiment_score,
                 t.identified_theme, t.source
          FROM themed t JOIN bank_apps b ON t.bank = b.bank_name
          WHERE t.review_id IS NOT NULL AND t.rating BETWEEN 1 AND 5 AND length(t.identified_theme) <= 100)
SELECT review_id, bank_id, review_text, rating, review_date, sentiment_label, sentiment_score,
       identified_theme, source FROM stored_reviews
UNION ALL
SELECT * FROM batch WHERE review_id NOT IN (SELECT review_id FROM stored_reviews)"""

WAREHOUSE_LOAD_JOB_SQL = _LOADED
WAREHOUSE_LOAD_RERUN_SQL = _LOADED

REVIEW_COUNT_BY_BANK_SQL = """
SELECT b.bank_name, count(s.review_id) AS review_count
FROM bank_apps b LEFT JOIN stored_reviews s ON s.bank_id = b.bank_id GROUP BY b.bank_name ORDER BY b.bank_name"""

AVG_RATING_BY_BANK_SQL = """
SELECT b.bank_name, count(*) AS n_ratings,
       CAST(round(CAST(sum(s.rating) AS DECIMAL(38,10)) / count(*), 2) AS DECIMAL(10,2)) AS avg_rating
FROM stored_reviews s JOIN bank_apps b ON s.bank_id = b.bank_id WHERE s.rating IS NOT NULL
GROUP BY b.bank_name ORDER BY avg_rating DESC, b.bank_name"""

SENTIMENT_DISTRIBUTION_SQL = """
SELECT sentiment_label, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM stored_reviews GROUP BY sentiment_label ORDER BY n DESC, sentiment_label NULLS LAST"""

SENTIMENT_BY_GROUP_SQL = """
WITH b AS (SELECT bank_id, count(*) AS total FROM stored_reviews WHERE bank_id IS NOT NULL GROUP BY bank_id),
l AS (SELECT unnest(['POSITIVE', 'NEUTRAL', 'NEGATIVE']) AS sentiment_label)
SELECT b.bank_id, l.sentiment_label,
       (SELECT count(*) FROM stored_reviews s WHERE s.bank_id = b.bank_id AND s.sentiment_label = l.sentiment_label) AS n,
       100.0 * (SELECT count(*) FROM stored_reviews s WHERE s.bank_id = b.bank_id
                AND s.sentiment_label = l.sentiment_label) / b.total AS percent
FROM b, l"""

POLARITY_TOTALS_SQL = """
SELECT bank_id, count(*) AS total, count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') AS negative
FROM stored_reviews WHERE bank_id IS NOT NULL GROUP BY bank_id"""

THEME_DISTRIBUTION_SQL = """
SELECT identified_theme, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM stored_reviews GROUP BY identified_theme ORDER BY n DESC, identified_theme NULLS LAST"""

NULL_AUDIT_SQL = """
SELECT count(*) AS total_reviews,
       sum(CASE WHEN review_text IS NULL THEN 1 ELSE 0 END) AS null_review_text,
       sum(CASE WHEN rating IS NULL THEN 1 ELSE 0 END) AS null_rating,
       sum(CASE WHEN sentiment_label IS NULL THEN 1 ELSE 0 END) AS null_sentiment,
       sum(CASE WHEN bank_id IS NULL THEN 1 ELSE 0 END) AS null_bank_id
FROM stored_reviews"""

TOP_THEMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, identified_theme) AS INTEGER) AS rank, identified_theme,
       count(*) AS n
FROM stored_reviews WHERE identified_theme IS NOT NULL GROUP BY identified_theme
ORDER BY rank LIMIT 5"""

RATING_SENTIMENT_CROSSTAB_SQL = """
SELECT rating, sentiment_label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY rating) AS share
FROM stored_reviews GROUP BY rating, sentiment_label"""

THEME_SENTIMENT_BY_BANK_SQL = """
SELECT b.bank_name, s.identified_theme, count(*) AS n,
       count(*) FILTER (WHERE s.sentiment_label = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE s.sentiment_label = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE s.sentiment_label = 'NEGATIVE') / count(*) AS negative_share
FROM stored_reviews s JOIN bank_apps b ON s.bank_id = b.bank_id GROUP BY b.bank_name, s.identified_theme"""
