"""Loading reviews into the star schema: conforming, validating and inserting.

The warehouse is two Parquet tables under one folder: ``banks`` (dimension)
and ``reviews`` (fact, keyed by review_id). Loads are insert-if-absent: new
rows are found with an anti join against the fact table, materialised with a
reliable checkpoint, then appended, so a rerun after a complete or partial run
inserts exactly the rows still missing and nothing twice. Jobs that change or
remove stored rows write a new version of the table and switch to it at the end.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import strip_whitespace
from revlens.operators.cleaning import parse_review_date
from revlens.functions.sentiment import sentiment_label, sentiment_score
from revlens.operators.landing import SOURCE_NAME, dense_index, latest_records
from revlens.operators.reports import (avg_rating_by_bank, null_audit, review_count_by_bank,
                                       sentiment_distribution, top_themes)
from revlens.operators.scoring import latest_logits
from revlens.operators.themes import assign_themes
from revlens.session import checkpoint_root
from revlens.sources.versions import Snapshot, fit, open_warehouse, require

log = logging.getLogger(__name__)

BANK_ALIASES = ("bank", "bank_name", "source_bank")
TEXT_ALIASES = ("review", "review_text")
DATE_ALIASES = ("date", "review_date")
FACT_COLUMNS = ("review_id", "bank_id", "review_text", "rating", "review_date", "sentiment_label",
                "sentiment_score", "identified_theme", "source")
MAX_ID_LENGTH = 100
MAX_SOURCE_LENGTH = 50
MAX_THEME_LENGTH = 100


def _first_present(df: DataFrame, names: tuple[str, ...]) -> str | None:
    return next((n for n in names if n in df.columns), None)


def conform_schema(batch: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """Map a review batch onto the fact columns, resolving aliases.

    Defaults replace absent columns only; a null cell in a present column stays
    null. A batch without any bank column cannot be loaded.
    """
    bank = _first_present(batch, BANK_ALIASES)
    if bank is None:
        raise ValueError(f"batch has none of the bank columns {BANK_ALIASES}")
    text = _first_present(batch, TEXT_ALIASES)
    date = _first_present(batch, DATE_ALIASES)
    if "review_id" not in batch.columns:
        batch = dense_index(batch, [F.asc(order)], "_row")
        review_id = F.concat(F.lit("review_"), F.col("_row").cast("string"))
    else:
        review_id = F.col("review_id")

    def present(name: str, default: Column) -> Column:
        return F.col(name) if name in batch.columns else default

    date_col = F.lit(None).cast("date")
    if date is not None:
        dtype = batch.schema[date].dataType.simpleString()
        date_col = F.col(date) if dtype == "date" else parse_review_date(F.col(date).cast("string"))
    cols = [F.col(order)] if order in batch.columns else []
    return batch.select(
        *cols,
        review_id.alias("review_id"),
        F.col(bank).alias("bank_name"),
        (F.col(text) if text else F.lit("")).alias("review_text"),
        present("rating", F.lit(None)).cast("int").alias("rating"),
        date_col.alias("review_date"),
        present("sentiment_label", F.lit("NEUTRAL")).cast("string").alias("sentiment_label"),
        present("sentiment_score", F.lit(0.5)).cast("double").alias("sentiment_score"),
        present("identified_theme", F.lit("Other")).cast("string").alias("identified_theme"),
        F.lit(SOURCE_NAME).alias("source"),
    )


def constraint_violations(rows: DataFrame, banks: DataFrame) -> DataFrame:
    """One row per (raw row, broken fact-table rule)."""
    repeated = (rows.where(F.col("review_id").isNotNull()).groupBy("review_id")
                .agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1))
    known = banks.select(F.col("bank_name").alias("bank"), F.lit(True).alias("_known")).distinct()
    checked = (rows.join(repeated, "review_id", "left").join(known, "bank", "left"))
    rating = F.col("rating")
    rules = [
        ("review_id_null", F.col("review_id").isNull()),
        ("review_id_repeated", F.col("_copies").isNotNull()),
        ("review_id_length", F.length("review_id") > MAX_ID_LENGTH),
        ("review_text_null", F.col("review").isNull()),
        ("rating_range", rating.isNotNull() & ~rating.isin(1.0, 2.0, 3.0, 4.0, 5.0)),
        ("bank_unknown", F.col("_known").isNull()),
        ("source_length", F.length("source") > MAX_SOURCE_LENGTH),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return checked.select("ingest_seq", F.explode(broken).alias("rule"))


class ConstraintError(ValueError):
    """A batch breaks the rules of the fact table."""


def require_valid(rows: DataFrame, banks: DataFrame) -> None:
    """Raise :class:`ConstraintError`, with the number of rows per broken rule, if any row breaks one."""
    broken = constraint_violations(rows, banks).groupBy("rule").count().orderBy("rule").collect()
    if broken:
        raise ConstraintError("; ".join(f"{r['rule']}: {r['count']} rows" for r in broken))


def append_valid(rows: DataFrame, banks: DataFrame, path: str) -> int:
    """Append a batch of raw rows to the fact table at ``path``, all or nothing; returns the number of rows.

    Nothing is written if any row breaks a rule or its id is stored already.
    """
    require_valid(rows, banks)
    spark = rows.sparkSession
    checkpoint_root(spark)
    ids = dimension_lookup(rows, banks).select("ingest_seq", "bank_id")
    batch = (conform_schema(rows).join(ids, "ingest_seq")
             .select(*FACT_COLUMNS, F.localtimestamp().cast("timestamp_ntz").alias("created_at")).checkpoint(eager=True))
    stored = spark.read.parquet(path)
    repeated = batch.join(stored.select("review_id"), "review_id", "left_semi").count()
    if repeated:
        raise ConstraintError(f"review_id_stored: {repeated} rows")
    batch.select(*(F.col(f.name).cast(f.dataType) for f in stored.schema)).write.mode("append").parquet(path)
    return batch.count()


def dimension_lookup(rows: DataFrame, banks: DataFrame, bank: str = "bank") -> DataFrame:
    """Bank id of each row by exact, case-sensitive name; unknown or null is unmatched."""
    dim = banks.select(F.col("bank_name").alias(bank), F.col("bank_id"))
    return (rows.join(dim, bank, "left")
            .select("ingest_seq", bank, "bank_id", F.col("bank_id").isNotNull().alias("matched")))


def rejected_bank_names(rows: DataFrame, banks: DataFrame) -> DataFrame:
    """Bank values matching no dimension name, their row count and a likely intended bank."""
    counts = rows.groupBy("bank").agg(F.count(F.lit(1)).alias("n"))
    unmatched = counts.join(banks.select(F.col("bank_name").alias("bank")), "bank", "left_anti")

    def norm(c: str) -> Column:
        return F.lower(strip_whitespace(c))

    cands = (banks.groupBy(norm("bank_name").alias("_norm"))
             .agg(F.min("bank_name").alias("candidate")))
    return (unmatched.join(cands, norm("bank") == F.col("_norm"), "left")
            .select("bank", "n", "candidate"))


def new_dimension_rows(banks: DataFrame, incoming: DataFrame, bank: str = "bank",
                       order: str = "ingest_seq") -> DataFrame:
    """Banks named in ``incoming`` but absent from ``banks``, with ids after the current maximum
    in order of first appearance."""
    max_id = banks.agg(F.max("bank_id")).first()[0] or 0
    cands = (incoming.where(F.col(bank).isNotNull()).groupBy(F.col(bank).alias("bank_name"))
             .agg(F.min(order).alias("_first"))
             .join(banks.select("bank_name"), "bank_name", "left_anti"))
    w = Window.orderBy("_first", "bank_name")
    return cands.select((F.row_number().over(w) + F.lit(max_id)).cast("long").alias("bank_id"),
                        "bank_name", F.lit(None).cast("string").alias("app_name"))


def insert_decisions(rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Per distinct non-null incoming id: the first copy's row and inserted or conflict."""
    chosen = (rows.where(F.col("review_id").isNotNull()).groupBy("review_id")
              .agg(F.min("ingest_seq").alias("chosen_seq")))
    stored = fact.select("review_id", F.lit(True).alias("_stored"))
    return (chosen.join(stored, "review_id", "left")
            .select("review_id", "chosen_seq",
                    F.when(F.col("_stored"), F.lit("conflict")).otherwise(F.lit("inserted")).alias("outcome")))


def incoming_changes(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """For incoming rows already stored: did the text or the rating change?"""
    stored = fact.select("review_id", F.col("review_text"), F.col("rating").alias("_stored_rating"))
    return (clean.join(stored, "review_id")
            .select("review_id",
                    (~F.col("review").eqNullSafe(F.col("review_text"))).alias("text_changed"),
                    (~F.col("rating").eqNullSafe(F.col("_stored_rating"))).alias("rating_changed")))


# ---------------------------------------------------------------- the load job

@dataclass
class LoadResult:
    fact: DataFrame
    inserted: int
    conflicting: int
    rejected: int
    run_id: str = ""
    verification: dict[str, DataFrame] = field(default_factory=dict)


BANK_COLUMNS = ("bank_id", "bank_name", "app_name", "created_at")
REQUIRED_COLUMNS = {"banks": ("bank_id", "bank_name"), "reviews": ("review_id", "review_text")}


def create_tables(spark: SparkSession, root: str, banks: DataFrame, stored: DataFrame) -> Snapshot:
    """Create the dimension and fact tables if absent or left unfinished by a killed run, seeded with existing rows."""
    return open_warehouse(spark, root).create_absent(banks=banks.select(*BANK_COLUMNS), reviews=stored)


def recreate_tables(snapshot: Snapshot, banks: DataFrame, fact_schema: DataFrame) -> Snapshot:
    """Drop the dimension and the fact table, whatever is there, and create both anew.

    The dimension gets one row per bank name of ``banks``, that with the smallest id; the fact table
    has the columns of ``fact_schema`` and no rows. Both appear in one step, and
    later writes refuse nulls in their required columns.
    """
    named = (banks.where("bank_name IS NOT NULL AND bank_id IS NOT NULL").groupBy("bank_name")
             .agg(F.min(F.struct("bank_id", "app_name", "created_at")).alias("bank")).select("bank_name", "bank.*").select(*BANK_COLUMNS))
    return snapshot.replace(banks=require(named.coalesce(1), REQUIRED_COLUMNS["banks"]),
                            reviews=require(fact_schema.limit(0), REQUIRED_COLUMNS["reviews"]))


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).read("reviews")


def read_banks(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).read("banks")


def append_rows(spark: SparkSession, root: str, table: str, rows: DataFrame) -> None:
    """Append rows to the present version of a table, in its types; nulls in its required columns fail the write."""
    snapshot = open_warehouse(spark, root)
    fit(rows, snapshot.read(table).schema).write.mode("append").parquet(snapshot.paths(table)[-1])


def insert_new_rows(spark: SparkSession, root: str, rows: DataFrame, banks: DataFrame) -> DataFrame:
    """Append the first copy of each raw row whose review id the fact table lacks; returns the decision per id.

    Rows that the fact table can't hold, for want of a text, a known bank or a valid rating, are not appended.
    """
    checkpoint_root(spark)
    decisions = insert_decisions(rows, read_fact(spark, root)).checkpoint(eager=True)
    chosen = decisions.where("outcome = 'inserted'").select(F.col("chosen_seq").alias("ingest_seq"))
    first = rows.join(chosen, "ingest_seq", "left_semi")
    broken = constraint_violations(first, banks).select("ingest_seq").distinct()
    ids = dimension_lookup(first, banks).select("ingest_seq", "bank_id")
    new = (conform_schema(first).join(broken, "ingest_seq", "left_anti").join(ids, "ingest_seq")
           .select(*FACT_COLUMNS, F.localtimestamp().alias("created_at")).checkpoint(eager=True))
    append_rows(spark, root, "reviews", new)
    return decisions


def day_batches(rows: DataFrame, banks: DataFrame) -> DataFrame:
    """Raw rows with their ``day`` (the date as written, up to ten characters), and per row whether it is ``bad`` and its bank ``known``.

    A row is bad if the fact table can't hold its id, text or rating, or if its day is no calendar date.
    """
    day = F.substring("date", 1, 10)
    real = day.rlike(r"^\d{4}-\d{2}-\d{2}$") & day.try_cast("date").isNotNull()
    bad = (F.col("review_id").isNull() | (F.length("review_id") > MAX_ID_LENGTH) | F.col("review").isNull()
           | (F.col("rating").isNotNull() & ~F.col("rating").isin(1.0, 2.0, 3.0, 4.0, 5.0)) | (day.isNotNull() & ~real))
    known = banks.select(F.col("bank_name").alias("bank"), "bank_id").where("bank IS NOT NULL").groupBy("bank").agg(F.min("bank_id").alias("bank_id"))
    return rows.join(known, "bank", "left").select("*", day.alias("day"), bad.alias("bad"), F.col("bank_id").isNotNull().alias("known"))


def load_batches(snapshot: Snapshot, rows: DataFrame, banks: DataFrame) -> DataFrame:
    """Load raw rows in batches of one bank and day, each as a whole or not at all; returns what happened to each batch.

    A batch of an unknown bank is skipped, one with a bad row refused. Of the others, the first row of each
    review id that the fact table lacks is inserted. The rows of all loaded batches appear in one step, so a killed run
    stores no part of any.
    """
    checkpoint_root(snapshot.spark)
    checked = day_batches(rows, banks)
    outcome = F.when(~F.col("known"), "skipped").when(F.col("bad_rows") > 0, "refused").otherwise("loaded")
    batches = (checked.groupBy("bank", "day", "known").agg(F.count("*").alias("n_rows"), F.count_if("bad").alias("bad_rows"))
               .select("bank", "day", "n_rows", "bad_rows", outcome.alias("outcome")).checkpoint(eager=True))
    loaded = batches.where("outcome = 'loaded'").select(F.col("bank").alias("_bank"), F.col("day").alias("_day"))
    incoming = checked.join(loaded, (F.col("bank") == F.col("_bank")) & F.col("day").eqNullSafe(F.col("_day")), "left_semi")
    first = incoming.groupBy("review_id").agg(F.min("ingest_seq").alias("ingest_seq"))
    first = first.join(snapshot.read("reviews").select("review_id"), "review_id", "left_anti").select("ingest_seq")
    new = incoming.join(first, "ingest_seq", "left_semi").checkpoint(eager=True)
    inserted = new.groupBy(F.col("bank").alias("_bank"), F.col("day").alias("_day")).agg(F.count("*").alias("inserted"))
    if not new.isEmpty():
        fact = conform_schema(new.drop("bank_id", "day", "bad", "known")).join(new.select("ingest_seq", "bank_id"), "ingest_seq")
        fact = fact.select(*FACT_COLUMNS, F.localtimestamp().alias("created_at"))
        snapshot.append(reviews=fit(fact, snapshot.read("reviews").schema))
    unknown = batches.where("outcome = 'skipped'").agg(F.count_distinct("bank"), F.min("bank"), F.sum("n_rows")).first()
    if unknown[2]:
        log.warning("%d rows of %d unknown banks skipped, %r among them", unknown[2], unknown[0], unknown[1])
    counted = batches.join(inserted, (F.col("bank") == F.col("_bank")) & F.col("day").eqNullSafe(F.col("_day")), "left")
    done = F.coalesce("inserted", F.lit(0))
    return counted.select("bank", "day", "n_rows", "bad_rows", "outcome", done.alias("inserted"),
                          F.when(F.col("outcome") == "loaded", F.col("n_rows") - done).otherwise(0).alias("conflicting"))


# ---------------------------------------------------------------- changing stored rows

def merge_records(fact: DataFrame, records: DataFrame, banks: DataFrame) -> DataFrame:
    """The fact table brought up to date with landed store records, with the ``action`` taken for each row.

    The latest record of each review counts, if it has a text, a score from 1 to 5 or none, and
    an app of the bank dimension. It is inserted if the fact table lacks its review, and replaces a stored row of an earlier
    or no date. All else is kept as it is.
    """
    latest = latest_records(records.select("review_id", "app_id", "content", "score", "at", "fetched_at"))
    valid = latest.where("content IS NOT NULL AND (score IS NULL OR score BETWEEN 1 AND 5)").join(banks.select("app_id", "bank_id"), "app_id")
    fresh = valid.select("review_id", F.struct(
        "review_id", "bank_id", strip_whitespace("content").alias("review_text"), F.col("score").alias("rating"), F.to_date("at").alias("review_date"),
        F.lit("NEUTRAL").alias("sentiment_label"), F.lit(0.5).cast("decimal(5,4)").alias("sentiment_score"), F.lit("Other").alias("identified_theme"),
        F.lit(SOURCE_NAME).alias("source"), F.localtimestamp().alias("created_at")).alias("new"))
    both = fact.select("review_id", F.struct(*FACT_COLUMNS, "created_at").alias("old")).join(fresh, "review_id", "full")
    newer = F.col("old.review_date").isNull() | (F.col("old.review_date") < F.col("new.review_date"))
    action = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNotNull() & newer, "updated").otherwise("kept"))
    both = both.select(action.alias("action"), "old", "new")
    pick = lambda c: F.when(F.col("action") == "kept", F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c)
    return both.select(*map(pick, (*FACT_COLUMNS, "created_at")), "action")


def relabel(fact: DataFrame, scores: DataFrame, theme_rules: DataFrame) -> DataFrame:
    """The fact table with sentiment and theme derived anew, and whether that ``changed`` a row.

    Sentiment comes from a review's latest model output; without one, or if it holds no logits, the stored values stay.
    """
    latest = latest_logits(scores.where("review_id IS NOT NULL"))
    new = {"sentiment_label": F.coalesce(sentiment_label("logits"), F.col("sentiment_label")),
           "sentiment_score": F.coalesce(F.round(sentiment_score("logits"), 4).cast("decimal(5,4)"), F.col("sentiment_score")),
           "identified_theme": F.col("_theme")}
    rows = assign_themes(fact.join(latest, "review_id", "left"), theme_rules, "review_text", "_theme")
    same = [value.eqNullSafe(F.col(name)) for name, value in new.items()]
    return rows.select(*(new[c].alias(c) if c in new else F.col(c) for c in fact.columns), (~(same[0] & same[1] & same[2])).alias("changed"))


def replace_fact(snapshot: Snapshot, rows: DataFrame, flag: str) -> tuple[DataFrame, dict]:
    """Make ``rows``, derived from the fact table, its next version; returns them with the number of rows by ``flag``.

    The rows are materialised first, so the counts and the new version agree. If no row differs, nothing is written.
    """
    checkpoint_root(snapshot.spark)
    rows = rows.checkpoint(eager=True)
    counts = {r[flag]: r["count"] for r in rows.groupBy(flag).count().collect()}
    log.info("fact table at %s: %s", snapshot.root, counts)
    if set(counts) - {"kept", False}:
        snapshot.replace(reviews=fit(rows, snapshot.read("reviews").schema))
    return rows, counts


def insert_missing_banks(spark: SparkSession, root: str, bank_apps: DataFrame) -> int:
    """Append the banks whose names the dimension lacks; an id that another bank holds is an error."""
    dim = read_banks(spark, root)
    missing = (bank_apps.select("bank_id", "bank_name", "app_name", "created_at")
               .join(dim.select("bank_name"), "bank_name", "left_anti")
               .checkpoint(eager=True))
    clash = missing.join(dim.select("bank_id", F.col("bank_name").alias("holder")), "bank_id").first()
    if clash:
        raise ValueError(f"bank {clash['bank_name']!r} has id {clash['bank_id']}, which {clash['holder']!r} holds already")
    n = missing.count()
    if n:
        append_rows(spark, root, "banks", missing)
    return n


def prepare_batch(scored: DataFrame, theme_rules: DataFrame, banks: DataFrame) -> DataFrame:
    """Scored reviews as fact rows with validation reasons (empty when acceptable)."""
    themed = assign_themes(scored, theme_rules)
    dim = banks.select(F.col("bank_name").alias("bank"), "bank_id")
    rows = themed.join(dim, "bank", "left").select(
        "review_id", "bank_id", F.col("review").alias("review_text"), "rating",
        F.col("date").alias("review_date"), "sentiment_label",
        F.round("sentiment_score", 4).cast("decimal(5,4)").alias("sentiment_score"),
        "identified_theme", "source", "bank")
    rating = F.col("rating")
    rules = [
        ("review_id_null", F.col("review_id").isNull()),
        ("bank_unknown", F.col("bank_id").isNull()),
        ("rating_range", rating.isNotNull() & ((rating < 1) | (rating > 5))),
        ("theme_length", F.length("identified_theme") > MAX_THEME_LENGTH),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in rules]))
    return rows.withColumn("reasons", reasons)


def load_reviews(spark: SparkSession, root: str, scored: DataFrame, theme_rules: DataFrame,
                 bank_apps: DataFrame, stored: DataFrame, run_id: str, loaded_at: Column | None = None) -> LoadResult:
    """Load one batch of scored reviews into the warehouse under ``root``.

    Steps: create tables if absent, insert missing banks, validate the batch and
    write rejected rows with reasons, append only review ids the fact table lacks,
    then run the verification aggregates over the result.
    """
    checkpoint_root(spark)
    create_tables(spark, root, bank_apps, stored)
    insert_missing_banks(spark, root, bank_apps)
    dim = read_banks(spark, root)
    batch = prepare_batch(scored, theme_rules, dim).checkpoint(eager=True)

    rejected = batch.where(F.size("reasons") > 0)
    rejected.write.parquet(f"{root}/rejects/run={run_id}")
    accepted = batch.where(F.size("reasons") == 0)

    fact = read_fact(spark, root)
    fresh = accepted.join(fact.select("review_id"), "review_id", "left_anti")
    created = loaded_at if loaded_at is not None else F.localtimestamp()
    new_rows = (fresh.select(*FACT_COLUMNS, created.cast("timestamp_ntz").alias("created_at"))
                .checkpoint(eager=True))
    counts = batch.agg(F.count_if(F.size("reasons") > 0).alias("rejected"),
                       F.count_if(F.size("reasons") == 0).alias("accepted")).first()
    inserted = new_rows.count()
    conflicting = counts["accepted"] - inserted
    if inserted:
        append_rows(spark, root, "reviews", new_rows)
    log.info("warehouse load %s: inserted=%d conflicting=%d rejected=%d",
             run_id, inserted, conflicting, counts["rejected"])

    fact = read_fact(spark, root)
    report = {"inserted": inserted, "conflicting": conflicting, "rejected": counts["rejected"]}
    verification = {
        "load_counts": spark.range(1).select(*(F.lit(n).cast("long").alias(name) for name, n in report.items())),
        "review_count_by_bank": review_count_by_bank(dim, fact),
        "avg_rating_by_bank": avg_rating_by_bank(dim, fact),
        "sentiment_distribution": sentiment_distribution(fact),
        "top_themes": top_themes(fact),
        "null_audit": null_audit(fact),
    }
    return LoadResult(fact.select(*FACT_COLUMNS), inserted, conflicting, counts["rejected"], run_id, verification)
