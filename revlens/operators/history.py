"""Reviews over time: their versions, how stars change between them, and days with many complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.landing import latest_records
from revlens.operators.text_ops import content_tokens

RECORD = ("review_id", "app_id", "content", "score", "at", "fetched_at")
HISTORY = ("review_id", "version", "app_id", "content", "score", "valid_from", "valid_to", "is_current")


def version_history(records: DataFrame) -> DataFrame:
    """One row per version of each review with the span of time in which it was valid.

    A version is a review at one time of writing, however often it was fetched. Its span ends where the next begins; the
    last one's has no end. ``fetched_at`` tells later runs which record a version came from.
    """
    versions = latest_records(records.select(*RECORD), "review_id", "at")
    order = Window.partitionBy("review_id").orderBy("at")
    following = F.lead("at").over(order)
    return versions.select("review_id", F.row_number().over(order).alias("version"), "app_id", "content", "score", F.col("at").alias("valid_from"),
                           following.alias("valid_to"), following.isNull().alias("is_current"), "fetched_at")


def extend_history(history: DataFrame, records: DataFrame) -> DataFrame:
    """A version history with further records worked in, in any order: a late one may split an earlier span.

    Only the reviews that the records name are worked out anew.
    """
    named = records.select("review_id").distinct()
    known = history.join(named, "review_id", "left_semi").withColumnRenamed("valid_from", "at").select(*RECORD)
    changed = version_history(known.unionByName(records.select(*RECORD)))
    return history.join(named, "review_id", "left_anti").unionByName(changed)


def star_changes(history: DataFrame, replies: DataFrame) -> DataFrame:
    """Per app and whether the developer replied in between: number of edits, mean change of stars, and edits that raised them.

    An edit is a version and the next one, both with stars. ``replies`` has ``review_id`` and ``replied_at``. Versions and replies of
    a review are sorted together once, so each edit meets only the last reply before it.
    """
    versions = history.select("review_id", F.col("valid_from").alias("time"), F.lit(0).alias("kind"), "app_id", "score")
    replied = (replies.where("replied_at IS NOT NULL").select("review_id", F.col("replied_at").alias("time")).distinct()
               .select("review_id", "time", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("app_id"), F.lit(None).cast("int").alias("score")))
    # At equal times the version comes first: a reply counts from its version's time on, up to just before the next.
    before = Window.partitionBy("review_id").orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.last(F.when(F.col("kind") == 0, F.struct("time", "app_id", "score")), ignorenulls=True).over(before)
    reply = F.max(F.when(F.col("kind") == 1, F.col("time"))).over(before)
    edits = (versions.unionByName(replied).select("kind", "score", earlier.alias("earlier"), reply.alias("reply"))
             .where("kind = 0 AND score IS NOT NULL AND earlier.score IS NOT NULL"))
    change = F.col("score") - F.col("earlier.score")
    return (edits.groupBy(F.col("earlier.app_id").alias("app_id"), F.coalesce(F.col("reply") >= F.col("earlier.time"), F.lit(False)).alias("replied"))
            .agg(F.count("*").alias("edits"), F.avg(change).alias("mean_change"), F.count_if(change > 0).alias("raised")))


def complaint_spikes(records: DataFrame, days: int = 28, worst: int = 2) -> DataFrame:
    """Per app and day with reviews of at most ``worst`` stars: their number, the mean of the ``days`` before, and whether it is a spike.

    Days without such reviews count as 0. The mean is null until the app has been reviewed for ``days`` days.
    A spike lies over three standard deviations above the mean, for counts that scatter by chance.
    """
    latest = latest_records(records.select(*RECORD))
    daily = latest.groupBy("app_id", F.to_date("at").alias("day")).agg(F.count_if(F.col("score") <= worst).alias("low"))
    app = Window.partitionBy("app_id")
    number = F.unix_date("day")
    before = F.coalesce(F.sum("low").over(app.orderBy(number).rangeBetween(-days, -1)), F.lit(0)) / days
    known = F.date_diff("day", F.min("day").over(app)) >= days
    daily = daily.select("app_id", "day", "low", F.when(known, before).alias("baseline")).where("low > 0")
    return daily.withColumn("spike", F.coalesce(F.col("low") > F.col("baseline") + 3 * F.sqrt("baseline"), F.lit(False)))


def word_surges(records: DataFrame, stop_words: DataFrame, months: int = 3, worst: int = 2, least: int = 3, z: float = 3.0) -> DataFrame:
    """Words that stand in markedly more of an app's complaints of one month than in those of the ``months`` before.

    Complaints are latest versions of at most ``worst`` stars; each counts once for a word. ``z`` compares the
    two shares in standard errors. Words of fewer than ``least`` complaints are left out.
    """
    low = latest_records(records.select(*RECORD)).where(F.col("score") <= worst)
    low = content_tokens(low, stop_words, "content", "words", "review_id").select("app_id", F.trunc(F.to_date("at"), "month").alias("month"), "words")
    number = 12 * F.year("month") + F.month("month")

    def before(*group: str) -> Column:
        return F.coalesce(F.sum("n").over(Window.partitionBy(*group).orderBy(number).rangeBetween(-months, -1)), F.lit(0))

    totals = low.groupBy("app_id", "month").agg(F.count("*").alias("n")).withColumn("n0", before("app_id"))
    counts = (low.select("app_id", "month", F.explode(F.array_distinct("words")).alias("word"))
              .groupBy("app_id", "month", "word").agg(F.count("*").alias("n"))
              .withColumn("earlier", before("app_id", "word")).where(F.col("n") >= least).withColumnRenamed("n", "complaints"))
    k, k0, n, n0 = (F.col(c) for c in ("complaints", "earlier", "n", "n0"))
    p = (k + k0) / (n + n0)
    score = F.round((k / n - k0 / n0) / F.sqrt(p * (1 - p) * (1 / n + 1 / n0)), 6)
    return (counts.join(totals.where("n0 > 0"), ["app_id", "month"]).where(k + k0 < n + n0)
            .select("app_id", "month", "word", "complaints", "earlier", score.alias("z")).where(F.col("z") >= z))


def most_helpful(records: DataFrame, n: int = 10) -> DataFrame:
    """Per app, the ``n`` reviews with the most votes in their latest version; ties go to the newer, then the smaller id."""
    latest = latest_records(records.select(*RECORD, "thumbs_up_count"), ties=("thumbs_up_count",))
    order = Window.partitionBy("app_id").orderBy(F.desc("thumbs_up_count"), F.desc("at"), "review_id")
    return (latest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("app_id", "rank", "review_id", "thumbs_up_count", "at", "score", "content"))
