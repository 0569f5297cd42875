"""Streaming ingestion of landed store records, restartable from a checkpoint.

``ingest_first_fetched`` keeps, per review id, the first fetched record
(earliest fetched_at, then earliest at, then non-null and smallest content)
with Spark's stateful streaming aggregation: state lives in the checkpointed
state store, so a restart resumes without loss, and records arriving late, in
any order, still replace a worse record. Each micro-batch appends only the
records whose best version changed to ``<table>/batch_id=N`` and reads nothing
that was written before, so its cost follows its own size.

The current review table is the best record per id over those rows. Counts are
taken from it when they are read, hence stay exact however late a better record
arrives, and rows repeated by a replayed batch change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.landing import first_fetched
from revlens.operators.themes import assign_themes

STREAM_COLUMNS = ("review_id", "app_id", "content", "score", "at", "fetched_at")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: folders as they are, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _best_struct() -> Column:
    order = [F.col("fetched_at"), F.col("at"), F.col("content").isNull(), F.col("content"), F.col("score").isNull(), F.col("score")]
    return F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[c for c in STREAM_COLUMNS if c != "review_id"])


def ingest_first_fetched(spark: SparkSession, source: str, schema: T.StructType, table: str,
                         checkpoint: str, themes: DataFrame | None = None,
                         max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream over everything available at ``source``, then stop.

    With ``themes``, each written record also carries its ``theme``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(stream_path(spark, source)).select(*STREAM_COLUMNS)
    best = (landed.groupBy("review_id").agg(F.min(_best_struct()).alias("_b"))
            .select("review_id", *[F.col(f"_b.{c}").alias(c) for c in STREAM_COLUMNS if c != "review_id"]))

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        if themes is not None:
            updates = assign_themes(updates, themes, text="content", out="theme")
        updates.write.mode("append").parquet(f"{table}/batch_id={batch_id}")

    query = (best.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_reviews(spark: SparkSession, table: str) -> DataFrame:
    """The review table: best record per review id over all written batches."""
    return first_fetched(spark.read.parquet(table).drop("batch_id"))


def daily_counts(reviews: DataFrame) -> DataFrame:
    """Reviews, star sum and rated reviews per app and day."""
    return (reviews.groupBy("app_id", F.to_date("at").alias("day"))
            .agg(F.count("*").alias("reviews"), F.coalesce(F.sum("score"), F.lit(0)).alias("score_sum"), F.count("score").alias("rated")))


def theme_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per app and theme."""
    return reviews.groupBy("app_id", "theme").agg(F.count("*").alias("reviews"))
