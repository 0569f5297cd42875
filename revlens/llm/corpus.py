"""Shared steps of the corpus operators: reading tables and choosing training rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FILTER_BITS = 1 << 26


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold of documents that training never sees; a null id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int) -> DataFrame:
    """Texts and labels (``text``, ``label``) of at most ``max_docs`` documents outside the held-out fold.

    Documents are chosen by a hash of their id, so reruns choose the same ones. The
    chosen ids are broadcast: ``max_docs`` bounds their number whatever the input size.
    Rows without id, text or label are left out.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
              .where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    return (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def may_hold(rows: DataFrame) -> Callable[[Column], Column]:
    """A test for ids: true for every ``doc_id`` of ``rows`` and for few others.

    It spares a join from moving texts that it would not find. Ids are hashed to the bits of a map of fixed size that every task gets.
    """
    bit = lambda doc_id: F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(FILTER_BITS)).cast("long")
    # One row has the bits of 32,768 places.
    parts = (rows.select(bit(F.col("doc_id")).alias("bit")).groupBy(F.shiftright("bit", 15).alias("at"))
             .agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for part in parts:
        bits[part["at"]] = np.frombuffer(part["bits"], np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.arrow_udf("boolean")
    def held(column: pa.Array) -> pa.Array:
        at = column.to_numpy(zero_copy_only=False)
        return pa.array(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return lambda doc_id: held(bit(doc_id))
