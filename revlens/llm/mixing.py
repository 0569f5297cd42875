"""Mixing sources to target weights, in DataFrame expressions only.

Every source gets a target number of words. Its documents, in a random but repeatable
order, are cut into blocks of equal word counts; a source whose target exceeds its size
goes round its order again. A splitting tree then deals the blocks to output shards: each
node holds how many blocks of each source fall to its shards, and passes a random half,
drawn without replacement (a multivariate hypergeometric draw), to its left child. Shards
take disjoint runs of each source's blocks, so no shard needs to know another's choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.corpus import WORD_PATTERN

SLOT_BITS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table with one row per source (``source``, ``source_size``).

    ``weights`` repeat over the sources in code-point order, null last. The targets sum
    to ``share`` times all sizes; no target exceeds ``most`` times its source's size,
    and what is cut off there goes to the other sources by weight. Filling proceeds
    like water in vessels: sources sorted by the level at which they are full, the
    first one that stays below its own level fixes the level of all that follow.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    cap = F.col("source_size") * float(most)
    return (sizes.withColumn("weight", weight).withColumn("full_at", cap / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everywhere) * float(share) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everywhere)["level"])
            .withColumn("target", F.least(cap, F.coalesce(F.col("weight") * F.col("level"), cap)))
            .select("source", "source_size", "target"))


def deal_blocks(sources: DataFrame, levels: int, seed: int) -> DataFrame:
    """Add ``shard_ends``: for each of 2**levels shards, the end of its run of the source's ``blocks``.

    A node holds one ticket, the source's number, for each of its blocks. The half with
    the smaller random keys goes left, the rest right. This works on one row per node;
    the number of blocks is a parameter and does not grow with the documents.
    """
    listed = sources.agg(F.sort_array(F.collect_list(F.struct("source_key", "blocks"))).alias("all"))
    tree = listed.select(F.lit(1).cast("long").alias("node"),
                         F.flatten(F.transform("all", lambda s: F.array_repeat(s["source_key"], s["blocks"]))).alias("tickets"))
    for _ in range(levels):
        keyed = F.transform("tickets", lambda t, i: F.struct(F.xxhash64(F.lit(seed), "node", i).alias("key"), t.alias("source_key")))
        tree = tree.select("node", F.sort_array(keyed)["source_key"].alias("tickets"))
        half = F.floor(F.size("tickets") / 2).cast("int")
        tree = tree.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.slice("tickets", 1, half).alias("tickets")),
            F.struct((F.col("node") * 2 + 1).alias("node"), F.slice("tickets", half + 1, F.size("tickets") - half).alias("tickets")),
        )).alias("child")).select("child.*")
    quotas = (tree.select((F.col("node") - 2**levels).cast("int").alias("shard"), F.explode("tickets").alias("source_key"))
              .groupBy("source_key", "shard").count().groupBy("source_key").agg(F.collect_list(F.struct("shard", "count")).alias("quotas")))
    ends = F.transform(F.sequence(F.lit(0), F.lit(2**levels - 1)), lambda shard: F.aggregate(
        F.filter("quotas", lambda q: q["shard"] <= shard), F.lit(0).cast("long"), lambda total, q: total + q["count"]))
    return sources.join(quotas.select("source_key", ends.alias("shard_ends")), "source_key")


def mix(docs: DataFrame, weights: list[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        levels: int = 6, blocks: int = 4096, seed: int = 17) -> DataFrame:
    """Choose documents so that each source's words come near its target.

    Returns two structs for each document: ``row``, all its columns (``source``, ``text`` and
    ``doc_id`` among them, others by any name), and ``mix``: ``size`` (words), ``source_size``, ``target``, and ``shards``, which holds one
    output shard for each time the document is taken (empty: left out; a source may be
    gone through more than once). A document is taken when its middle word lies before the
    target, so a source misses its target by half a document at most.

    Rows equal in id and text are interchangeable. Null sources form a source of their own;
    texts without words have size 0 and follow their neighbours in the order; a source that has no others gives nothing. Only running
    totals over 2**``SLOT_BITS`` hashed slots of each source are ever summed in one place, so a
    source with most of the rows is spread like any other.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size"), order.alias("place"),
                       _key(F.col("source")).alias("source_key"))
    rows = rows.withColumn("slot", F.shiftrightunsigned("place", 64 - SLOT_BITS).cast("int"))
    slots = rows.groupBy("source_key", "slot").agg(F.first("row.source").alias("source"), F.sum("size").alias("slot_size"))
    sizes = slots.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("slot_size").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most)
    total = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    quota = F.greatest(F.lit(1), F.round(F.try_divide("target", F.sum("target").over(total)) * blocks)).cast("int")
    targets = targets.withColumn("blocks", F.coalesce(quota, F.lit(1))).withColumn("source_key", _key(F.col("source")))
    dealt = deal_blocks(targets, levels, seed)
    # Totals run over groups of slots first, then inside each, so no task sums up all slots of a source.
    earlier = lambda order, *keys: Window.partitionBy("source_key", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda size, window: F.coalesce(F.sum(size).over(window), F.lit(0))
    slots = slots.withColumn("group", F.shiftright("slot", SLOT_BITS // 2))
    groups = (slots.groupBy("source_key", "group").agg(F.sum("slot_size").alias("group_size"))
              .select("source_key", "group", before("group_size", earlier("group")).alias("group_offset")))
    offset = F.col("group_offset") + before("slot_size", earlier("slot", "group"))
    offsets = (slots.join(groups, ["source_key", "group"]).select("source_key", "slot", offset.alias("offset"))
               .join(dealt.select("source_key", "source_size", "target", "blocks", "shard_ends"), "source_key"))
    within = Window.partitionBy("source_key", "slot").orderBy("place", "size")
    middle = F.col("offset") + F.sum("size").over(within) - F.col("size") / 2
    shard_of = lambda at: F.size(F.filter("shard_ends", lambda end: end <= F.floor(at / F.col("target") * F.col("blocks"))))
    passes = F.transform(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)), lambda i: F.col("middle") + i * F.col("source_size"))
    taken = F.transform(F.filter(passes, lambda at: at < F.col("target")), shard_of)
    return (rows.join(offsets, ["source_key", "slot"]).withColumn("middle", middle)
            .select("row", F.struct("size", "source_size", "target", taken.alias("shards")).alias("mix")))


def arrange(mixed: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: one row for each time a document is taken, shard by shard, shuffled within.

    A shard spans as many tasks as its size needs, up to the session's number of shuffle partitions for all shards.
    """
    taken = mixed.select("row", F.posexplode("mix.shards").alias("copy", "shard"))
    order = ["shard", F.xxhash64(F.lit(seed), "copy", "row.doc_id", F.lit("order"))]
    return taken.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
