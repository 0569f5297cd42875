"""Reviews that nearly repeat the words of an older one.

Reviews with the same set of words form a class, of which only the oldest is compared with others. Sets that share a key
are candidates. Keys are each set without one of its words, which only near copies share, and, for copies that
differ in more, the first few words in several random orders. As one older copy is enough, each set is first compared
with the oldest set of each key; what finds none there meets the rest. Candidates are pairs of numbers with a 64-bit
sketch that rules out most of them; words are fetched for the others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import clean_strict
from revlens.operators.landing import latest_records
from revlens.session import stored

#: Random orders, and the words of each that make a key. Sets alike by 80 % share one of the keys in about 97 % of cases.
_ORDERS, _FIRST = 16, 6


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda all_, value: all_.bitwiseXOR(value))


def _close(percent: int) -> Column:
    """Whether ``me`` is the younger of two sets that may be alike enough: each word in only one of them flips one bit of the sketch."""
    differ = F.bit_count(F.col("me.sketch").bitwiseXOR(F.col("other.sketch")))
    return (F.col("other.age") < F.col("me.age")) & (differ * (100 + percent) <= (100 - percent) * (F.col("me.size") + F.col("other.size")))


def _best(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Per ``age``, the most similar ``other`` of the pairs that are alike enough."""
    texts = classes.select("age", "id", "words")
    other = texts.toDF("other", "copy_of", "other_words")
    common = F.size(F.array_intersect("words", "other_words"))
    either = F.size("words") + F.size("other_words") - F.col("common")
    alike = pairs.distinct().join(texts, "age").join(other, "other").withColumn("common", common).where(100 * F.col("common") >= percent * either)
    best = F.max(F.struct((F.col("common") / either).alias("similarity"), "copy_of")).alias("best")
    return alike.groupBy("age", F.col("id").alias("review_id")).agg(best).select("age", "review_id", "best.copy_of", "best.similarity")


def near_copies(records: DataFrame, percent: int = 80, least_words: int = 8) -> DataFrame:
    """``review_id``, ``copy_of`` and ``similarity`` of every review with an older one of nearly the same words.

    Similarity is the share of the words of either review that are in both; case, punctuation, order and repeats don't
    matter. Reviews count in their latest version, and only with ``least_words`` different words.
    """
    latest = latest_records(records.select("review_id", "app_id", "content", "score", "at", "fetched_at"))
    words = F.array_sort(F.transform(F.array_distinct(F.split(clean_strict("content"), " ")), lambda word: F.xxhash64(word)))
    rows = (stored(latest.select(F.col("review_id").alias("id"), "at", words.alias("words")), "near_copies")
            .where(F.size("words") >= least_words).withColumn("set", _xor(F.col("words"))))
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(word, F.lit(64)).cast("int"))
    classes = stored(rows.groupBy("set").agg(F.min(F.struct("at", "id", "words")).alias("oldest"), F.count("*").alias("n"))
                     .select("set", "n", "oldest.*").sort("at", "id")
                     .select("set", "n", "id", "words", F.size("words").alias("size"), _xor(F.transform("words", bit)).alias("sketch"),
                             F.monotonically_increasing_id().alias("age")), "near_copies")
    repeated = classes.where("n > 1").select("set", F.col("id").alias("copy_of"))
    same = rows.select("id", "set").join(repeated, "set").where("id <> copy_of").select(F.col("id").alias("review_id"), "copy_of", F.lit(1.0).alias("similarity"))

    me = F.struct("age", "size", "sketch").alias("me")
    without_one = F.array_append(F.transform("words", lambda word: F.col("set").bitwiseXOR(word)), F.col("set"))
    lists = classes.select(me, F.explode(without_one).alias("key"))
    heads = lists.groupBy("key").agg(F.min("me").alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = lambda met: met.where(_close(percent)).select("me.age", F.col("other.age").alias("other"))
    found = stored(_best(pairs(lists.join(heads, "key")), classes, percent), "near_copies")

    order = lambda i: F.xxhash64(i, F.slice(F.array_sort(F.transform("words", lambda word: F.xxhash64(word, i))), 1, _FIRST))
    firsts = lambda sets: sets.select(me, F.explode(F.transform(F.sequence(F.lit(1), F.lit(_ORDERS)), order)).alias("key"))
    rest = firsts(classes.join(found.select("age"), "age", "left_anti"))
    more = _best(pairs(rest.join(firsts(classes).withColumnRenamed("me", "other"), "key")), classes, percent)
    return same.union(found.drop("age")).union(more.drop("age"))
