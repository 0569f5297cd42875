"""Exact join of near-duplicate texts on the Jaccard similarity of their word shingles.

Two texts link if their sets of five-word shingles overlap enough. Texts with equal sets form a
class and are compared once. The join has three steps:

1. Index. Sets that link must share one of their rarest shingles (prefix filter), so
   only those are indexed. An index list is a chain of blocks ordered by set size; blocks
   that cannot reach each other, judged by size and by the position of the shingle, are
   skipped. What remains connected forms a family, and no link leaves a family.
2. Compare. Within a family, sets are taken in order of likeness. The first one's overlaps with all
   others are read from the lists of its shingles; each following set derives its overlaps from its
   predecessor's by the shingles in which the two differ.
3. Connect. Links are joined into components.

Large families are cut by set size into strata, and strata into blocks. Only blocks whose sizes
allow a link meet, two in a task, so that no task has to hold a family.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.corpus import may_hold
from revlens.llm.hashing import mix, shingle_sets
from revlens.session import checkpoint_root

COUNTERS = 1 << 24
COUNTER_ROWS = 256
BLOCK_SETS = 256
INDEX_PARTS = 4096
#: Bytes kept of an index entry's shingle, node, size and reach.
ENTRY_BYTES = (6, 6, 4, 4)


def class_of(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    with np.errstate(over="ignore"):
        return int((mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))).astype(np.int64))


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How common shingles are over the whole corpus, on a logarithmic scale, by hashed counter.

    The number of counters is fixed, and each task sends one compressed row per run of counters. A task counts up to 255.
    The order of shingles that follows from the counts only affects speed, never results.
    """
    width = COUNTERS // COUNTER_ROWS

    def count(batches):
        totals = np.zeros(COUNTERS, dtype=np.uint8)
        for batch in batches:
            for shingles in shingle_sets(batch["text"]):
                at = (shingles % np.uint64(COUNTERS)).astype(np.int64)
                totals[at] += totals[at] < 255
        for run, counts in enumerate(totals.reshape(COUNTER_ROWS, width)):
            if counts.any():
                packed = pa.compress(counts.tobytes(), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([run], pa.int32()), pa.array([packed], pa.binary())], ["run", "counts"])

    def total(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for run, counts in zip(batch["run"].to_pylist(), batch["counts"]):
                sums[run] = sums.get(run, 0) + np.frombuffer(pa.decompress(counts.as_py(), width, codec="zstd"), np.uint8).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([(4 * np.log2(s + 1.0)).astype(np.uint8).tobytes() for s in sums.values()], pa.binary())], ["run", "counts"])

    rows = (docs.select("text").mapInArrow(count, "run int, counts binary").repartition("run")
            .mapInArrow(total, "run int, counts binary").collect())
    counts = np.zeros((COUNTER_ROWS, width), np.uint8)
    for row in rows:
        counts[row["run"]] = np.frombuffer(row["counts"], np.uint8)
    return counts.ravel()


def chain(shingle: np.ndarray, node: np.ndarray, size: np.ndarray, reach: np.ndarray,
          percent: int) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Join the entries of each index list that may belong to linked sets.

    An entry stands for a block of sets: a node among them, their smallest size, and the largest number
    of shingles one of them has from this position on. In order of size, an
    entry joins the block before it if that block reaches its size. Returns the
    edges between nodes and one entry for each block that remains.
    """
    order = np.lexsort((size, shingle))
    shingle, node, size, reach = (x[order] for x in (shingle, node, size, reach))
    new_list = np.append(True, shingle[1:] != shingle[:-1])
    # Lists are set apart by the largest reach present, so that even 2^31 of them fit 64 bits.
    base = np.cumsum(new_list, dtype=np.int64) * (reach.max(initial=0) + 1)
    most = np.maximum.accumulate(base + reach) - base
    apart = new_list.copy()
    apart[1:] |= 100 * most[:-1] < percent * size[1:]
    starts = np.flatnonzero(apart)
    if not len(starts):
        return node, node, (shingle, node, size, reach)
    leader = np.repeat(node[starts], np.diff(np.append(starts, len(node))))
    joined = leader != node
    return leader[joined], node[joined], (shingle[starts], node[starts], size[starts], np.maximum.reduceat(reach, starts))


def pack(entries: tuple[np.ndarray, ...]) -> bytes:
    """Index entries as bytes: for each field its highest bytes, then the next ones, so that equal bytes stand together."""
    return b"".join(x.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 8 - width:].T.tobytes() for x, width in zip(entries, ENTRY_BYTES))


def unpack(data: bytes) -> list[np.ndarray]:
    """The index entries that :func:`pack` wrote."""
    planes = np.frombuffer(data, np.uint8).reshape(sum(ENTRY_BYTES), -1)
    fields = []
    for part in np.split(planes, np.cumsum(ENTRY_BYTES)[:-1]):
        whole = np.zeros((part.shape[1], 8), np.uint8)
        whole[:, 8 - len(part):] = part.T
        fields.append(whole.view(">i8").ravel().astype(np.int64))
    return fields


def node_of(name: Column) -> Column:
    """The node that stands for a class in the index: 48 bits of its name. Classes that share one fall into the same family."""
    return F.shiftrightunsigned(name, 16)


def family_edges(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) between nodes whose texts may link, directly or through others.

    Each task sends its index entries in ``INDEX_PARTS`` packed rows, by shingle. 48 bits of a shingle are kept; should two
    share them, their lists are one, which can join families but loses no link.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def edges(a, b):
        pairs = np.unique(np.stack([a, b], axis=1), axis=0)
        return pa.array(pairs[:, 0]), pa.array(pairs[:, 1])

    def rows(a, b, blocks):
        """Index entries by part, and edges as rows without entries."""
        a, b = edges(a, b)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int32()), a, b, pa.nulls(len(a), pa.binary())], names)
        cuts = np.searchsorted(blocks[0], np.arange(INDEX_PARTS + 1) * ((1 << 48) // INDEX_PARTS))
        parts = [(part, pack([x[i:j] for x in blocks])) for part, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
        none = pa.nulls(len(parts), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in parts], pa.int32()), none, none, pa.array([e for _, e in parts], pa.binary())], names)

    names = ["part", "a", "b", "entries"]

    def index(batches):
        for batch in batches:
            parts, seen = [], set()
            for s in shingle_sets(batch["text"]):
                name = class_of(s)
                if not len(s) or name in seen:
                    continue
                seen.add(name)
                prefix = len(s) - -(-percent * len(s) // 100) + 1
                common = shared.value[(s % np.uint64(COUNTERS)).astype(np.int64)]
                first = np.argsort(common, kind="stable")[:prefix]
                node = (name & (1 << 64) - 1) >> 16
                parts.append(((s[first] >> np.uint64(16)).astype(np.int64), np.full(prefix, node), np.full(prefix, len(s)), len(s) - np.arange(prefix)))
            if parts:
                yield from rows(*chain(*(np.concatenate(x) for x in zip(*parts)), percent))

    def lists(batches):
        parts = []
        for batch in batches:
            edge = batch["entries"].is_null()
            yield pa.RecordBatch.from_arrays([batch["a"].filter(edge), batch["b"].filter(edge)], ["a", "b"])
            parts += [unpack(entries.as_py()) for entries in batch["entries"].drop_null()]
        if parts:
            a, b, _ = chain(*(np.concatenate(x) for x in zip(*parts)), percent)
            yield pa.RecordBatch.from_arrays([*edges(a, b)], ["a", "b"])

    # Edges are dealt out by their nodes.
    return (docs.select("text").mapInArrow(index, "part int, a long, b long, entries binary").repartition("part", "a")
            .mapInArrow(lists, "a long, b long").distinct())


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that connect all sets of a list that are linked, directly or through others.

    Sets are visited by size, so each one's possible partners are a run of the list.
    """
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][:4].tolist()))
    sizes = np.array([len(sets[i]) for i in order])
    values = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    by_value = np.argsort(values, kind="stable")
    values, owner = values[by_value], owner[by_value]
    group = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    terms, ends = values[group], np.append(group[1:], len(values))

    def overlaps(shingles: np.ndarray) -> np.ndarray:
        at = np.searchsorted(terms, shingles)
        spans = [owner[group[i]: ends[i]] for i in at.tolist()]
        return np.bincount(np.concatenate(spans), minlength=len(order)) if spans else np.zeros(len(order), np.int64)

    root = np.arange(len(order))
    found, last, counts = [], None, None
    for i, own in enumerate(order):
        current = sets[own]
        if last is not None:
            gone, come = np.setdiff1d(last, current, assume_unique=True), np.setdiff1d(current, last, assume_unique=True)
        if last is None or len(gone) + len(come) >= len(current):
            counts = overlaps(current)
        else:
            counts = counts - overlaps(gone) + overlaps(come)
        last = current
        linked = np.flatnonzero(100 * counts >= percent * (sizes + sizes[i] - counts))
        for r in np.unique(root[linked]).tolist():
            if r != root[i]:
                found.append((own, order[r]))
                root[root == r] = root[i]
    return found


def with_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Adds ``tiles``: the pairs of blocks (``row``, ``column``) in which a member is compared.

    ``members`` has ``class``, ``family`` and ``n_shingles``. Sizes grow from one stratum to the next by the
    largest ratio that linked sets can have, so links stay within a stratum or join neighbouring
    ones. A family of at most ``BLOCK_SETS`` sets is one block.
    """
    # A little more than the exact ratio, so that rounding cannot set linked sets two strata apart.
    ratio = max(100 / percent, 1.01) * (1 + 1e-9)
    stratum = F.floor(F.log("n_shingles") / float(np.log(ratio))).cast("int")
    strata = (members.groupBy("family", stratum.alias("stratum")).agg(F.count("*").alias("n"))
              .groupBy("family").agg(F.sum("n").alias("n"), F.collect_list(F.struct("stratum", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks"))).alias("strata")))

    def block(number: Column, part: Column) -> Column:
        return F.struct(number.alias("stratum"), part.cast("int").alias("part"))

    own = F.filter("strata", lambda s: s["stratum"] == F.col("stratum"))[0]["blocks"]
    near = F.filter("strata", lambda s: F.abs(s["stratum"] - F.col("stratum")) <= 1)
    blocks = F.flatten(F.transform(near, lambda s: F.transform(F.sequence(F.lit(0), s["blocks"] - 1), lambda part: block(s["stratum"], part))))
    others = F.filter("blocks", lambda other: (F.size("blocks") == 1) | (other != F.col("block")))
    whole, only = F.col("n") <= BLOCK_SETS, block(F.lit(0), F.lit(0))
    return (members.withColumn("stratum", stratum).join(strata, "family")
            .withColumns({"block": F.when(whole, only).otherwise(block(F.col("stratum"), F.pmod(F.xxhash64("class"), own))),
                          "blocks": F.when(whole, F.array(only)).otherwise(blocks)})
            .select(*members.columns, F.transform(others, lambda other: F.struct(
                F.least("block", other).alias("row"), F.greatest("block", other).alias("column"))).alias("tiles")))


def classes(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id`` with the size of its shingle set and the set's class (null for an empty set)."""
    def measure(batches):
        for batch in batches:
            sets = [(len(s), class_of(s) if len(s) else None) for s in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s[0] for s in sets], pa.int64()), pa.array([s[1] for s in sets], pa.int64())],
                                             ["doc_id", "n_shingles", "class"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, n_shingles long, class long")


def texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``members``, and of few others, without moving the other texts."""
    return docs.select(F.col("doc_id").cast("long"), "text").where(may_hold(members)(F.col("doc_id")))


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Each document's set size and the smallest doc_id it is linked with: ``doc_id``, ``n_shingles``, ``component_id``.

    Two texts link when their shingles in common are at least ``percent`` hundredths of all
    shingles in either. Texts with fewer than five words have one shingle, their whole word
    sequence; null texts and texts without words have none and link with nothing. Rows
    without doc_id are returned with a null component and link with nothing; rows that
    repeat a doc_id are compared by their own texts and share that id.
    """
    checkpoint_root(docs.sparkSession)
    named = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    family = connected_components(family_edges(named, shingle_counts(named), percent))
    listed = classes(docs).checkpoint()
    least = listed.where("class is not null and doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"))
    members = (family.join(least, family["node"] == node_of(least["class"]))
               .select("doc_id", "class", "n_shingles", F.col("root").alias("family")).checkpoint())
    block = "struct<stratum: int, part: int>"

    def read_sets(batches):
        for batch in batches:
            keep = [(i, s) for i, s in enumerate(shingle_sets(batch["text"])) if class_of(s) == batch["class"][i].as_py()]
            taken = batch.take(pa.array([i for i, _ in keep], pa.int64()))
            yield pa.RecordBatch.from_arrays([*(taken[c] for c in ("class", "family", "tiles")), pa.array([s.tobytes() for _, s in keep], pa.binary())],
                                             ["class", "family", "tiles", "shingles"])

    sets = (texts_of(named, members).join(with_tiles(members, percent), "doc_id").select("text", "class", "family", "tiles")
            .mapInArrow(read_sets, f"class long, family long, tiles array<struct<row: {block}, column: {block}>>, shingles binary"))
    met = sets.select("class", "shingles", "family", F.explode("tiles").alias("tile"))

    def compare(tile: pa.Table) -> pa.Table:
        names = tile["class"].to_pylist()
        pairs = links([np.frombuffer(s.as_py(), np.uint64) for s in tile["shingles"]], percent)
        return pa.table({"a": pa.array([names[a] for a, _ in pairs], pa.int64()), "b": pa.array([names[b] for _, b in pairs], pa.int64())})

    linked = connected_components(met.groupBy("family", "tile").applyInArrow(compare, "a long, b long"))
    roots = least.join(linked, least["class"] == linked["node"], "left").select("class", "doc_id", F.coalesce("root", "class").alias("root"))
    first = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = roots.join(first, "root").select("class", "component_id")
    own = F.when(F.col("class").isNull(), F.col("doc_id"))
    return (listed.join(components, "class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", own)).alias("component_id")))
