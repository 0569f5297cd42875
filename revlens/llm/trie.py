"""Prefix trie over conversations, built as a distributed burst trie.

Conversations that begin with the same turns share the nodes of those turns, so a model need read a shared
beginning only once. Conversations lie in containers below the trie's heads. A container with too many different
conversations bursts: its head's next turns become heads of smaller containers. Every container that is left is
sorted and swept once, which yields its nodes; what the heads need is summed up from the containers.

A conversation is handled as its path, ``STEP`` bytes a turn: a digest of all turns so far, then the code points in
the turn's text. Paths that share a beginning sort next to each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import checkpoint_root

STEP = 20
CONTAINER = 1024  # different conversations
LIST = 4096  # range of conversation ids that are joined in one row
BATCH = 8192
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PATH = "path binary, low long, n long, ends string"
NO_ENDS = sha256(b"").hexdigest()
NODE_COLUMNS = [column.split()[0] for column in NODE.split(", ")]
NODE_SCHEMA = pa.schema([(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in NODE_COLUMNS] + [("heads", pa.binary())])


def path_of(turns: list[dict]) -> bytes:
    """The path of a conversation; a null role or text counts as empty."""
    path, digest = [], b""
    for turn in turns:
        role, text = turn["role"] or "", turn["text"] or ""
        digest = blake2b(digest + len(role).to_bytes(4) + f"{role}{text}".encode(), digest_size=STEP - 4).digest()
        path += digest, len(text).to_bytes(4)
    return b"".join(path)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [path_of(turns or []) for turns in batch["turns"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(paths, pa.binary())], ["conv_id", "path"])


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == BATCH:
            yield pa.RecordBatch.from_pylist(kept, schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_pylist(kept, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


PATH_SCHEMA = pa.schema([("path", pa.binary()), ("low", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])


def _join_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its sorted lists of ids, of which one is held at a time."""
    def joined() -> Iterator[dict]:
        for path, lists in groupby(_rows(batches), key=lambda r: r["path"]):
            digest, n, low = sha256(), 0, None
            for part in lists:
                digest.update((b"," if n else b"") + part["ids"].encode())
                n, low = n + part["n"], part["low"] if low is None else low
            yield {"path": path, "low": low, "n": n, "ends": digest.hexdigest()}

    return _batches(joined(), PATH_SCHEMA)


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """One row per different conversation: ``path``, smallest id ``low``, number ``n``, and the digest ``ends`` of all ids.

    Ids are first joined in lists of neighbours, so many copies of one conversation don't meet in one task.
    """
    paths = conversations.select("conv_id", "turns").where("conv_id IS NOT NULL").mapInArrow(_paths, "conv_id long, path binary")
    ids = F.sort_array(F.collect_list("conv_id"))
    lists = (paths.groupBy("path", F.floor(F.col("conv_id") / LIST).alias("part"))
             .agg(F.array_join(ids.cast("array<string>"), ",").alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("low")))
    return lists.repartition("path").sortWithinPartitions("path", "part").mapInArrow(_join_lists, PATH)


def sweep(paths: Iterable[dict], top: int) -> list[dict]:
    """The nodes of a container, whose paths come sorted and share the first ``top`` turns, in pre-order.

    The first node is that of depth ``top``; it has no ``parent_conv_id``.
    """
    nodes: list[dict] = []
    line: list[int] = []  # the open nodes, from depth ``top`` on
    before = b""
    for row in paths:
        path, depth = row["path"], len(row["path"]) // STEP
        common = top if line else top - 1  # turns shared with the path before
        while line and common < depth and path[common * STEP: (common + 1) * STEP] == before[common * STEP: (common + 1) * STEP]:
            common += 1
        del line[common - top + 1:]
        for d in range(common + 1, depth + 1):
            nodes.append({"depth": d, "above": line[-1] if line else None, "chars": int.from_bytes(path[d * STEP - 4: d * STEP]) if d else 0,
                          "conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NO_ENDS})
            line.append(len(nodes) - 1)
        end = nodes[line[-1]]
        end["conv_id"], end["n_convs"], end["ends_sha256"] = row["low"], row["n"], row["ends"]
        before = path
    for node in reversed(nodes):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if node["above"] is not None:
            above = nodes[node["above"]]
            above["conv_id"] = node["conv_id"] if above["conv_id"] is None else min(above["conv_id"], node["conv_id"])
            above["n_children"] += 1
            for total in ("n_convs", "n_leaves", "saved_tokens"):
                above[total] += node[total]
    for node in nodes:
        node["parent_conv_id"] = None if node["above"] is None else nodes[node["above"]]["conv_id"]
    return nodes


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all containers of a task; the first of each has the path of the ``heads`` above it, if any."""
    def swept() -> Iterator[dict]:
        for _, rows in groupby(_rows(batches), key=lambda r: r["container"]):
            first = next(rows)
            nodes = sweep(chain([first], rows), first["burst"] + 1)
            if first["burst"] >= 0:
                nodes[0]["heads"] = first["path"][: first["burst"] * STEP]
            yield from nodes

    return _batches(swept(), NODE_SCHEMA)


def _key(path: Column | str, depth: Column) -> Column:
    """What identifies a path's node at a depth; the root's is empty."""
    return F.substring(path, F.greatest(depth - 1, F.lit(0)) * STEP + 1, F.when(depth > 0, STEP).otherwise(0))


def _depth(path: str) -> Column:
    return (F.length(path) / STEP).cast("int")


def build(conversations: DataFrame, container: int = CONTAINER) -> DataFrame:
    """The nodes of the prefix trie of all conversations (``conv_id``, ``turns``: an array of ``role`` and ``text``).

    A node stands for the first ``depth`` turns of its members, the conversations that begin with them. Columns: ``conv_id``,
    the smallest member; ``depth``; ``parent_conv_id``, null for the root; ``n_convs``; ``n_children``; ``n_leaves`` in its subtree;
    ``saved_tokens``, the code points that its subtree saves if each turn is read once per node; and ``ends_sha256``, the
    digest of the comma-joined ids of the members that end there.

    Null or no turns make a conversation of the root alone; a null role or text is empty. Rows without conv_id are left out; repeated rows
    count as often as they occur. An empty table has no nodes. One conversation's path must fit in a row. Other
    columns may have any name. No container holds more than ``container`` different conversations.
    """
    checkpoint_root(conversations.sparkSession)
    paths = distinct_paths(conversations).withColumn("end", _key("path", _depth("path"))).checkpoint()
    steps = paths.select("end", "path", F.explode(F.sequence(F.lit(0), _depth("path"))).alias("d")).select("end", "d", _key("path", F.col("d")).alias("key"))
    # Most paths may pass one head. Its steps are split over ``container`` tasks; as each head has more paths
    # than that, the copies of the heads stay fewer than the steps.
    split = F.pmod(F.xxhash64("end"), F.lit(container)).cast("int").alias("split")
    burst = (steps.groupBy("key").count().where(F.col("count") > container)
             .select("key", F.explode(F.sequence(F.lit(0), F.lit(container - 1))).alias("split")))
    bursts = steps.select("end", "d", "key", split).join(burst, ["key", "split"]).groupBy("end").agg(F.max("d").alias("burst"))
    paths = paths.join(bursts, "end", "left").withColumn("burst", F.coalesce("burst", F.lit(-1))).checkpoint()

    inner = paths.where(_depth("path") > F.col("burst")).select(_key("path", F.col("burst") + 1).alias("container"), "burst", "path", "low", "n", "ends")
    nodes = (inner.repartition("container").sortWithinPartitions("container", "path")
             .mapInArrow(_sweep_containers, f"{NODE}, heads binary").checkpoint())

    # Heads: members come from the paths through them, the rest from the containers and heads below.
    through = paths.where("burst >= 0").select("*", F.explode(F.sequence(F.lit(0), F.col("burst"))).alias("depth"))
    ends_here = _depth("path") == F.col("depth")
    chars = F.when(F.col("depth") > 0, F.conv(F.hex(F.substring("path", F.col("depth") * STEP - 3, F.lit(4))), 16, 10).cast("long")).otherwise(0)
    heads = (through.select(_key("path", F.col("depth")).alias("key"), "depth", "n", "low", "end", chars.alias("chars"), F.when(ends_here, F.col("ends")).alias("ends"))
             .groupBy("key").agg(F.min("depth").alias("depth"), F.sum("n").alias("n_convs"), F.min("low").alias("conv_id"), F.min("chars").alias("chars"),
                                 F.coalesce(F.max("ends"), F.lit(NO_ENDS)).alias("ends_sha256"), F.min("end").alias("end")))
    heads = heads.join(paths.select("end", "path"), "end").withColumn("path", F.substring("path", F.lit(1), F.col("depth") * STEP)).drop("end").checkpoint()
    own = ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")
    below = (nodes.where("heads IS NOT NULL").select("heads", _depth("heads").alias("parent"), "n_leaves", "saved_tokens")
             .union(heads.select("path", F.col("depth") - 1, F.lit(0), own)))
    ancestors = F.explode(F.sequence(F.lit(0), _depth("heads"))).alias("d")
    sums = (below.select("*", ancestors).groupBy(_key("heads", F.col("d")).alias("key"))
            .agg(F.count_if(F.col("d") == F.col("parent")).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    names = heads.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # A container's top hangs on the last head of its path.
    tops = nodes.drop("parent_conv_id").where("heads IS NOT NULL").join(names, _key("heads", _depth("heads")) == F.col("parent_key"))
    heads = heads.join(sums, "key").join(names, (F.col("depth") > 0) & (_key("path", F.col("depth") - 1) == F.col("parent_key")), "left")
    return nodes.where("heads IS NULL").select(*NODE_COLUMNS).union(tops.select(*NODE_COLUMNS)).union(heads.select(*NODE_COLUMNS))
