"""Search, join, mixing, tokenizing and fingerprint operators on small rows that the tests make up."""

import os
import random

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from revlens.llm import bpe, fingerprints, jaccard, mixing, neighbours
from revlens.llm.components import connected_components
from revlens.llm.hashing import shingle_sets

DOC = "doc_id long, text string"


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-1000, 1000), 60)
    edges = list(zip(ids[:25], ids[1:26])) + [(ids[30], x) for x in ids[31:50]] + [(ids[50], ids[50]), (ids[51], ids[52]), (ids[52], ids[51])]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    groups = [ids[:26], ids[30:50], ids[51:53]]
    assert got == {x: min(g) for g in groups for x in g}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def similar_texts(rng):
    """Families of edited copies around the threshold, exact copies, short and odd texts."""
    rows, n = [], 0
    for _ in range(12):
        base = words(rng, rng.randint(5, 120), 3000)
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            rows.append((n, " ".join(copy)))
            n += 1
    rows += [(n + i, t) for i, t in enumerate(["", None, "  ", "a b", "A  b", "a b c", "b a", None])]
    rng.shuffle(rows)
    return rows + rows[:3] + [(None, rows[0][1])]


def brute_components(rows, percent):
    sets = [(i, {tuple((t or "").lower().split()[k:k + 5]) for k in range(max(1, len((t or "").split()) - 4))} if (t or "").split() else set()) for i, t in rows]
    root = {i: i for i, _ in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if i is not None and j is not None and a and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return sorted(((i is None, i or 0), len(s), -1 if i is None else root[i]) for i, s in sets)


def test_similar_documents_match_brute_force(spark, monkeypatch):
    for seed, block in ((1, 2048), (2, 3)):  # a small block makes every family meet in pairs of blocks
        monkeypatch.setattr(jaccard, "BLOCK_SETS", block)
        rows = similar_texts(random.Random(seed))
        got = jaccard.similar_documents(spark.createDataFrame(rows, DOC).repartition(4)).collect()
        assert sorted(((r.doc_id is None, r.doc_id or 0), r.n_shingles, -1 if r.component_id is None else r.component_id) for r in got) == brute_components(rows, 75)
    assert jaccard.similar_documents(spark.createDataFrame([], DOC)).collect() == []


def test_linked_sets_of_a_large_family_meet_and_distant_sizes_do_not(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 4)
    for percent in (50, 75, 100):
        members = spark.createDataFrame([(n, 1, n) for n in range(1, 70)] + [(100 + n, 2, 60) for n in range(3)], "class long, family long, n_shingles int")
        rows = jaccard.with_tiles(members, percent).collect()
        met = {r["class"]: {(t.row, t.column) for t in r.tiles} for r in rows}
        assert all(met[s] & met[t] for t in range(1, 70) for s in range(1, t + 1) if 100 * s >= percent * t)
        assert not any(met[s] & met[t] for t in range(1, 70) for s in range(1, t) if 100 * 100 * s < 0.98 * percent * percent * t and percent < 100)
        assert len({frozenset(met[100 + n]) for n in range(3)}) == len(met[100]) == 1
        sizes = {}
        for tiles in met.values():
            for tile in tiles:
                sizes[tile] = sizes.get(tile, 0) + 1
        assert max(sizes.values()) <= 8 * jaccard.BLOCK_SETS


def test_index_lists_are_joined_however_many_a_task_has():
    n = (1 << 23) + 5
    shingle = np.concatenate([np.arange(n), [0, n - 2, n - 1]])
    node, size = np.arange(len(shingle)), np.full(len(shingle), 10)
    a, b, (left, *_) = jaccard.chain(shingle, node, size, size, 75)
    assert list(zip(a.tolist(), b.tolist())) == [(0, n), (n - 2, n + 1), (n - 1, n + 2)] and len(left) == n


def test_index_entries_take_few_bytes():
    rng = np.random.default_rng(1)
    entries = [rng.integers(0, 1 << bits, 1000) for bits in (48, 48, 31, 31)]
    packed = jaccard.pack(entries)
    assert len(packed) == 20 * 1000
    assert all((a == b).all() for a, b in zip(jaccard.unpack(packed), entries, strict=True))


def test_texts_without_possible_links_are_not_moved(spark):
    ids = [*range(3000), -5, 2**62]
    members = spark.createDataFrame([(i,) for i in (0, 17, 2999, -5, 2**62)], "doc_id long")
    moved = jaccard.texts_of(spark.createDataFrame([(i, f"text {i}") for i in ids], DOC), members).collect()
    assert {r.doc_id: r.text for r in moved} == {i: f"text {i}" for i in (0, 17, 2999, -5, 2**62)}
    assert jaccard.texts_of(spark.createDataFrame([(1, "x")], DOC), members.where("false")).collect() == []


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 90)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 16)).astype(np.float32)
    x[50:120] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7, x[7].tolist())]
    bad = [(1000, None), (1001, [0.0] * 16), (1002, [None] + [1.0] * 15), (1003, [float("nan")] * 16), (None, [1.0] * 16), (1005, [float("inf")] * 16), (1010, [])]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").repartition(5)
    got: dict = {}
    for r in neighbours.nearest(df, "vec_id % 5 = 0", k=10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    products = x.astype(float) @ x.astype(float).T
    assert set(got) == set(range(0, 300, 5))
    for q, found in got.items():
        want = sorted((-round(products[q, i], 9), i) for i in range(300) if i != q)[:10]
        assert [(-round(s, 9), i) for _, i, s in sorted(found)] == want
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (5, [1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest(few, "vec_id % 5 = 0").collect()] == [(0, 1, 1, 0.5)]


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(words(rng, rng.randint(0, 60))), None if i % 11 == 0 else "hot" if i % 3 == 0 else f"s{i % 4}", i) for i in range(900)]
    rows += rows[:5] + [(None, None, "s1", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = [r.row.asDict() | {"mix": r.mix.asDict()} for r in mixing.mix(df).collect()]
    assert len(mixed) == len(rows)
    sizes: dict = {}
    for r in mixed:
        assert r["mix"]["size"] == len((r["text"] or "").split())
        s = sizes.setdefault(r["source"], [0, 0, r["mix"]["target"], r["mix"]["source_size"]])
        s[0] += r["mix"]["size"]
        s[1] += r["mix"]["size"] * len(r["mix"]["shards"])
        assert len(r["mix"]["shards"]) <= 2
    want = filled({k: v[0] for k, v in sizes.items()})
    for source, (size, taken, target, source_size) in sizes.items():
        assert size == source_size and abs(target - want[source]) < 1e-6 * target and abs(taken - target) <= 60
    again = {(r["doc_id"], r["text"]): r["mix"]["shards"] for r in mixed}
    assert again == {(r.row.doc_id, r.row.text): r["mix"].shards for r in mixing.mix(df.repartition(7)).collect()}
    arranged = mixing.arrange(mixing.mix(df))
    assert arranged.columns == df.columns and arranged.count() == sum(len(r["mix"]["shards"]) for r in mixed)
    assert mixing.mix(df.where("false")).collect() == []


def test_mix_of_texts_without_words_takes_nothing(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, " \n", None)], "doc_id long, text string, source string")
    rows = mixing.mix(df).collect()
    assert sorted((r.row.doc_id, r.mix.size, r.mix.target, r.mix.shards) for r in rows) == [(i, 0, 0.0, []) for i in (1, 2, 3)]
    assert mixing.arrange(mixing.mix(df)).collect() == []


def filled(sizes):
    """Targets by repeated resharing of what exceeds twice a source's size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        free = [s for s in order if s not in full]
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        target = {s: 2 * sizes[s] if s in full else rest * weight[s] / sum(weight[f] for f in free) for s in order}
        over = {s for s in free if target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


def test_tokens_equal_reference_library_and_decode_to_the_text(spark):
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={p: i for i, p in enumerate(ranks.pieces)}, special_tokens={})
    rng = random.Random(4)
    texts = ["", "a", "Hello  world's\n\n  new\tline ", "naïve Ünï 😀😀 日本語  x", "<|endoftext|>", "ab" * 5000, "x" * 129, "\x00\x01"]
    texts += ["".join(rng.choice("abetTs 'é\n1.😀") for _ in range(rng.randint(1, 400))) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts + [None])), DOC)
    ids = df.select("text", bpe.encode(F.col("text"), ranks, df).alias("ids"))
    for r in ids.select("text", "ids", bpe.decode(F.col("ids"), ranks, df).alias("back")).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_fingerprints_estimate_and_merge(spark):
    rng = random.Random(5)
    base = words(rng, 3000, 10**6)
    texts = {"a": base[:2000], "b": base[1000:3000], "half": base[:1000], "short": base[:3], "none": []}
    df = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()] + [("null", None)], "name string, text string")
    prints = df.select("name", fingerprints.fingerprint(F.col("text")).alias("fingerprint"))
    f = {r.name: fingerprints.unpack(r.fingerprint) for r in prints.collect()}
    assert abs(fingerprints.likeness(f["a"], f["b"]) - 1 / 3) < 0.15
    assert fingerprints.inside(f["half"], f["a"]) > 0.8 and abs(fingerprints.inside(f["a"], f["half"]) - 0.5) < 0.2
    assert abs(fingerprints.count(f["a"]) / 1996 - 1) < 0.3 and fingerprints.count(f["short"]) == 1
    assert fingerprints.likeness(f["none"], f["null"]) == 1 and fingerprints.likeness(f["none"], f["a"]) == 0
    merged = fingerprints.merge(prints.where("name in ('a', 'b')").withColumn("g", F.lit(1)), ["g"]).first().fingerprint
    both = np.unique(np.concatenate(list(shingle_sets(pa.array([" ".join(texts["a"]), " ".join(texts["b"])])))))
    assert merged == fingerprints.pack(both[:fingerprints.SIZE])
