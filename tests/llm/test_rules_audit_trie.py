"""Rule voting, filter audit and conversation trie against plain versions, on small rows that the tests make up."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import audit, rules, trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "é ñ 😀\x00 Ab#", "x" * 200_000, "word " * 30_000, "a\x85b\xa0c 　 d", "same\nsame\n\nsame\r\n same"]


def made_up_texts(seed, n=150):
    rng = random.Random(seed)
    pieces = ["ka", "Lo", "mi$", "é", "😀😀", "|", "supercalifragilistic" * 4, "12345678", "123456789", "ka"]
    return ODD_TEXTS + ["".join(rng.choice(pieces) + rng.choice(" \n\t ") for _ in range(rng.choice([3, 12, 60, 400]))) for _ in range(n)]


def plain_repeats(words, width=8):
    runs = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
    return len({i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(width)})


def test_rule_measures_equal_plain_counts(spark):
    texts = [t for t in made_up_texts(1, 80) if t is None or len(t) < 5000] + ["a b c d e f g h i " * 3, "a " * 9, "a " * 8]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", rules.measure(F.col("text")).alias("m")).collect()
    for row in rows:
        text = texts[row.i] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), plain_repeats(words), len(set(words)))
        assert tuple(row.m)[:6] == want, text[:80]


def test_estimated_rules_separate_classes_without_labels():
    rng = np.random.default_rng(2)
    good = rng.random(4000) < 0.8
    right = np.where(rng.random((4000, 6)) < 0.95, good[:, None], ~good[:, None])
    cast = np.where(rng.random((4000, 6)) < 0.2, rules.ABSTAIN, np.where(right, rules.PROSE, rules.JUNK))
    patterns, where, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    model = rules.estimate(patterns, counts.astype(float))
    odds = model.prior + sum(model.weights[r, cast[:, r]] for r in range(6))
    assert ((odds > 0) == good).mean() > 0.98


def test_prose_is_kept_and_junk_is_not(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9))) for _ in range(n)) + "."
    docs = [(i, prose(120), "good") for i in range(80)] + [(i, " ".join(w + "&&%" for w in prose(120).split()), "junk") for i in range(15)]
    df = spark.createDataFrame(docs, "doc_id long, text string, votes string")  # a column named like one of the result's
    rows = rules.judge(df.withColumnRenamed("votes", "kind"), ["doc_id", "kind"]).collect()
    assert len(rows) == 95 and all((r.quality >= 0.5) == (r.kind == "good") for r in rows)


def test_rules_on_odd_and_no_texts(spark):
    docs = spark.createDataFrame([(None, t) for t in ODD_TEXTS * 2], "doc_id long, text string")
    rows = rules.judge(docs, ["doc_id"]).collect()
    assert len(rows) == 2 * len(ODD_TEXTS) and all(0 <= r.quality <= 1 for r in rows)
    assert rules.judge(docs.where("false"), ["doc_id"]).collect() == []


def test_transducer_counts_equal_plain_counts(spark):
    texts = made_up_texts(4)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").coalesce(1).select("i", audit.measure(F.col("text")).alias("m")).collect()
    for row in rows:
        text = texts[row.i] or ""
        words = WORD.findall(text)
        assert tuple(row.m) == (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))), text[:80]


def test_words_of_equal_hash_stay_apart(monkeypatch):
    monkeypatch.setattr(audit, "mix", lambda x: x & np.uint64(3))
    text = " ".join(f"w{i % 37}{'x' * (i % 5 * 6)}" for i in range(300)).encode()
    got = audit.measure_block(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert got[0, 1] == len(set(text.split()))


def plain_audit(rows):
    """``rows``: (part, set of failed letters, good, toxic)."""
    out = {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                removed = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                failing = sum(letter in r[1] for r in mine)
                shapley[letter] += len(removed)
                out[part, order, step] = [len(left), len(removed), failing - len(removed), sum(r[1] == {letter} for r in mine),
                                          sum(bool(r[2]) for r in removed), sum(bool(r[3]) for r in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_audit_equals_applying_every_order(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), {x for x in "ABCDE" if rng.random() < 0.4}, rng.choice([True, False, None]), rng.random() < 0.3) for _ in range(200)]
    df = spark.createDataFrame([(p, [x in f for x in "ABCDE"], g, t) for p, f, g, t in rows], "part string, fails array<boolean>, n boolean, mask boolean")
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in audit.audit_orders(df, "part", {"good_lost": "n", "toxic_lost": "mask"}).collect()}
    assert got == plain_audit(rows)
    assert audit.audit_orders(df.where("false"), "part", {}).collect() == []


def test_copies_are_found_across_the_table(spark):
    rows = [(3, "same"), (1, "same"), (1, "same"), (None, "same"), (2, None), (5, ""), (4, "other")]
    checked = audit.check_documents(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    assert sorted((r.doc_id or 0, r.fails[4]) for r in checked.collect()) == [(0, False), (1, False), (1, False), (2, False), (3, True), (4, False), (5, True)]


def plain_trie(conversations):
    members, out = {}, []
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv_id, len(turns) == d))

    def visit(node):
        below = [visit(k) for k in members if len(k) == len(node) + 1 and k[:-1] == node]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(s for _, s in below)
        leaves = sum(n for n, _ in below) or 1
        ends = ",".join(map(str, sorted(c for c, end in members[node] if end)))
        above = min(c for c, _ in members[node[:-1]]) if node else None
        out.append((min(c for c, _ in members[node]), len(node), above, len(members[node]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if members:
        visit(())
    return sorted(out, key=str)


# The roles and texts of these chat turns are made up.
@pytest.mark.parametrize("container", [1, 3, 1024])
def test_trie_equals_plain_trie(spark, container):
    rng = random.Random(6)
    turns = [("user", "hi"), ("user", "hi there"), ("assistant", "é😀"), (None, None), ("", "userhi"), ("user", "")]
    rows = [(i - 20, [rng.choice(turns[: 2 + i % 5]) for _ in range(rng.randrange(6))]) for i in range(120)]
    rows += [(200 + i, [("system", "rules"), ("user", "go")]) for i in range(50)] + [(7, None), (7, []), (300, [("user", "again")] * 200), (301, [("user", "again")] * 199)]
    df = spark.createDataFrame([(c, t, "x") for c, t in rows], "conv_id long, turns array<struct<role: string, text: string>>, path string")
    assert sorted(map(tuple, trie.build(df, container).collect()), key=str) == plain_trie(rows)


def test_trie_of_no_conversations(spark):
    df = spark.createDataFrame([(None, [("user", "no id")])], "conv_id long, turns array<struct<role: string, text: string>>")
    assert trie.build(df).collect() == []
