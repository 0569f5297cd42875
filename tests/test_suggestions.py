"""Suggested keywords and replies match plain loops over small rows that the tests make up."""

import datetime as dt
import random

import pytest

from revlens.operators.coverage import covering_words
from revlens.operators.replies import suggested_replies
from revlens.operators.themes import unmatched
from tests.helpers import stored_bytes

RECORDS = ("review_id string, app_id string, content string, score int, at timestamp_ntz, fetched_at timestamp_ntz, "
           "reply_content string, replied_at timestamp_ntz")


def greedy(rows, n):
    """The same choices by a plain loop."""
    left, found = [set(r) for r in rows], []
    while len(found) < n and any(left):
        count = lambda w: sum(w in r for r in left)
        word = min(set().union(*left), key=lambda w: (-count(w), w))
        found.append((word, count(word)))
        left = [r for r in left if word not in r]
    return found


@pytest.mark.parametrize("n,shortlist", [(20, 500), (6, 500), (20, 2), (20, 1)])
def test_covering_words_match_a_plain_loop(spark, n, shortlist):
    rng = random.Random(n + shortlist)
    rows = [[rng.choice("abcdefghijklmno") + rng.choice("é\U0001F600�") for _ in range(rng.randrange(5))] for _ in range(150)]
    got = covering_words(spark.createDataFrame([(r,) for r in rows], "words array<string>"), n, shortlist).orderBy("rank").collect()
    want = greedy(rows, n)
    assert [(r.word, r.added) for r in got] == want and [r.rank for r in got] == list(range(1, len(want) + 1))
    assert got[-1].covered_share == sum(k for _, k in want) / len(rows)


def test_covering_words_without_words(spark):
    assert covering_words(spark.createDataFrame([], "words array<string>")).collect() == []
    assert covering_words(spark.createDataFrame([([],)], "words array<string>")).collect() == []


def test_unmatched_rows(spark):
    rules = spark.createDataFrame([(1, "Access", ["login", None]), (2, "Speed", ["slow"]), (3, "None", None)],
                                  "theme_rank int, theme string, keywords array<string>")
    rows = spark.createDataFrame([("Cannot LOGIN",), ("so slowly",), ("nice",), ("",), (None,)], "review string")
    assert {r.review for r in unmatched(rows, rules).collect()} == {"nice", "", None}
    assert unmatched(rows, rules.limit(0)).count() == 5


def made_up_reviews(rng, n):
    """Store records with few words, so that ties, equal texts and texts without an answered match occur."""
    day = lambda k: dt.datetime(2024, 1, 1) + dt.timedelta(days=k)
    words = ["App", "bad!", "slow", "login", "crash", "update", "fees", "otp", "card", "pin", "app", "help", "never", "opens"]
    text = lambda: rng.choice([None, "", "!!"]) if rng.random() < 0.1 else " ".join(words[int(rng.random() ** 2 * len(words))] for _ in range(rng.randrange(1, 9)))
    return [(f"r{rng.randrange(n)}" if rng.random() > 0.02 else None, rng.choice(["a", "a", "b", None]), text(), rng.choice([None, 1, 1, 2, 4]), day(i), day(i + 1),
             f"reply {i}" if rng.random() < 0.3 else None, day(i + 2)) for i in range(n)]


@pytest.mark.parametrize("seed", range(3))
def test_suggested_replies_are_the_most_similar(spark, seed):
    records = made_up_reviews(random.Random(seed), 250)
    latest = {r[0]: r for r in records if r[0]}  # records are made in order of time
    replies = {}
    for r in records:
        if r[6]:
            replies.setdefault(r[0], set()).add(r[6])
    words = {k: set("".join(c for c in (r[2] or "").lower() if c.isalpha() or c == " ").split()) for k, r in latest.items()}
    alike = lambda a, b: len(words[a] & words[b]) / max(1, len(words[a] | words[b]))
    want = {}
    for k, r in latest.items():
        if k not in replies and r[3] in (1, 2) and r[1]:
            best = max((alike(k, o) for o in replies if o and latest[o][1] == r[1]), default=0)
            if best:
                want[k] = best
    got = suggested_replies(spark.createDataFrame(records, RECORDS)).collect()
    assert {r.review_id: r.similarity for r in got} == want and len(got) == len(want) > 20
    for r in got:
        assert alike(r.review_id, r.similar_to) == r.similarity and r.reply in replies[r.similar_to]
        assert latest[r.similar_to][1] == latest[r.review_id][1]


def test_suggested_replies_without_records(spark):
    assert suggested_replies(spark.createDataFrame([], RECORDS)).collect() == []


def test_suggested_replies_move_long_texts_few_times(spark):
    """The words of a text move with the text, not with each of its words."""
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = lambda: " ".join("".join(rng.choices(letters, k=2)) for _ in range(600))  # made up for the test
    day = dt.datetime(2024, 1, 1)
    records = [(f"r{i:02}", "a", text(), 1, day, day, f"reply {i}" if i % 2 else None, day) for i in range(60)]
    words = {r[0]: set(r[2].split()) for r in records}
    want = {a: max(len(words[a] & words[b]) / len(words[a] | words[b]) for b in words if int(b[1:]) % 2) for a in words if int(a[1:]) % 2 == 0}
    rows = spark.createDataFrame(records, RECORDS)
    before = stored_bytes(spark)
    assert {r.review_id: r.similarity for r in suggested_replies(rows).collect()} == want
    assert stored_bytes(spark) - before < 20 * sum(8 * len(w) for w in words.values())


def test_suggested_replies_in_several_blocks(spark):
    rows = spark.createDataFrame(made_up_reviews(random.Random(9), 250), RECORDS)
    found = lambda **how: {r.review_id: r.similarity for r in suggested_replies(rows, **how).collect()}
    assert found(block=7) == found() != {}
