"""Scoring, licence, line and HTML operators on small rows that the tests make up."""

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from revlens.llm import html_text, licenses, lines, quality, toxicity
from revlens.llm.corpus import held_out, training_sample
from revlens.llm.license_texts import TEXTS

DOC = "doc_id long, text string"
ODD = [(None, "no id"), (1, None), (2, ""), (3, " \t\n "), (3, " \t\n "), (4, "x" * 300_000), (5, "é ñ 😀\x00 a")]


def prose(rng, n, extra=()):
    words = ["ka", "lo", "mi", "re", "sun", "tor", "vel", "wen", *extra]
    return " ".join(rng.choice(words) for _ in range(n))


def labelled(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], DOC)
    return docs, spark.createDataFrame([(i, x) for i, (_, x) in enumerate(texts)], "doc_id long, label int")


def test_quality_separates_held_out_documents(spark):
    rng = random.Random(1)
    texts = [(prose(rng, 60), 1) if i % 3 else (" ".join(w + "%%%" for w in prose(rng, 60).split()), 0) for i in range(300)]
    docs, labels = labelled(spark, texts)
    weights = quality.fit(training_sample(docs, labels, "label", 200))
    rows = docs.join(labels, "doc_id").where(held_out(F.col("doc_id"))).select("label", quality.score(F.col("text"), weights, docs).alias("score")).collect()
    assert len(rows) > 30
    assert all((r.score >= 0.5) == (r.label == 1) for r in rows)


def test_toxic_passages_are_found_in_held_out_documents(spark):
    rng = random.Random(2)  # "vilx" and "grumx" are made-up insults
    texts = [(prose(rng, 80), 0) if i % 4 else (prose(rng, 30) + " vilx, grumx vilx " + prose(rng, 30), 1) for i in range(400)]
    docs, labels = labelled(spark, texts)
    model = toxicity.fit(training_sample(docs, labels, "label", 400))
    rows = (docs.join(labels, "doc_id").where(held_out(F.col("doc_id")))
            .select("label", toxicity.passages(F.col("text"), model, docs).alias("p")).collect())
    assert all((r.p.score >= 0.5) == (r.label == 1) for r in rows)
    assert all([(s.first_word, s.end_word) for s in r.p.segments] == [(30, 33)] for r in rows if r.label)


def test_segments_equal_recursive_definition():
    def recursive(x, at=0):
        """The best segment, then those to its left and right."""
        if not len(x) or x.max() <= 0:
            return []
        total, _, i, j = max((x[i:j].sum(), i - j, i, j) for i, j in itertools.combinations(range(len(x) + 1), 2))
        return recursive(x[:i], at) + [(at + i, at + j, total)] + recursive(x[j:], at + j)

    rng = np.random.default_rng(3)
    for _ in range(200):
        x = rng.integers(-1000, 900, rng.integers(1, 14)).astype(float) + rng.random() / 7
        got = toxicity.segments(x)
        assert [g[:2] for g in got] == [w[:2] for w in recursive(x)]


def test_passages_are_significant_as_often_as_stated():
    rng = np.random.default_rng(8)
    values, shares = np.array([-1.0, 1.0]), np.array([0.7, 0.3])
    rate = toxicity.chance_rate(values, shares)
    assert abs(rate - np.log(0.7 / 0.3)) < 1e-6
    texts = [toxicity.segments(rng.choice(values, 500, p=shares)) for _ in range(600)]
    kept = [toxicity.significant(found, 500, rate) for found in texts]
    assert all(texts) and sum(map(bool, kept)) <= 1.5 * toxicity.CHANCE * len(texts)
    faint, clear = (0, 1, 1.0), (5, 40, 30.0)
    assert toxicity.significant([faint, clear], 500, rate) == [clear]


def test_models_without_labels_and_odd_texts(spark):
    docs = spark.createDataFrame(ODD, DOC)
    none = docs.select("text", F.lit(1).alias("label")).where("false")
    weights, model = quality.fit(none), toxicity.fit(none)
    rows = docs.select(quality.score(F.col("text"), weights, docs).alias("q"), toxicity.passages(F.col("text"), model, docs).alias("t")).collect()
    assert len(rows) == len(ODD)
    assert all(r.q == 0.5 and 0 <= r.t.score < 0.5 and r.t.segments == [] for r in rows)


def test_held_out_fold_is_a_fixed_fifth(spark):
    share = spark.range(5000).select(F.avg(held_out(F.col("id")).cast("int"))).first()[0]
    assert 0.17 < share < 0.23
    assert not spark.createDataFrame([(None,)], "id long").select(held_out(F.col("id"))).first()[0]


def test_licence_notices_survive_edits_and_repeats(spark):
    notice = licenses.NOTICES["GPL-3.0"]
    texts = {
        "exact": f"some text before. {notice} and after it",
        "twice": f"{notice}\n{notice}",
        "edited": "x y z this work IS licensed under the terms of GNU General Public License version 3",
        "other": "licensed under CC BY-NC 4.0.",
        "none": "a public version of general work", "empty": "", "null": None, "long": "word " * 50_000 + licenses.NOTICES["MIT"],
    }
    rows = spark.createDataFrame(list(texts.items()), "name string, text string").select("name", licenses.scan(F.col("text")).alias("found")).collect()
    found = {r.name: [(f.license, f.first_word) for f in r.found] for r in rows}
    assert found == {"exact": [("GPL-3.0", 3)], "twice": [("GPL-3.0", 0), ("GPL-3.0", 12)], "edited": [("GPL-3.0", 3)],
                     "other": [("CC-BY-NC-4.0", 0)], "none": [], "empty": [], "null": [], "long": [("MIT", 50_000)]}


def test_usual_licence_texts_and_headers_are_found(spark):
    texts = [("MIT", "Copyright (c) someone. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                     "documentation files (the Software), to deal in the Software"),
             ("GPL-3.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                         "published by the Free Software Foundation; either version 3 of the License, or any later version."),
             ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."), *TEXTS]
    rows = spark.createDataFrame([(i, f"before it {t} after it") for i, (_, t) in enumerate(texts)], DOC).select("doc_id", licenses.scan(F.col("text")).alias("found"))
    assert {r.doc_id: [f.license for f in r.found] for r in rows.collect()} == {i: [name] for i, (name, _) in enumerate(texts)}


def test_notice_without_its_rarest_words_is_found(spark):
    notice = [f"{'long' * (i < 4)}word{i}" for i in range(20)]
    row = spark.createDataFrame([(" ".join(notice[4:]),)], "text string").select(licenses.scan(F.col("text"), {"own": " ".join(notice)}).alias("found")).first()
    assert [(f.license, f.coverage) for f in row.found] == [("own", 0.8)]


def test_patience_chain_is_longest():
    rng = random.Random(4)
    for _ in range(100):
        values = rng.sample(range(50), rng.randint(0, 9))
        best = max((len(c) for n in range(len(values) + 1) for c in itertools.combinations(values, n) if list(c) == sorted(c)), default=0)
        chain = licenses.longest_increasing([(v, i) for i, v in enumerate(values)])
        assert len(chain) == best and chain == sorted(chain)


def dropped(spark, rows, schema=DOC):
    return {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, schema).repartition(3)).collect()}


def test_repeated_passages_stay_once(spark):
    shared = "one\ntwo\nthree\nfour"
    got = dropped(spark, [(1, f"a\n{shared}\nb"), (2, f"{shared}\nc"), (3, f"x\n one \n\ntwo\t\nthree\ny"), (4, "one\ntwo"), (5, None), (6, ""),
                          (7, "p\nq\nr\ns\np\nq\nr"), (8, shared)])
    assert got == {1: f"a\n{shared}\nb", 2: "c", 3: "x\n\ny", 4: "one\ntwo", 5: None, 6: "", 7: "p\nq\nr\ns", 8: ""}


def test_short_texts_stay_once(spark):
    got = dropped(spark, [(1, "one"), (2, " one\n"), (3, "one\ntwo"), (4, "one\n\ntwo"), (5, "two"), (6, "one\ntwo\nthree"), (7, " \n"), (8, " \n")])
    assert got == {1: "one", 2: "", 3: "one\ntwo", 4: "", 5: "two", 6: "one\ntwo\nthree", 7: " \n", 8: " \n"}


def test_line_removal_matches_brute_force(spark):
    rng = random.Random(5)
    docs = [(i, "\n".join(rng.choice("abcd") for _ in range(rng.randint(0, 12)))) for i in range(60)]
    seen, want = set(), {}
    for i, text in docs:
        parts, gone = text.split("\n"), set()
        for at in range(max(1, len(parts) - 2) if text else 0):
            window = tuple(parts[at:at + 3])
            gone |= set(range(at, at + len(window))) if window in seen else set()
            seen.add(window)
        want[i] = "\n".join(p for n, p in enumerate(parts) if n not in gone)
    assert dropped(spark, docs) == want


def test_long_repeated_texts_lose_all_their_lines(spark):
    text = "\n".join(f"line {i}" for i in range(20_000))
    assert dropped(spark, [(1, text), (2, text), (3, text + "\nlast")]) == {1: text, 2: "", 3: "last"}


def test_line_removal_keeps_other_columns_and_repeated_rows(spark):
    schema = "doc_id long, text string, row string, hash int, n_chars long, lines int"
    rows = [(1, "a\nb\nc", "r", 1, 5, 9), (1, "a\nb\nc", "r", 1, 5, 9), (None, "a\nb\nc", None, None, None, None)]
    out = lines.drop_repeated_lines(spark.createDataFrame(rows, schema))
    assert out.columns == ["doc_id", "text", "row", "hash", "n_chars", "lines"]
    assert sorted((r.doc_id or 0, r.text, r.n_chars) for r in out.collect()) == [(0, "a\nb\nc", 5), (1, "", 0), (1, "", 0)]
    assert lines.drop_repeated_lines(spark.createDataFrame([], DOC)).collect() == []


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site name</header>
<nav><a href=x>Home</a></nav><div class="ad">Buy, now, cheap, things</div>
<div id="content"><h1>Title &amp; more</h1><p>First, long   paragraph<br>with a <b>bold, bright</b> word, and several commas.
<p>Second one, also with text, in it.</p><ul><li>item<li>item two</ul></div>
<div class="comments"><p>A reader, who comments, at length, on everything, here</p></div>
<form><p>Sign up</p></form><footer>&copy; someone, somewhere</footer></body></html>"""


def test_article_text_without_page_furniture(spark):
    pages = spark.createDataFrame([(PAGE,), (None,), ("",), ("plain &lt;text&gt;",), ("<p>" * 3000 + "deep",), ("<div>" * 3000 + "deep",), ("<nav>menu",)], "html string")
    got = [r[0] for r in pages.select(html_text.extract(F.col("html"))).collect()]
    assert got == ["Title & more\nFirst, long paragraph with a bold, bright word, and several commas.\n"
                   "Second one, also with text, in it.\nitem\nitem two", "", "", "plain <text>", "deep", "deep", ""]


def test_body_begins_where_an_open_head_ends():
    body = "<h1>Title</h1><p>Some text, in a page."
    for head in ("<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", "<html><head><noscript><img src=x></noscript><link href=x></head><body>",
                 "<head><template><p>part</p></template><script>x</script><body>"):
        assert html_text.main_text(head + body) == "Title\nSome text, in a page."
    assert html_text.main_text("<head><title>T</title>Bare text") == "Bare text"


def test_names_of_furniture_do_not_drop_the_article():
    text = "This is a sentence of the article, and it goes on for a while. " * 3
    article = f"<h1>Title</h1><p>{text}</p><p>{text}</p>"
    want = "\n".join(["Title", text.strip(), text.strip()])
    talk = f"<div class=comments>{f'<p>{text}{text}</p>' * 9}</div>"
    ad = "<div class='sidebar'><p>Buy this, now.</p></div>"
    for name in ("content has-sidebar", "site no-sidebar", "elementor-widget elementor-widget-text-editor", "sidebar-left", "page widget", "comments-open"):
        assert html_text.main_text(f"<body><div class='{name}'>{article}{ad}</div>") == want, name
        assert html_text.main_text(f"<body><div class='{name}'><article>{article}</article>{ad}</div>") == want, name
        assert html_text.main_text(f"<body><div class='{name}'>{article}{talk}</div>{ad}") == want, name
    assert html_text.main_text(f"<body><div>{article}</div>{talk}{ad}") == want


def test_pages_of_sections_keep_all_but_links():
    long, short = "A long paragraph, of many words, that goes on. " * 8, "A paragraph of a shorter section. " * 4
    links = "<ul>" + "<li><a href=x>Some other page</a>" * 9 + "</ul>"
    sections = [f"<h2>One</h2>{f'<p>{long}</p>' * 5}", f"<h2>Two</h2>{f'<p>{short}</p>' * 2}", "<p>Short end."]
    want = "\n".join(["Title", "One", *[long.strip()] * 5, "Two", *[short.strip()] * 2, "Short end."])
    for before, after in (("<section>", "</section>"), ("<div><div>", "</div></div>")):
        page = "".join(before + section + after for section in sections)
        assert html_text.main_text(f"<body><a href=x>Home</a> | <a href=x>About</a><h1>Title</h1>{page}<div>{links}</div>") == want


def test_text_beside_an_article_stays():
    text = "A sentence of the article, which goes on, and on, for a while. " * 4
    article = f"<article><p>{text}</p><p>{text}</p></article>"
    links = "<div>" + "<a href=x>Some other page</a> " * 5 + "</div>"
    rest = "<p>A short lead.</p>", "<article><p>A second one.</p></article>", "<section><h2>More</h2><p>First.</p><p>Second.</p></section>"
    for tag in ("main", "div"):
        page = f"<body><nav>Menu</nav><{tag}><h1>Title</h1>{rest[0]}{article}{links}{rest[1]}{rest[2]}</{tag}><footer>End</footer>"
        assert html_text.main_text(page) == "\n".join(["Title", "A short lead.", text.strip(), text.strip(), "A second one.", "More", "First.", "Second."])


def test_comments_under_a_short_article_go():
    comments = f"<section id=comments>{'<p>What a reader has to say, at some length, about it.</p>' * 9}</section>"
    for page in (f"<article><h1>Title</h1><p>Just this.</p></article>{comments}", f"<article><h1>Title</h1><p>Just this.</p>{comments}</article>"):
        assert html_text.main_text(f"<body>{page}") == "Title\nJust this."


def test_word_hashes_do_not_depend_on_blocks():
    from revlens.llm.hashing import BLOCK_BYTES, shingle_sets

    rng = random.Random(6)
    texts = [prose(rng, n, ("ÄB", "x" * 40)) for n in (0, 1, 4, 5, 6, 90_000, 7, 300)] + [None, "A b\x0bC", "a B c"]
    assert max(len(t or "") for t in texts) > BLOCK_BYTES
    together = list(shingle_sets(pa.array(texts)))
    alone = [next(shingle_sets(pa.array([t], pa.string()))) for t in texts]
    assert all(np.array_equal(a, b) for a, b in zip(together, alone))
    words = [(t or "").replace("\x0b", " ").lower().split() for t in texts]
    assert [len(s) for s in together] == [len({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}) if w else 0 for w in words]
    assert np.array_equal(together[-1], together[-2])
