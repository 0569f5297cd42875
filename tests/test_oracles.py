"""Every query with a DuckDB statement of its result matches that statement."""

from __future__ import annotations

import importlib

import pytest

from tests.helpers import compare, data_dir

MODULES = ["cleaning", "text", "keywords", "sentiment", "themes", "warehouse", "landing", "streams", "history"]


def _pairs():
    for m in MODULES:
        mod = importlib.import_module(f"revlens.plans.{m}")
        for attr in dir(mod):
            name = attr[: -len("_SQL")].lower()
            if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(mod, name):
                yield name, getattr(mod, name), getattr(mod, attr)


PAIRS = sorted(_pairs())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_duckdb(spark, scale, name, query, sql):
    base = data_dir(scale)
    got, want = compare(query(spark, base), sql, base)
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{name}: {len(bad)} differing rows, first {bad[:2]}"
