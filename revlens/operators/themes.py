"""Themes: keyword rules applied to reviews, and theme tables learned from keywords.

A theme table has one row per theme: the group columns (none for a corpus-wide
model), ``theme_rank`` (priority, 1 first), ``theme`` and ``keywords`` (in
keyword rank order).

Assignment gives each review the first theme, by rank, with any keyword that is
a substring of the lower-cased text, else ``Other``.

Learning clusters each group's ranked keywords by k-means on character n-gram
counts (``applyInPandas``, one small group per task call) and names each
cluster by its first three keywords, title-cased.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import char_ngrams, title_case
from revlens.operators.kmeans import char_ngram_matrix, kmeans

from revlens.session import ship_by_value

ship_by_value(__name__)

OTHER = "Other"
NOT_FITTED = "Not Fitted"
GENERAL = "General Themes"
N_THEMES = 5


# ---------------------------------------------------------------- assignment

def _with_matches(rows: DataFrame, themes: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: names of all themes, by rank, with a keyword that occurs in the lower-cased text.

    The theme table enters the plan as one value, whatever its number of keywords. An
    empty keyword occurs in every text; null and empty texts match no theme.
    """
    rules = themes.agg(F.sort_array(F.collect_list(F.struct("theme_rank", "theme", "keywords")))).scalar()
    hits = lambda lowered: F.filter("_rules", lambda rule: F.coalesce(F.exists(
        rule["keywords"], lambda keyword: F.coalesce(F.contains(lowered, keyword), F.lit(False))), F.lit(False)))
    # As the element of an array the text is lower-cased once, not once per keyword.
    found = F.transform(F.array(F.lower(text)), lambda lowered: F.transform(hits(lowered), lambda rule: rule["theme"]))[0]
    return rows.withColumn("_rules", rules).withColumn(out, F.when(F.length(text) > 0, found)).drop("_rules")


def assign_themes(rows: DataFrame, themes: DataFrame | None, text: str = "review",
                  out: str = "identified_theme") -> DataFrame:
    """Add ``out``: the first theme (by rank) with a keyword in lower(text), else Other.

    ``themes`` None means no model was fitted: every row gets ``Not Fitted``.
    """
    if themes is None:
        return rows.withColumn(out, F.lit(NOT_FITTED))
    return _with_matches(rows, themes, text, out).withColumn(out, F.coalesce(F.get(out, 0), F.lit(OTHER)))


def theme_mentions(rows: DataFrame, themes: DataFrame, text: str = "review", out: str = "theme") -> DataFrame:
    """One row per (row, theme) where any keyword of the theme occurs in lower(text)."""
    return _with_matches(rows, themes, text, out).withColumn(out, F.explode(out))


def unmatched(rows: DataFrame, themes: DataFrame, text: str = "review") -> DataFrame:
    """The rows whose lower-cased text holds no keyword of any theme."""
    return _with_matches(rows, themes, text, "_found").where(F.coalesce(F.size("_found"), F.lit(0)) <= 0).drop("_found")


def rating_drivers(rows: DataFrame, themes: DataFrame, group: str = "bank", penalty: float = 1.0) -> DataFrame:
    """Per group and theme: how many reviews mention the theme, and the stars it adds or costs given the others mentioned.

    Effects and a base per group minimise the squared errors of the ratings plus ``penalty`` times the squared effects.
    Spark sums up, per group, how often two themes occur together; only these sums, a square of the number of
    themes, reach the task that solves a group. Rows without group or rating are left out.
    """
    named = themes.select("theme_rank", F.col("theme_rank").cast("string").alias("theme"), "keywords")
    matched = _with_matches(rows.where(F.col(group).isNotNull() & F.col("rating").isNotNull()), named, "review", "mentions")
    alike = (matched.groupBy(F.col(group).alias("name"), F.concat(F.array(F.lit("base")), F.coalesce("mentions", F.array())).alias("terms"))
             .agg(F.count("*").cast("double").alias("n"), F.sum("rating").cast("double").alias("stars")))
    with_each = F.transform("terms", lambda t: F.struct(t, F.col("n"))).cast("array<struct<other: string, total: double>>")
    with_stars = F.array(F.struct(F.lit("stars").alias("other"), F.col("stars").alias("total")))
    sums = (alike.select("name", F.explode("terms").alias("term"), F.concat(with_each, with_stars).alias("others"))
            .select("name", "term", F.inline("others")).groupBy("name", "term", "other").agg(F.sum("total").alias("total")))

    def solve(table: pd.DataFrame) -> pd.DataFrame:
        wide = table.pivot(index="term", columns="other", values="total").fillna(0.0)
        terms = sorted(wide.index)
        together = wide.loc[terms, terms].to_numpy()
        effects = np.linalg.solve(together + np.diag([0.0 if t == "base" else penalty for t in terms]), wide.loc[terms, "stars"].to_numpy())
        return pd.DataFrame({"name": table["name"].iloc[0], "found": [[
            {"term": t, "mentions": int(n), "effect": float(e)} for t, n, e in zip(terms, together.diagonal(), effects)]]})

    solved = sums.groupBy("name").applyInPandas(solve, "name string, found array<struct<term: string, mentions: bigint, effect: double>>")
    rules = themes.agg(F.sort_array(F.collect_list(F.struct("theme_rank", "theme")))).scalar()
    each = solved.select("name", "found", F.explode(rules).alias("rule"))
    own = F.get(F.filter("found", lambda f: f["term"] == F.col("rule.theme_rank").cast("string")), F.lit(0))
    return each.select(F.col("name").alias(group), "rule.theme_rank", "rule.theme", F.coalesce(own["mentions"], F.lit(0)).alias("mentions"),
                       F.coalesce(F.round(own["effect"], 6), F.lit(0.0)).alias("effect"))


def rule_char_ngrams(themes: DataFrame) -> DataFrame:
    """Character 2-, 3- and 4-gram counts of each (theme, keyword)."""
    kws = themes.select("theme_rank", F.explode(F.array_distinct("keywords")).alias("keyword"))
    return (kws.where(F.col("keyword").isNotNull())
            .select("theme_rank", "keyword", F.explode(char_ngrams("keyword")).alias("ngram"))
            .groupBy("theme_rank", "keyword", "ngram").agg(F.count(F.lit(1)).alias("count")))


def theme_names(themes: DataFrame) -> DataFrame:
    """Each keyword group's name: its first three keywords, comma-joined, title-cased."""
    return themes.select("theme_rank", cluster_name(F.col("keywords")).alias("name"))


def cluster_name(keywords: Column) -> Column:
    return title_case(F.array_join(F.slice(keywords, 1, 3), ", "))


# ---------------------------------------------------------------- learning

_ASSIGN_FIELDS = [
    T.StructField("term", T.StringType()),
    T.StructField("term_rank", T.IntegerType()),
    T.StructField("theme_rank", T.IntegerType()),
    T.StructField("fixed_name", T.StringType()),
]


def _cluster_group(variant: str, n_themes: int, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rank", kind="stable").reset_index(drop=True)
        terms, ranks = pdf["term"].tolist(), [int(r) for r in pdf["rank"]]
        n = len(terms)
        out = []
        if variant == "report":
            k = min(n_themes, n // 2)
            if n < n_themes:
                for i in range(n // 3 + 1):
                    for t, r in zip(terms[i:i + 3], ranks[i:i + 3]):
                        out.append((t, r, i + 1, f"Theme {i + 1}"))
                return _frame(pdf, out)
        else:
            k = min(n_themes, n // 3)
            if n < n_themes or k < 2:
                out = [(t, r, 1, GENERAL) for t, r in zip(terms, ranks)]
                return _frame(pdf, out)
        labels = kmeans(char_ngram_matrix(terms), k, seed=seed)
        order: dict[int, int] = {}
        for lab in labels:
            order.setdefault(int(lab), len(order) + 1)
        out = [(t, r, order[int(lab)], None) for t, r, lab in zip(terms, ranks, labels)]
        return _frame(pdf, out)

    return run


def _frame(pdf: pd.DataFrame, rows: list[tuple]) -> pd.DataFrame:
    keys = [c for c in pdf.columns if c not in ("term", "rank", "score")]
    frame = pd.DataFrame(rows, columns=["term", "term_rank", "theme_rank", "fixed_name"])
    for c in reversed(keys):
        frame.insert(0, c, pdf[c].iloc[0] if len(pdf) else None)
    return frame


def cluster_keywords(keywords: DataFrame, group: list[str] | None = None, variant: str = "pipeline",
                     n_themes: int = N_THEMES, seed: int = 42) -> DataFrame:
    """Theme table from ranked keywords (group..., rank, term), one model per group.

    ``variant`` "pipeline": k = min(n_themes, n // 3); fewer than ``n_themes``
    keywords or k < 2 gives one theme, General Themes, holding all keywords.
    ``variant`` "report": k = min(n_themes, n // 2); fewer than ``n_themes``
    keywords gives overlapping themes "Theme i" of keywords i..i+2.
    Clusters are numbered by their best keyword, and keywords keep rank order.
    """
    g = list(group or [])
    if not g:
        keywords = keywords.withColumn("_all", F.lit(0))
    gk = g or ["_all"]
    src = keywords.select(*gk, "rank", "term")
    schema = T.StructType([src.schema[c] for c in gk] + _ASSIGN_FIELDS)
    assigned = src.groupBy(*gk).applyInPandas(_cluster_group(variant, n_themes, seed), schema)
    themes = (assigned.groupBy(*gk, "theme_rank")
              .agg(F.sort_array(F.collect_list(F.struct("term_rank", "term"))).alias("_kw"),
                   F.first("fixed_name", ignorenulls=True).alias("fixed_name"))
              .withColumn("keywords", F.col("_kw.term")))
    named = themes.withColumn("theme", F.coalesce("fixed_name", cluster_name(F.col("keywords"))))
    return named.select(*g, "theme_rank", "theme", "keywords")


def fallback_themes(keywords: DataFrame, group: list[str] | None = None, variant: str = "report",
                    n_themes: int = N_THEMES) -> DataFrame:
    """Themes without clustering, for groups with fewer than ``n_themes`` keywords; other groups are left out.

    "report": themes ``Theme i`` (i = 1 .. n // 3 + 1) of keywords i..i+2,
    overlapping; "pipeline": one theme, General Themes, of all keywords.
    Input rows are (group..., rank, term); output is a theme table.
    """
    g = list(group or [])
    lists = (keywords.groupBy(*g).agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("_kw"))
             .withColumn("_kw", F.col("_kw.term")).where(F.size("_kw") < n_themes))
    if variant == "pipeline":
        return lists.select(*g, F.lit(1).alias("theme_rank"), F.lit(GENERAL).alias("theme"),
                            F.col("_kw").alias("keywords"))
    starts = F.sequence(F.lit(0), F.floor(F.size("_kw") / 3).cast("int"))
    themes = lists.select(*g, "_kw", F.explode(starts).alias("_i"))
    return themes.select(*g, (F.col("_i") + 1).alias("theme_rank"),
                         F.concat(F.lit("Theme "), (F.col("_i") + 1).cast("string")).alias("theme"),
                         F.slice("_kw", F.col("_i") + 1, F.lit(3)).alias("keywords"))
