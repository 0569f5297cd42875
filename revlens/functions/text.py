"""Column expressions for review text: stripping, cleaning, tokens and n-grams.

All of these are built-in Spark expressions (regular expressions and array
higher-order functions), so they run in the JVM next to the scan; nothing
here ships text to Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: ASCII controls
# \t \n \v \f \r, the separators U+001C..U+001F, space, NEL, no-break space,
# and the Unicode space separators, line and paragraph separators.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)

# Words a Treebank-style tokenizer splits in two, as (first part, second part).
SPLIT_CONTRACTIONS = (
    ("can", "not"),
    ("gim", "me"),
    ("gon", "na"),
    ("got", "ta"),
    ("lem", "me"),
    ("wan", "na"),
)

_STRIP_RE = rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
_WS_RUN_RE = rf"[{WHITESPACE_CLASS}]+"
_NOT_LETTER_OR_WS_RE = rf"[^a-z{WHITESPACE_CLASS}]"
_CONTRACTION_RE = r"\b(" + "|".join(rf"{a}(?={b}\b)" for a, b in SPLIT_CONTRACTIONS) + ")"
# Each adjacent pair of words, found as a lookahead at every word start.
_PAIR_RE = r"(?=\b([a-z]+ [a-z]+))"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _STRIP_RE, "")


def clean_basic(c: Column | str) -> Column:
    """Lower-case, then delete everything but a-z and white space; null gives ''."""
    return F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))), _NOT_LETTER_OR_WS_RE, "")


def clean_strict(c: Column | str) -> Column:
    """As :func:`clean_basic`, with white space runs collapsed and ends stripped."""
    return F.trim(F.regexp_replace(clean_basic(c), _WS_RUN_RE, " "))


def tokenize_clean(clean: Column | str) -> Column:
    """Split strictly cleaned text into words, splitting the six fused contractions."""
    text = F.regexp_replace(_col(clean), _CONTRACTION_RE, "$1 ")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, " "))


def tokenize(c: Column | str) -> Column:
    """Word tokens of raw text: strict cleaning, then :func:`tokenize_clean`."""
    return tokenize_clean(clean_strict(c))


def letter_runs(text: Column | str) -> Column:
    """Runs of two or more letters a-z, the token rule of the keyword vectorizer."""
    return F.regexp_extract_all(_col(text), F.lit("[a-z]{2,}"), 0)


def drop_words(tokens: Column | str, words: Iterable[str], min_length: int = 0) -> Column:
    """Drop tokens equal to any of ``words`` or shorter than ``min_length``.

    The word list becomes an ``INSET`` predicate (a hash set lookup per token);
    order and repeats of the remaining tokens are kept.
    """
    stop = sorted(set(words))

    def keep(t: Column) -> Column:
        cond = ~t.isin(stop) if stop else F.lit(True)
        if min_length > 0:
            cond = cond & (F.length(t) >= min_length)
        return cond

    return F.filter(_col(tokens), keep)


def replace_words(tokens: Column | str, mapping: dict[str, str]) -> Column:
    """Replace each token found in ``mapping`` by its value, once; others stay."""
    if not mapping:
        return _col(tokens)
    keys = sorted(mapping)
    lookup = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(mapping[k]))])
    return F.transform(
        _col(tokens),
        lambda t: F.when(t.isin(keys), F.try_element_at(lookup, t)).otherwise(t),
    )


def with_bigrams(tokens: Column | str) -> Column:
    """Tokens (runs of a-z) followed by each adjacent pair joined with one space.

    The pairs come from one regular-expression scan of the space-joined tokens,
    which stays in generated code instead of a per-element lambda.
    """
    t = _col(tokens)
    return F.concat(t, F.regexp_extract_all(F.array_join(t, " "), F.lit(_PAIR_RE), 1))


def truncate_with_ellipsis(c: Column | str, width: int = 80) -> Column:
    """Text of at most ``width`` characters unchanged, else its first ``width`` plus '...'."""
    s = _col(c)
    return F.when(F.length(s) > width, F.concat(F.substring(s, 1, width), F.lit("..."))).otherwise(s)


def title_case(c: Column | str) -> Column:
    """Title-case: a letter at the start or after a non-letter is upper-cased, any other letter lower-cased."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))), "")


def _substring_of(s: Column, n: int):
    return lambda i: F.substring(s, i, F.lit(n))


def char_ngrams(c: Column | str, n_min: int = 2, n_max: int = 4) -> Column:
    """All runs of ``n_min``..``n_max`` consecutive characters, with repeats."""
    s = _col(c)
    parts = []
    for n in range(n_min, n_max + 1):
        count = F.greatest(F.length(s) - (n - 1), F.lit(0))
        idx = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
        parts.append(F.transform(idx, _substring_of(s, n)))
    return F.concat(*parts)
