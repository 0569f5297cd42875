"""Shared fragments of the DuckDB statements that state exact query results.

Each query module keeps, beside a query function ``name``, a constant
``NAME_SQL``: a DuckDB statement over the same tables (registered as views
under their names) that computes the same rows. The test suite compares them.
"""

# Python's Unicode white space as an RE2 character class body.
WS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def basic_sql(expr: str) -> str:
    return f"regexp_replace(lower(coalesce({expr}, '')), '[^a-z{WS}]', '', 'g')"


def strict_sql(expr: str) -> str:
    return f"trim(regexp_replace({basic_sql(expr)}, '[{WS}]+', ' ', 'g'))"


def tokens_sql(expr: str) -> str:
    text = strict_sql(expr)
    for a, b in (("can", "not"), ("gim", "me"), ("gon", "na"), ("got", "ta"), ("lem", "me"), ("wan", "na")):
        text = f"regexp_replace({text}, '\\b{a}{b}\\b', '{a} {b}', 'g')"
    return f"(CASE WHEN {text} = '' THEN []::VARCHAR[] ELSE string_split({text}, ' ') END)"


STOP_LIST_CTE = "stop_list AS (SELECT coalesce(list(DISTINCT word), []::VARCHAR[]) AS sw FROM stop_words)"
LEMMA_MAP_CTE = "lemma_map AS (SELECT MAP(list(token), list(lemma)) AS lm FROM lemmas)"


def content_tokens_sql(expr: str) -> str:
    return f"list_filter({tokens_sql(expr)}, lambda t: length(t) >= 3 AND NOT list_contains(sw, t))"


def lemmatized_sql(expr: str) -> str:
    return f"list_transform({content_tokens_sql(expr)}, lambda t: coalesce(lm[t], t))"


def terms_sql(text: str) -> str:
    """Letter-run tokens of ``text`` minus stop words, plus adjacent pairs."""
    toks = f"list_filter(regexp_extract_all({text}, '[a-z]{{2,}}'), lambda t: NOT list_contains(sw, t))"
    return (f"list_concat({toks}, list_transform(range(1, len({toks})), "
            f"lambda i: {toks}[i] || ' ' || {toks}[i + 1]))")


CLEANED_CTE = f"""firsts AS (SELECT min(ingest_seq) AS s FROM review_rows GROUP BY review_id),
cleaned AS (
  SELECT r.ingest_seq, r.review_id, {strip_sql('r.review')} AS review,
         CAST(r.rating AS INTEGER) AS rating, TRY_CAST(substr(r.date, 1, 10) AS DATE) AS date,
         r.bank, r.source
  FROM review_rows r JOIN firsts f ON r.ingest_seq = f.s
  WHERE r.review IS NOT NULL AND r.rating IS NOT NULL)"""

SCORED_CTE = f"""{CLEANED_CTE},
latest AS (
  SELECT review_id, logits FROM (
    SELECT review_id, logits, row_number() OVER (PARTITION BY review_id ORDER BY scored_at DESC, score_id DESC) AS r
    FROM review_scores WHERE review_id IS NOT NULL) WHERE r = 1),
scored AS (
  SELECT c.*, 
    CASE WHEN l.logits IS NULL THEN NULL
         WHEN 1 / (1 + exp(-abs(l.logits[2] - l.logits[1]))) < 0.6 THEN 'NEUTRAL'
         WHEN l.logits[2] > l.logits[1] THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment_label,
    1 / (1 + exp(-abs(l.logits[2] - l.logits[1]))) AS sentiment_score
  FROM cleaned c LEFT JOIN latest l ON c.review_id = l.review_id)"""


def tfidf_sql(docs_cte: str, group_cols: str, vocab: int, top_k: int, min_docs: int, out_cols: str) -> str:
    """Mean TF-IDF ranking over a ``docs`` CTE with columns (group_cols..., d, terms)."""
    g = group_cols
    return f"""WITH {docs_cte},
occ AS (SELECT {g}, d, unnest(terms) AS term FROM docs),
n AS (SELECT {g}, count(*) AS N FROM docs GROUP BY {g} HAVING count(*) >= {min_docs}),
st AS (SELECT {g}, term, count(*) AS tot, count(DISTINCT d) AS df FROM occ GROUP BY {g}, term),
voc AS (SELECT * FROM (SELECT st.*, row_number() OVER (PARTITION BY {g} ORDER BY tot DESC, term) AS vr FROM st)
        WHERE vr <= {vocab}),
w AS (SELECT {g}, o.d, o.term, count(*) * (ln((1 + n.N) / (1 + voc.df)) + 1) AS w
      FROM occ o JOIN voc USING ({g}, term) JOIN n USING ({g}) GROUP BY {g}, o.d, o.term, n.N, voc.df),
nw AS (SELECT {g}, d, term, w / sqrt(sum(w * w) OVER (PARTITION BY {g}, d)) AS wn FROM w),
sc AS (SELECT {g}, term, sum(wn) / any_value(n.N) AS score FROM nw JOIN n USING ({g}) GROUP BY {g}, term),
rk AS (SELECT *, row_number() OVER (PARTITION BY {g} ORDER BY round(score, 9) DESC, term) AS rank FROM sc)
SELECT {out_cols} FROM rk WHERE rank <= {top_k}"""


LATEST_VERSION_CTE = """latest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id
        ORDER BY "at" DESC, fetched_at DESC, content IS NULL, content, score IS NULL, score,
                 app_version IS NULL, app_version, thumbs_up_count, reply_content, replied_at, lang) AS r
    FROM app_reviews) WHERE r = 1)"""

FIRST_FETCHED_CTE = """firstf AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id
        ORDER BY fetched_at, "at", content IS NULL, content, score IS NULL, score) AS r
    FROM app_reviews) WHERE r = 1)"""

LATEST_RECORD_CTE = """latest_record AS (
  SELECT * FROM app_reviews QUALIFY row_number() OVER (PARTITION BY review_id
      ORDER BY "at" DESC, fetched_at DESC, content IS NULL, content, app_id, score NULLS LAST) = 1)"""
