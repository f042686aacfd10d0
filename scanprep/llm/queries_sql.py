"""Brute-force DuckDB reference SQL for five of the corpus queries. Intended for small tables."""

import string

from scanprep.llm.settings import URL_RULES
from scanprep.llm.words import PUNCTUATION

_ASCII_CASES = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_WORD = r"'[^\x20\x09-\x0D]+'"
_TERM = r"'[^\x00-\x40\x5B-\x60\x7B-\x7F]+'"
_PUNCTUATION = PUNCTUATION.replace("'", "''")
_PLAIN_WORDS = f"regexp_extract_all(translate(text, {_ASCII_CASES}), {_WORD})"
_TRIMMED_WORDS = f"[trim(word, '{_PUNCTUATION}') FOR word IN regexp_extract_all(lower(text), {_WORD})]"
_BARE_WORDS = f"[word FOR word IN {_TRIMMED_WORDS} IF word <> '']"


def _shingles_sql(table: str, words_expr: str) -> str:
    """Build SQL for the distinct five-word shingles per row ``number``, with the ``size`` of each shingle set."""
    return f"""
    SELECT *, count(*) OVER (PARTITION BY number) AS size FROM (
        SELECT DISTINCT number,
            string_agg(word, ' ') OVER (PARTITION BY number ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
                AS shingle
        FROM (
            SELECT number, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (SELECT number, {words_expr} AS words FROM {table}))
        QUALIFY place <= greatest(n_words - 4, 1))"""


# Connected components. Expects ``nodes`` with ``number`` and ``id``, and ``links`` with edges in both directions.
_COMPONENTS = """
reach AS (SELECT number, id FROM nodes UNION SELECT b, id FROM reach JOIN links ON a = number),
components AS (SELECT number, min(id) AS component_id FROM reach GROUP BY number)"""

DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes
    WHERE id IS NOT NULL AND len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT own.number AS a, other.number AS b
    FROM usable own JOIN usable other ON len(own.vector) = len(other.vector) AND own.number <> other.number
    WHERE list_cosine_similarity(own.vector, other.vector) >= 0.9),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = nodes.number) AS n_links, component_id,
    id IS NOT DISTINCT FROM component_id AS kept
FROM nodes JOIN components USING (number)"""

DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (SELECT row_number() OVER () AS number, doc_id AS id, text FROM documents),
shingles AS MATERIALIZED ({_shingles_sql("nodes", _PLAIN_WORDS)}),
usable AS (FROM shingles WHERE number IN (SELECT number FROM nodes WHERE id IS NOT NULL)),
links AS MATERIALIZED (
    SELECT own.number AS a, other.number AS b FROM usable own JOIN usable other USING (shingle)
    GROUP BY a, b, own.size, other.size HAVING 100 * count(*) >= 75 * (own.size + other.size - count(*))),
{_COMPONENTS}
SELECT id AS doc_id, (SELECT count(*) FROM shingles WHERE number = nodes.number) AS n_shingles, component_id,
    id IS NOT DISTINCT FROM component_id AS kept
FROM nodes JOIN components USING (number)"""

BENCHMARK_LEAKS = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS number, doc_id, text FROM documents),
items AS MATERIALIZED (SELECT row_number() OVER () AS number, * FROM (SELECT DISTINCT item_id, text FROM benchmark)),
shares AS (
    SELECT doc.number, item_id, count(*) / item.size AS share
    FROM ({_shingles_sql("docs", _BARE_WORDS)}) doc
    JOIN ({_shingles_sql("items", _BARE_WORDS)}) item USING (shingle)
    JOIN items ON items.number = item.number
    GROUP BY doc.number, item.number, item_id, item.size
    UNION ALL
    SELECT number, item_id, 1
    FROM (SELECT number, ' ' || array_to_string({_BARE_WORDS}, ' ') || ' ' AS line FROM docs)
    JOIN (SELECT item_id, {_BARE_WORDS} AS words FROM items WHERE len(words) BETWEEN 1 AND 4)
        ON contains(line, ' ' || array_to_string(words, ' ') || ' ')),
leaks AS (
    SELECT number, count(DISTINCT [item_id]) AS n_items, max(share) AS containment,
        first(item_id ORDER BY share DESC, item_id NULLS FIRST) AS item_id
    FROM shares WHERE share >= 0.5 GROUP BY number)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items, item_id,
    coalesce(containment, 0) AS containment
FROM docs LEFT JOIN leaks USING (number)"""

URL_VERDICTS = f"""
WITH rules(own_host, own_path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
addresses AS (
    SELECT row_number() OVER () AS number, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_CASES}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, own_host || own_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || own_host) AND starts_with(path, own_path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(own_host || own_path) DESC) = 1"""

SOURCE_DIVERGENCE = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS number, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text
    FROM documents),
uses AS MATERIALIZED (
    SELECT number, lang, source, unnest(regexp_extract_all(translate(text, {_ASCII_CASES}), {_TERM})) AS term
    FROM docs),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT number) >= 30),
counts AS (
    SELECT lang, source, term, count(number)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p FROM counts),
lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 5) // sum(sum(n) + 5) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term),
parts AS (
    SELECT lang, own.source, 'pair' AS part, other.source AS item, coalesce(sum(abs(a.p - b.p)), 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs) own
    JOIN (SELECT DISTINCT lang, source FROM docs) other USING (lang)
    LEFT JOIN (SELECT lang AS own_lang, source, term, p FROM shares) a ON a.own_lang = lang AND a.source = own.source
    LEFT JOIN (SELECT lang AS own_lang, source, term, p FROM shares) b
        ON b.own_lang = lang AND b.source = other.source AND b.term = a.term
    WHERE own.source <> other.source GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares JOIN lang_shares USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50"""
