"""Reference DuckDB SQL for testing the built-in queries that can be expressed in SQL."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LINES_EXPR = "string_split(text, chr(10))"
_NUMBERED_DOCS_SQL = (
    "SELECT doc_id, text, source, row_number() OVER () AS doc FROM documents"
)

NEAREST_VECTORS_SQL = """
WITH parts AS (
    SELECT vec_id, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS weight,
        generate_subscripts(embedding, 1) AS term
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, sum(asked.weight * found.weight)::BIGINT AS score
    FROM parts AS asked JOIN parts AS found USING (term)
    WHERE asked.vec_id % 20 = 0 AND asked.vec_id != found.vec_id GROUP BY ALL)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""

# The columns of ``quality_filter_results`` that precede the adaptive filter result.
BASE_COUNTS_SQL = rf"""
WITH docs AS MATERIALIZED (SELECT *, {_WORDS_EXPR} AS words FROM ({_NUMBERED_DOCS_SQL})),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc, place,
        word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS three
    FROM placed WINDOW next AS (PARTITION BY doc ORDER BY place)),
covered AS (
    SELECT doc, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc, three) > 1)),
counted AS (
    SELECT *, list_filter({_LINES_EXPR}, lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM docs
    LEFT JOIN (SELECT doc, count(DISTINCT place) AS n FROM covered GROUP BY doc) USING (doc))
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    coalesce(len(regexp_extract_all(text, '[#*$%&|<>]')), 0) AS n_symbols,
    coalesce(len(lines) - len(list_distinct(lines)), 0) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM original AS revisits
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, original, NULL) AS refers_to
FROM payloads
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source) AS host_pages FROM ({_NUMBERED_DOCS_SQL})),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (SELECT doc, source, host_pages, unnest({_LINES_EXPR}) AS line,
        generate_subscripts({_LINES_EXPR}, 1) AS place FROM docs)),
judged AS (
    SELECT *, count(DISTINCT doc) OVER (PARTITION BY source, bare) AS pages,
        bare != '' AND pages >= 5 AND pages / host_pages > 0.02 AS dropped
    FROM lines),
rebuilt AS (
    SELECT doc, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS kept
    FROM judged GROUP BY doc)
SELECT doc_id, source, kept AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_dropped, 0) AS n_dropped_lines
FROM (SELECT doc, doc_id, source FROM docs) LEFT JOIN rebuilt USING (doc)
"""
