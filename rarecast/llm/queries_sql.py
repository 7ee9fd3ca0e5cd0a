"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from rarecast.llm.boilerplate import MAX_RATIO, MIN_PAGES

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TEXT_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD_PATTERN}') AS words,
           [it FOR it IN string_split(body, chr(10)) IF regexp_matches(it, '{_WORD_PATTERN}')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), windows AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER five AS phrase
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

TEXTS_WITHOUT_BOILERPLATE = f"""
WITH pages AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents
), placed AS (
    SELECT doc_id, source, host_pages, unnest(lines) AS line, unnest(range(len(lines))) AS place
    FROM pages
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS line_pages
    FROM (SELECT *, trim(line, E' \\t\\n\\f\\r' || chr(11)) AS bare FROM placed)
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(line, chr(10) ORDER BY place) AS text
    FROM counted
    WHERE bare = '' OR line_pages < {MIN_PAGES} OR line_pages / host_pages <= {MAX_RATIO}::DOUBLE
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(len(lines), 0) AS n_lines, n_lines - coalesce(n, 0) AS n_dropped,
       CASE WHEN lines IS NOT NULL THEN coalesce(text, '') END AS text
FROM pages LEFT JOIN kept USING (doc_id)
"""
