"""DuckDB SQL reference implementations of selected corpus queries, used as test oracles."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

PAGE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
SELECT page_id, payload_bytes, payload_digest,
       if(original IS DISTINCT FROM page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""

UNREPEATED_WORDS = f"""
WITH split AS (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words
    FROM documents),
windows AS (
    SELECT doc, nth, word, string_agg(word, ' ') OVER onward AS run, count(*) OVER onward AS width
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS nth FROM split)
    WINDOW onward AS (PARTITION BY doc ORDER BY nth ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
kept AS (
    SELECT doc, nth, word
    FROM (SELECT *, width = 35 AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM windows)
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc ORDER BY nth ROWS 34 PRECEDING))
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY nth), '')) AS kept_sha256
FROM (SELECT doc, doc_id, len(words) AS n_words FROM split) LEFT JOIN kept USING (doc)
GROUP BY doc, doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{_UPPER_CASE}', '{_UPPER_CASE.lower()}'), {_WORD_PATTERN}) AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER onward AS shingle
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS nth FROM split)
    WINDOW onward AS (PARTITION BY doc ORDER BY nth ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY nth = 1 OR count(*) OVER onward = 4),
sizes AS (
    SELECT doc, doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (SELECT a.doc AS one, b.doc AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc, doc_id AS found FROM sizes
    UNION
    SELECT other, found FROM reached JOIN links ON one = doc)
SELECT doc_id, n_shingles, min(found) AS component_id
FROM sizes JOIN reached USING (doc) GROUP BY doc, doc_id, n_shingles
"""
