"""DuckDB reference queries that compute the expected results for the copy log job tests."""

from stowkeep.model.sql import MISSING_PATHS, PATH_OCCURRENCES

LINES = "(SELECT DISTINCT *, coalesce(result = 'OK', false) AS ok FROM copy_log)"

LOG_TOTALS = f"""
WITH totals AS (
    SELECT log_name, count(*) AS n_files_attempted, count(*) FILTER (ok) AS n_files_transferred,
           coalesce(sum(source_size), 0)::BIGINT AS bytes_attempted,
           coalesce(sum(bytes_transferred) FILTER (ok), 0)::BIGINT AS bytes_transferred
    FROM {LINES} GROUP BY log_name)
SELECT *, bytes_attempted / 2 ** 30 AS gib_attempted,
       bytes_transferred / 2 ** 30 AS gib_transferred,
       n_files_attempted = n_files_transferred AS all_files_succeeded,
       bytes_attempted = bytes_transferred AS all_bytes_succeeded
FROM totals
"""

OK_SOURCES = f"SELECT log_name, line_no, source AS path FROM {LINES} WHERE ok"

CLASSIFIED_SOURCES = f"""
SELECT o.path, o.size_bytes, count(DISTINCT destination) AS n_copies,
       count(DISTINCT c.path) AS n_intact,
       CASE WHEN n_intact = 0 THEN 'no_intact_copy'
            WHEN bool_and(c.path IN (SELECT source FROM {LINES} WHERE ok)) THEN 'copy_is_a_source'
            WHEN o.path IN (SELECT path FROM ({PATH_OCCURRENCES})) THEN 'still_mentioned'
            ELSE 'removable' END AS status
FROM {LINES} JOIN bucket_objects o ON o.path = source
LEFT JOIN bucket_objects c ON c.path = destination AND c.size_bytes = o.size_bytes AND c.md5 = o.md5
WHERE ok GROUP BY o.path, o.size_bytes
"""

VERIFIED_DESTINATIONS = f"""
SELECT log_name, line_no, source, destination,
       CASE WHEN o.path IS NULL THEN 'missing'
            WHEN source_size <> size_bytes THEN 'size_differs'
            WHEN l.md5 <> o.md5 THEN 'checksum_differs'
            WHEN source_size = size_bytes AND l.md5 = o.md5 THEN 'verified'
            ELSE 'unverifiable' END AS verdict,
       source IN (SELECT path FROM bucket_objects) AS source_exists
FROM {LINES} l LEFT JOIN (SELECT DISTINCT * FROM bucket_objects) o ON o.path = destination
WHERE ok
"""

ERROR_BREAKDOWN = f"""
SELECT log_name, result, description, count(*) AS n_lines, count(DISTINCT source) AS n_sources,
       coalesce(sum(bytes_transferred), 0)::BIGINT AS wasted_bytes,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM copy_log later
           WHERE later.log_name = l.log_name AND later.source = l.source
             AND later.result = 'OK' AND later.line_no > l.line_no)) AS n_recovered
FROM {LINES} l WHERE NOT ok GROUP BY log_name, result, description
"""

INCURRED_FEES = f"""
WITH priced AS (SELECT * FROM bucket_location WHERE location IN ('US', 'US-CENTRAL1'))
SELECT log_name, count(*) FILTER (ok) AS n_ok,
       count(*) FILTER (ok AND (a.location IS NULL OR b.location IS NULL)) AS n_unpriced,
       coalesce(sum(bytes_transferred) FILTER (ok AND a.location <> b.location), 0)::BIGINT
           AS crossing_bytes,
       0.01::DOUBLE * crossing_bytes / 2 ** 30 AS network_fee,
       n_ok * 0.05::DOUBLE / 10000 AS operations_fee
FROM {LINES}
LEFT JOIN priced a ON starts_with(source, 'gs://') AND a.bucket = split_part(source, '/', 3)
LEFT JOIN priced b
    ON starts_with(destination, 'gs://') AND b.bucket = split_part(destination, '/', 3)
GROUP BY log_name
"""

FINAL_PATHS = f"""
WITH RECURSIVE hops AS MATERIALIZED (
    SELECT source, destination, ended_at,
           row_number() OVER (ORDER BY ended_at, log_name, line_no) AS hop
    FROM {LINES} WHERE ok AND destination IS NOT NULL AND ended_at IS NOT NULL),
successors AS MATERIALIZED (
    SELECT a.hop, min(b.hop) AS successor
    FROM hops a JOIN hops b ON b.source = a.destination AND b.ended_at > a.ended_at GROUP BY a.hop),
walks AS (
    SELECT source AS original_path, min(hop) AS hop, 1 AS n_hops FROM hops GROUP BY source
    UNION ALL
    SELECT original_path, successor, n_hops + 1 FROM walks JOIN successors USING (hop))
SELECT original_path, destination AS final_path, n_hops, ended_at AS arrived_at,
       destination IN (SELECT path FROM bucket_objects) AS final_exists
FROM walks JOIN hops USING (hop) ANTI JOIN successors USING (hop)
"""

MISSING_PATH_STATUS = f"""
SELECT namespace, name, path, n_mentions, final_path,
       CASE WHEN final_exists THEN 'moved' WHEN NOT final_exists THEN 'lost_after_move'
            ELSE 'never_copied' END AS status
FROM ({MISSING_PATHS}) LEFT JOIN ({FINAL_PATHS}) ON original_path = path
"""
