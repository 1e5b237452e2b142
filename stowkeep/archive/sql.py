"""DuckDB reference queries that compute expected results for testing the archiving jobs."""

from stowkeep.cost.sql import RECOMMENDATIONS
from stowkeep.plans.sql import BUCKET_PAIRS, CLEANED_AGENDA

RANKED_CANDIDATES = f"""
WITH active AS (
    SELECT *, greatest(
        (SELECT max(updated_at) FROM bucket_objects o WHERE o.bucket = w.bucket),
        (SELECT max(submitted_at) FROM submissions s
         WHERE s.namespace = w.namespace AND s.name = w.name)) AS last_active_at
    FROM workspaces w)
SELECT namespace, name, bucket, last_active_at, location, storage_class,
       -cost_difference AS saving, rank() OVER (ORDER BY cost_difference) AS saving_rank
FROM active JOIN ({RECOMMENDATIONS}) USING (namespace, name)
WHERE days_archived = 360 AND cost_difference < 0
  AND epoch_us(last_active_at) <= epoch_us(TIMESTAMP '2025-01-01' - INTERVAL 180 DAY)
  AND access_level IS DISTINCT FROM 'NO ACCESS'
  AND NOT coalesce(list_contains(tags, 'archived'), false)
"""

RECONCILIATION = f"""
WITH entries AS (
    SELECT DISTINCT *,
           workspace_namespace || '.' || workspace_name || '.files_to_remove.txt' AS list_name
    FROM ({CLEANED_AGENDA}) JOIN ({BUCKET_PAIRS}) USING (source_bucket, destination_bucket)),
lines AS (SELECT DISTINCT * FROM copy_log),
objects AS (SELECT DISTINCT * FROM bucket_objects)
SELECT * EXCLUDE (list_name),
    (SELECT count(*) FROM lines l WHERE l.log_name = e.log_name) AS n_attempted,
    (SELECT count(*) FROM lines l WHERE l.log_name = e.log_name AND result = 'OK') AS n_ok,
    (SELECT count(*) FROM objects WHERE bucket = source_bucket AND path IN (
        SELECT source FROM lines l WHERE l.log_name = e.log_name AND result = 'OK'))
        AS n_not_removed,
    (SELECT count(*) FROM objects WHERE bucket = source_bucket AND path NOT IN (
        SELECT source FROM lines l WHERE l.log_name = e.log_name AND result = 'OK'))
        AS n_not_copied,
    EXISTS (FROM objects WHERE path = 'gs://' || source_bucket || '/' || log_name)
        AS log_at_source,
    EXISTS (FROM objects WHERE path = 'gs://' || destination_bucket || '/' || log_name)
        AS log_at_destination,
    EXISTS (FROM objects WHERE path = 'gs://' || source_bucket || '/' || list_name)
        AS list_at_source,
    EXISTS (FROM objects WHERE path = 'gs://' || destination_bucket || '/' || list_name)
        AS list_at_destination
FROM entries e
"""

MARKED_WORKSPACES = f"""
WITH moves AS (
    SELECT source_bucket AS bucket, 'gs://' || destination_bucket AS archived_to,
           make_timestamp(epoch_us(max(ended_at)))::DATE AS archived_on
    FROM ({BUCKET_PAIRS}) JOIN copy_log USING (log_name)
    GROUP BY source_bucket, destination_bucket
    HAVING count(DISTINCT source) = count(DISTINCT source) FILTER (result = 'OK')
    QUALIFY destination_bucket = min(destination_bucket) OVER (PARTITION BY source_bucket))
SELECT namespace, name, archived_to, archived_on,
       archived_to IS NOT NULL AND NOT coalesce(list_contains(tags, 'archived'), false)
           AS tag_added,
       (coalesce(len(tags), 0) + tag_added::INT)::INT AS n_tags
FROM workspaces LEFT JOIN moves USING (bucket)
"""
