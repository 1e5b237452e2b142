"""DuckDB reference queries that define the expected results of the planning jobs in tests."""

CLEANED_AGENDA = """
SELECT replace(source_bucket, 'gs://', '') AS source_bucket,
       replace(destination_bucket, 'gs://', '') AS destination_bucket,
       workspace_namespace, workspace_name
FROM agenda
"""

BUCKET_PAIRS = f"""
SELECT DISTINCT source_bucket, destination_bucket,
       regexp_replace(source_bucket || '-to-' || destination_bucket, '/', '.')
           || '.gsutil_copy_log.csv' AS log_name
FROM ({CLEANED_AGENDA})
WHERE source_bucket IS NOT NULL AND destination_bucket IS NOT NULL
"""

TAGGED_AGENDA = """
SELECT bucket AS source_bucket, 'vault-main' AS destination_bucket, namespace, name
FROM workspaces
WHERE access_level IS DISTINCT FROM 'NO ACCESS' AND list_contains(tags, 'archive')
"""

VALIDATED_AGENDA = f"""
WITH lines AS ({CLEANED_AGENDA}),
entries AS (SELECT *, count(*) AS n_lines FROM lines GROUP BY ALL)
SELECT e.*, CASE
    WHEN '' IN (coalesce(source_bucket, ''), coalesce(destination_bucket, ''),
                coalesce(workspace_namespace, ''), coalesce(workspace_name, '')) THEN 'incomplete'
    WHEN destination_bucket = source_bucket
         OR starts_with(destination_bucket, source_bucket || '/') THEN 'into_itself'
    WHEN w.bucket IS NULL THEN 'unknown_bucket'
    WHEN w.namespace <> workspace_namespace OR w.name <> workspace_name THEN 'wrong_workspace'
    WHEN w.access_level = 'NO ACCESS' THEN 'no_access'
    WHEN (SELECT count(DISTINCT l.destination_bucket) FROM lines l
          WHERE l.source_bucket = e.source_bucket) > 1 THEN 'several_destinations'
    ELSE 'ok' END AS status
FROM entries e LEFT JOIN workspaces w ON w.bucket = e.source_bucket
"""

NESTED_PLAN = f"""
SELECT DISTINCT source_bucket, destination_bucket, path AS source,
       'gs://' || destination_bucket || '/' || substr(path, 6) AS destination, size_bytes, log_name
FROM ({BUCKET_PAIRS}) JOIN bucket_objects ON bucket = source_bucket
"""

MIRROR_PLAN = f"""
SELECT DISTINCT source_bucket, destination_bucket, path AS source,
       'gs://' || destination_bucket || substr(path, 6 + length(bucket)) AS destination,
       size_bytes, log_name
FROM ({BUCKET_PAIRS}) JOIN bucket_objects ON bucket = source_bucket
"""

REMAINING_COPIES = f"""
SELECT source_bucket, destination_bucket, source, destination, size_bytes,
       count(line_no) AS n_attempts
FROM ({NESTED_PLAN}) LEFT JOIN (SELECT DISTINCT * FROM copy_log) USING (source, destination)
GROUP BY ALL HAVING count(*) FILTER (result = 'OK') = 0
"""

OVERWRITTEN_PATHS = f"""
WITH sent AS (
    SELECT DISTINCT source, destination, md5
    FROM ({MIRROR_PLAN}) JOIN bucket_objects ON path = source
    WHERE source_bucket <> destination_bucket)
SELECT destination, count(DISTINCT source) AS n_sources, count(o.path) > 0 AS already_exists,
       len(list_distinct(list(sent.md5) || list(o.md5))) AS n_checksums
FROM sent LEFT JOIN bucket_objects o ON o.path = destination
GROUP BY destination HAVING n_sources > 1 OR already_exists
"""

BUCKET_RESTORES = f"""
WITH folders AS (
    SELECT *, 'gs://' || destination_bucket || '/' || source_bucket || '/' AS folder
    FROM ({BUCKET_PAIRS}))
SELECT DISTINCT source_bucket AS workspace_bucket, destination_bucket AS archive_root,
       path AS source, 'gs://' || source_bucket || substr(path, length(folder)) AS destination,
       size_bytes,
       source_bucket || '-from-' || destination_bucket || '.gsutil_copy_log.csv' AS log_name
FROM folders JOIN bucket_objects ON starts_with(path, folder) AND path <> folder
"""

FILE_RESTORES = """
SELECT DISTINCT log_name, line_no, destination AS restore_from, source AS restore_to,
       coalesce(result = 'OK', false) AS was_ok
FROM copy_log WHERE destination IS NOT NULL
"""
