"""DuckDB reference queries that compute the expected results for the inventory job tests."""

from stowkeep.fleet.sql import LATEST_USAGE
from stowkeep.model.sql import PATH_OCCURRENCES

_OBJECTS = "(SELECT DISTINCT * FROM bucket_objects)"

LISTED_CONTENTS = """
SELECT DISTINCT namespace, name,
       namespace || '.' || replace(name, ' ', '%20') || '.bucket_contents.tsv' AS listing_name, path
FROM bucket_objects JOIN workspaces USING (bucket)
"""

PATH_SIZES = f"""
WITH lines AS (
    SELECT list_name, line_no, path,
           ((row_number() OVER (PARTITION BY list_name ORDER BY line_no) - 1) // 1000 + 1)::INT
               AS batch_no
    FROM path_lists WHERE list_kind = 'size' AND path IS NOT NULL),
covers AS (
    SELECT path AS object, size_bytes, unnest(list_distinct([path] || flatten(
        [[path[:i], path[:i - 1]] FOR i IN range(1, length(path) + 1) IF path[i] = '/']))) AS prefix
    FROM {_OBJECTS})
SELECT l.*, count(object) AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes
FROM lines l LEFT JOIN covers ON prefix = l.path GROUP BY ALL
"""

FOLDER_TOTALS = f"""
SELECT folder, (len(string_split(folder, '/')) - 4)::INT AS depth, count(*) AS n_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM (SELECT size_bytes, unnest([path[:i] FOR i IN range(6 + length(bucket), length(path) + 1)
                                 IF path[i] = '/']) AS folder
      FROM {_OBJECTS})
GROUP BY folder
"""

USAGE_COMPARISON = f"""
SELECT namespace, name, count(path) AS n_objects, count(path) - count(size_bytes) AS n_unsized,
       coalesce(sum(size_bytes), 0)::BIGINT AS listed_bytes, storage_bytes AS reported_bytes,
       storage_bytes - listed_bytes AS difference_bytes
FROM workspaces LEFT JOIN {_OBJECTS} USING (bucket)
LEFT JOIN ({LATEST_USAGE}) USING (namespace, name)
GROUP BY namespace, name, storage_bytes
"""

LARGEST_OBJECTS = f"""
SELECT namespace, name,
       row_number() OVER (PARTITION BY bucket ORDER BY size_bytes DESC, path)::INT AS size_rank,
       path, size_bytes,
       (namespace, name, path) IN (SELECT (namespace, name, path) FROM ({PATH_OCCURRENCES}))
           AS in_attributes
FROM {_OBJECTS} JOIN workspaces USING (bucket)
WHERE size_bytes IS NOT NULL QUALIFY size_rank <= 10
"""

DUPLICATE_CONTENT = f"""
SELECT md5, size_bytes, count(*) AS n_copies, count(DISTINCT bucket) AS n_buckets,
       min(path) AS first_path, (n_copies - 1) * size_bytes AS redundant_bytes
FROM {_OBJECTS} WHERE md5 IS NOT NULL AND size_bytes > 0
GROUP BY md5, size_bytes HAVING n_copies > 1
"""

AGE_PROFILE = f"""
WITH aged AS (
    SELECT *, (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(updated_at)) / 86400e6 AS days
    FROM {_OBJECTS} JOIN workspaces USING (bucket)),
bands AS (
    SELECT namespace, name,
           CASE WHEN days < 30 THEN 'under_30' WHEN days < 90 THEN '30_to_90'
                WHEN days < 365 THEN '90_to_365' WHEN days >= 365 THEN 'from_365'
                ELSE 'unknown' END AS age_band,
           count(*) AS n_objects, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM aged GROUP BY ALL)
SELECT *, total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY namespace, name), 0)
              AS byte_share
FROM bands
"""

UNREFERENCED_OBJECTS = f"""
SELECT path, bucket, size_bytes FROM {_OBJECTS} ANTI JOIN ({PATH_OCCURRENCES}) USING (path)
"""

REMOVAL_REPORT = f"""
SELECT bucket, count(*) AS n_before, count(*) FILTER (listed) AS n_removed,
       coalesce(sum(size_bytes) FILTER (listed), 0)::BIGINT AS bytes_removed,
       count(*) FILTER (NOT listed) AS n_after,
       coalesce(sum(size_bytes) FILTER (NOT listed), 0)::BIGINT AS bytes_after
FROM (SELECT *, EXISTS (SELECT 1 FROM path_lists l WHERE list_kind = 'remove' AND l.path = o.path)
                    AS listed
      FROM {_OBJECTS} o)
GROUP BY bucket
"""

INVENTORY_AFTER_MOVES = f"""
WITH moves AS (
    SELECT *, row_number() OVER (ORDER BY ended_at NULLS FIRST, log_name, line_no) AS step
    FROM (SELECT DISTINCT * FROM copy_log) WHERE result = 'OK' AND destination IS NOT NULL),
versions AS (
    SELECT path, size_bytes, md5, updated_at, 0 AS step FROM {_OBJECTS}
    UNION ALL
    SELECT destination, source_size, md5, ended_at, step FROM moves)
SELECT * EXCLUDE (step) FROM versions v
WHERE NOT EXISTS (SELECT 1 FROM moves m WHERE m.source = v.path AND m.step > v.step)
  AND NOT EXISTS (SELECT 1 FROM moves m WHERE m.destination = v.path AND m.step > v.step)
"""
