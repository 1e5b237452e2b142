"""DuckDB reference queries that give the expected results of the cleanup jobs in tests."""

from stowkeep.fleet.sql import MONTHLY_RATE
from stowkeep.model.sql import PATH_OCCURRENCES, VALUE_ERRORS

IS_LOG = """(ends_with(path, 'log') OR split_part(path, '/', -1) IN (
    'stderr', 'stdout', 'script', 'memory_retry_rc', 'rc', 'output',
    'gcs_delocalization.sh', 'gcs_localization.sh', 'gcs_transfer.sh'))"""

FLAGGED_ROWS = f"""
SELECT w.namespace, w.name, path, size_bytes,
       split_part(split_part(path, '/', -1), '.', -1) AS file_type,
       EXISTS (SELECT 1 FROM ({PATH_OCCURRENCES}) m WHERE m.namespace = w.namespace
               AND m.name = w.name AND m.path = o.path) AS in_attributes,
       EXISTS (SELECT 1 FROM submissions s WHERE s.namespace = w.namespace
               AND s.name = w.name AND contains(o.path, submission_id)) AS from_submission,
       {IS_LOG} AS is_log, file_type = 'ipynb' AS file_type_in_keep_list
FROM bucket_objects o JOIN workspaces w USING (bucket)
"""

FLAGGED_OBJECTS = f"""
SELECT DISTINCT *, NOT (in_attributes OR is_log OR file_type_in_keep_list) AS nominated
FROM ({FLAGGED_ROWS})
"""

NOMINATED_OBJECTS = f"""
SELECT namespace, name, path, size_bytes FROM ({FLAGGED_OBJECTS}) WHERE nominated
"""

ANNOTATED_ROWS = f"""
SELECT namespace, name, path, in_attributes::INT AS in_attributes,
       from_submission::INT AS from_submission, is_log::INT AS is_log,
       file_type_in_keep_list::INT AS file_type_in_keep_list,
       (NOT (in_attributes OR is_log OR file_type_in_keep_list))::INT AS nominated_for_removal
FROM ({FLAGGED_ROWS})
"""

DEAD_SUBMISSION_OUTPUTS = f"""
SELECT namespace, name, path, size_bytes FROM ({FLAGGED_OBJECTS})
WHERE nominated AND from_submission AND file_type NOT IN ('bam', 'bai', 'md')
"""

FLAG_SUMMARY = f"""
WITH counts AS (
    SELECT namespace, name, flag, count(*) AS n_files, sum(is_set)::BIGINT AS n_true
    FROM ({ANNOTATED_ROWS}) UNPIVOT (is_set FOR flag IN (
        in_attributes, from_submission, is_log, file_type_in_keep_list, nominated_for_removal))
    GROUP BY ALL)
SELECT *, n_files - n_true AS n_false,
       round_even(10000 * n_true / n_files, 0) / 100 AS percent_true
FROM counts
"""

SAVINGS = f"""
WITH totals AS (
    SELECT namespace, name, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
           count(*) FILTER (nominated) AS n_nominated,
           coalesce(sum(size_bytes) FILTER (nominated), 0)::BIGINT AS nominated_bytes,
           any_value({MONTHLY_RATE}) * nominated_bytes / 2 ** 40 AS monthly_saving
    FROM workspaces LEFT JOIN bucket_location USING (bucket)
    LEFT JOIN ({FLAGGED_OBJECTS}) USING (namespace, name) GROUP BY namespace, name)
SELECT *, rank() OVER (ORDER BY monthly_saving DESC) AS saving_rank FROM totals
"""

BY_FILE_TYPE = f"""
SELECT namespace, file_type, count(*) AS n_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (nominated) AS n_nominated,
       coalesce(sum(size_bytes) FILTER (nominated), 0)::BIGINT AS nominated_bytes,
       count(DISTINCT name) FILTER (nominated) AS n_workspaces
FROM ({FLAGGED_OBJECTS}) GROUP BY ALL
"""

SHARED_CONFLICTS = f"""
SELECT path, o.namespace, o.name, size_bytes, count(DISTINCT (m.namespace, m.name)) AS n_workspaces,
       count(*) AS n_mentions
FROM ({NOMINATED_OBJECTS}) o JOIN ({PATH_OCCURRENCES}) m USING (path) GROUP BY ALL
"""

SAFE_REMOVAL_LIST = f"""
SELECT * FROM ({NOMINATED_OBJECTS})
ANTI JOIN ({PATH_OCCURRENCES}) USING (path)
ANTI JOIN ({VALUE_ERRORS}) USING (namespace, name)
ANTI JOIN (SELECT * FROM submissions WHERE status NOT IN ('Done', 'Failed', 'Aborted'))
    USING (namespace, name)
"""

CHECKED_REMOVAL_LISTS = f"""
WITH entries AS (
    SELECT list_name, path, count(*) AS n, path IN (SELECT path FROM ({PATH_OCCURRENCES})) AS used
    FROM path_lists WHERE list_kind = 'remove' GROUP BY list_name, path)
SELECT list_name, sum(n)::BIGINT AS n_lines, count(path) AS n_paths, count(bucket) AS n_existing,
       n_paths - n_existing AS n_missing, coalesce(sum(size_bytes), 0)::BIGINT AS bytes_existing,
       count(bucket) FILTER (used) AS n_in_use,
       coalesce(sum(size_bytes) FILTER (used), 0)::BIGINT AS bytes_in_use
FROM entries LEFT JOIN (SELECT DISTINCT * FROM bucket_objects) USING (path) GROUP BY list_name
"""

LISTS_AND_NOMINATIONS = f"""
WITH listed AS (SELECT path FROM path_lists WHERE list_kind = 'remove'),
nominated AS (SELECT path FROM ({NOMINATED_OBJECTS})),
chosen AS (
    SELECT path, 'both' AS chosen_by FROM (FROM listed INTERSECT FROM nominated)
    UNION ALL SELECT path, 'hand' FROM (FROM listed EXCEPT FROM nominated)
    UNION ALL SELECT path, 'rules' FROM (FROM nominated EXCEPT FROM listed))
SELECT namespace, name, chosen_by, count(*) AS n_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM chosen JOIN ({FLAGGED_OBJECTS}) USING (path) GROUP BY ALL
"""

OUTPUT_SIZES = f"""
SELECT submission_id, s.namespace, s.name, status, count(path) AS n_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(size_bytes) FILTER (in_attributes), 0)::BIGINT AS referenced_bytes
FROM (SELECT DISTINCT * FROM submissions) s LEFT JOIN ({FLAGGED_OBJECTS}) o
    ON o.namespace = s.namespace AND o.name = s.name AND contains(path, submission_id)
GROUP BY ALL
"""

ORPHAN_FOLDERS = """
WITH outputs AS (
    SELECT DISTINCT namespace, name, o.*, split_part(path, '/', 5) AS folder_id
    FROM bucket_objects o JOIN workspaces USING (bucket)
    WHERE folder_id <> ''
      AND starts_with(path, 'gs://' || bucket || '/submissions/' || folder_id || '/'))
SELECT namespace, name, folder_id, count(*) AS n_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(updated_at) AS last_updated_at
FROM outputs
ANTI JOIN (SELECT *, submission_id AS folder_id FROM submissions) USING (namespace, name, folder_id)
GROUP BY ALL
"""
