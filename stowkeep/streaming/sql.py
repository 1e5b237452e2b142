"""DuckDB reference queries for testing the final results of the streaming jobs."""

from stowkeep.cleanup.sql import ANNOTATED_ROWS
from stowkeep.copylog.sql import LINES, LOG_TOTALS
from stowkeep.fleet.sql import MONTHLY_RATE

COPY_PROGRESS = f"""
SELECT * EXCLUDE (gib_attempted, gib_transferred)
FROM ({LOG_TOTALS})
JOIN (SELECT log_name, max(ended_at) AS last_ended_at FROM copy_log GROUP BY ALL) USING (log_name)
"""

COPIED_SOURCES = "SELECT DISTINCT source AS path FROM copy_log WHERE result = 'OK'"

HOURLY_THROUGHPUT = f"""
SELECT split_part(destination, '/', 3) AS destination_bucket,
       to_timestamp(epoch_us(ended_at) // 3600000000 * 3600) AS window_start,
       count(*) AS n_lines, count(*) FILTER (ok) AS n_ok,
       count(*) FILTER (result = 'error') AS n_errors,
       coalesce(sum(bytes_transferred) FILTER (ok), 0)::BIGINT AS bytes_transferred
FROM {LINES} WHERE ended_at IS NOT NULL AND starts_with(destination, 'gs://') GROUP BY ALL
"""

ACTIVITY_SESSIONS = f"""
WITH paused AS (
    SELECT *, epoch_us(ended_at) - lag(epoch_us(ended_at)) OVER in_order > 1800e6 AS starts_run
    FROM {LINES} WHERE ended_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY log_name ORDER BY ended_at)),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY log_name ORDER BY ended_at) AS run_no
    FROM paused)
SELECT log_name, min(ended_at) AS first_ended_at, max(ended_at) AS last_ended_at,
       count(*) AS n_lines, count(*) FILTER (ok) AS n_ok,
       coalesce(sum(bytes_transferred) FILTER (ok), 0)::BIGINT AS bytes_transferred
FROM numbered GROUP BY log_name, run_no
"""

OPEN_FAILURES = f"""
SELECT log_name, source, count(*) OVER file AS n_errors, line_no AS last_line_no, destination,
       source_size, description
FROM {LINES} ANTI JOIN (SELECT * FROM copy_log WHERE result = 'OK') USING (log_name, source)
WHERE result = 'error'
WINDOW file AS (PARTITION BY log_name, source) QUALIFY line_no = max(line_no) OVER file
"""

LAST_KNOWN_USAGE = f"""
WITH known AS (
    SELECT namespace, name, max(polled_at) AS last_polled_at,
           arg_max(status_code, polled_at) AS last_status_code,
           max(polled_at) FILTER (status_code = 200 AND usage_bytes IS NOT NULL) AS measured_at,
           arg_max(usage_bytes, polled_at) FILTER (status_code = 200) AS storage_bytes
    FROM bucket_usage GROUP BY ALL)
SELECT known.*, {MONTHLY_RATE} * (storage_bytes / 2 ** 40) AS cost_per_month
FROM known JOIN workspaces USING (namespace, name) LEFT JOIN bucket_location USING (bucket)
"""

CLEANUP_COUNTS = f"""
SELECT namespace, name, count(*) AS n_files, sum(in_attributes)::BIGINT AS n_in_attributes,
       sum(from_submission)::BIGINT AS n_from_submission, sum(is_log)::BIGINT AS n_logs,
       sum(file_type_in_keep_list)::BIGINT AS n_keep_type,
       sum(nominated_for_removal)::BIGINT AS n_nominated
FROM ({ANNOTATED_ROWS}) GROUP BY ALL
"""
