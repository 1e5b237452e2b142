"""DuckDB reference queries that compute the expected results of the fleet jobs for tests."""

MONTHLY_RATE = (
    "CASE WHEN location IS NULL OR location_type = 'multi-region' THEN 26 ELSE 20 END"
)

_REPORTED_NAMESPACE_FILTER = (
    "namespace IN (SELECT entry FROM fleet_config WHERE setting = 'namespaces')"
)

_VOCABULARY = """(SELECT entry AS tag, min(ordinal) AS ordinal FROM fleet_config
    WHERE setting = 'tags' GROUP BY entry)"""

_MEASUREMENTS = """(SELECT DISTINCT * FROM bucket_usage
    WHERE status_code = 200 AND usage_bytes IS NOT NULL)"""

_COST_AGGREGATES = """coalesce(sum(storage_bytes), 0)::BIGINT AS storage_bytes,
    coalesce(sum(cost_per_month), 0) AS cost_per_month"""

LATEST_USAGE = """
SELECT namespace, name, CASE WHEN status_code = 200 THEN usage_bytes END AS storage_bytes
FROM bucket_usage
QUALIFY row_number() OVER (PARTITION BY namespace, name ORDER BY polled_at DESC) = 1
"""

WORKSPACE_COSTS = f"""
SELECT *, {MONTHLY_RATE} * (storage_bytes / 2 ** 40) AS cost_per_month
FROM workspaces LEFT JOIN bucket_location USING (bucket)
LEFT JOIN ({LATEST_USAGE}) USING (namespace, name)
"""

RANKED_REPORT = f"""
SELECT namespace, name, bucket,
       CASE WHEN b.location IS NULL THEN 'multi-region' ELSE location_type END AS location_type,
       coalesce(b.location, 'US') AS location,
       (b.location IS NOT NULL)::INT AS location_request_successful, storage_bytes,
       storage_bytes / 2 ** 30 AS storage_gib, storage_bytes / 2 ** 40 AS storage_tib,
       cost_per_month, rank() OVER (ORDER BY cost_per_month DESC NULLS LAST) AS cost_rank,
       last_modified, created_by
FROM ({WORKSPACE_COSTS}) b WHERE {_REPORTED_NAMESPACE_FILTER}
"""

TAG_FLAGS = f"""
WITH flagged AS (
    SELECT namespace, name, cost_per_month,
           coalesce((SELECT string_agg(if(list_contains(tags, tag), '1', '0'), '' ORDER BY ordinal)
                     FROM {_VOCABULARY}), '') AS tag_flags
    FROM ({WORKSPACE_COSTS}) WHERE {_REPORTED_NAMESPACE_FILTER})
SELECT *, (NOT contains(tag_flags, '1'))::INT AS no_tags FROM flagged
"""

TAG_LIST = f"""
SELECT namespace, name, tag,
       row_number() OVER (PARTITION BY namespace, name ORDER BY tag)::INT AS tag_no,
       count(*)::INT AS n_times, tag IN (SELECT tag FROM {_VOCABULARY}) AS in_vocabulary
FROM (SELECT namespace, name, unnest(tags) AS tag FROM workspaces)
WHERE tag IS NOT NULL GROUP BY namespace, name, tag
"""

COST_BY_TAG = f"""
WITH reported AS (SELECT * FROM ({WORKSPACE_COSTS}) WHERE {_REPORTED_NAMESPACE_FILTER})
SELECT tag, count(bucket) AS n_workspaces, {_COST_AGGREGATES}
FROM {_VOCABULARY} LEFT JOIN reported ON list_contains(tags, tag) GROUP BY tag
UNION ALL
SELECT NULL, count(*), {_COST_AGGREGATES} FROM reported
WHERE NOT EXISTS (SELECT 1 FROM {_VOCABULARY} WHERE list_contains(tags, tag))
"""

_GROUP_TOTALS = f"""count(*) AS n_workspaces, count(*) - count(storage_bytes) AS n_unknown,
    {_COST_AGGREGATES}"""

COST_ROLLUP = f"""
WITH billed AS ({WORKSPACE_COSTS})
SELECT 'creator' AS level, namespace, created_by, {_GROUP_TOTALS}
FROM billed GROUP BY namespace, created_by
UNION ALL SELECT 'namespace', namespace, NULL, {_GROUP_TOTALS} FROM billed GROUP BY namespace
UNION ALL SELECT 'all', NULL, NULL, {_GROUP_TOTALS} FROM billed
"""

MONTHLY_CHANGE = f"""
WITH months AS (
    SELECT namespace, name,
           date_trunc('month', make_timestamp(epoch_us(polled_at)))::DATE AS month_start,
           count(*) AS n_polls, arg_max(usage_bytes, polled_at) AS end_bytes,
           max(usage_bytes) AS peak_bytes
    FROM {_MEASUREMENTS} GROUP BY ALL)
SELECT *, end_bytes - lag(end_bytes) OVER earlier AS change_bytes,
       date_diff('month', lag(month_start) OVER earlier, month_start)::INT AS months_since
FROM months WINDOW earlier AS (PARTITION BY namespace, name ORDER BY month_start)
"""

TREND_FORECAST = f"""
WITH points AS (
    SELECT *, usage_bytes / 2 ** 30 AS y,
           (epoch_us(polled_at) - min(epoch_us(polled_at)) OVER (PARTITION BY namespace, name))
               / 86400e6 AS x
    FROM {_MEASUREMENTS})
SELECT namespace, name, count(*) AS n_polls, max(polled_at) AS last_polled_at,
       regr_slope(y, x) AS gib_per_day,
       greatest(avg(y) + gib_per_day * (max(x) + 90 - avg(x)), 0) AS forecast_gib
FROM points GROUP BY namespace, name HAVING count(*) >= 2
"""

LOOKUP_FAILURES = """
SELECT 'usage' AS lookup, namespace, name, status_code, count(DISTINCT polled_at) AS n_failures,
       max(polled_at) AS last_failed_at
FROM bucket_usage WHERE status_code NOT IN (200, 201, 202, 204) GROUP BY ALL
UNION ALL
SELECT 'export', namespace, name, status_code, count(*), NULL
FROM entity_exports WHERE status_code NOT IN (200, 201, 202, 204) GROUP BY ALL
UNION ALL
SELECT 'location', namespace, name, NULL, 1, NULL
FROM workspaces LEFT JOIN bucket_location USING (bucket) WHERE location IS NULL
"""
