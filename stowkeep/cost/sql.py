"""DuckDB reference queries that compute the expected results for the cost job tests."""

from stowkeep.cleanup.sql import FLAGGED_OBJECTS, IS_LOG
from stowkeep.fleet.sql import LATEST_USAGE
from stowkeep.plans.sql import BUCKET_RESTORES

# Price list: storage per GiB-month, minimum days, retrieval per GiB, and price per 10,000 writes.
_OPTIONS = """(VALUES
    (1, 'us', 'standard', 0.026, 0, 0.00, 0.05),
    (2, 'us', 'nearline', 0.010, 30, 0.01, 0.10),
    (3, 'us', 'coldline', 0.007, 90, 0.02, 0.10),
    (4, 'us', 'archive', 0.004, 365, 0.05, 0.50),
    (5, 'us-central1', 'standard', 0.020, 0, 0.00, 0.05),
    (6, 'us-central1', 'nearline', 0.010, 30, 0.01, 0.10),
    (7, 'us-central1', 'coldline', 0.004, 90, 0.02, 0.10),
    (8, 'us-central1', 'archive', 0.0012, 365, 0.05, 0.50)
) options (preference, location, storage_class, rate, minimum_days, retrieval_rate, write_rate)"""

HOLDINGS = f"""
SELECT namespace, name, bucket, location_type, lower(location) AS home, storage_bytes,
       storage_bytes / 2 ** 30 AS gib, count(DISTINCT path) AS n_files,
       count(DISTINCT path) FILTER (NOT {IS_LOG}) AS n_files_no_logs
FROM workspaces JOIN bucket_location USING (bucket) JOIN ({LATEST_USAGE}) USING (namespace, name)
LEFT JOIN bucket_objects USING (bucket)
WHERE location IN ('US', 'US-CENTRAL1') AND storage_bytes IS NOT NULL GROUP BY ALL
"""


def _fees_query(holdings_sql: str) -> str:
    return f"""
    SELECT *, if(home = location, 0, 0.01 * gib) AS archive_fee_network,
           n_files / 10000 * write_rate AS archive_fee_operations,
           archive_fee_network AS retrieval_fee_network,
           n_files / 10000 * 0.05 AS retrieval_fee_operations,
           gib * retrieval_rate AS retrieval_fee_retrieval,
           archive_fee_network + archive_fee_operations AS archive_fee_total,
           retrieval_fee_network + retrieval_fee_operations + retrieval_fee_retrieval
               AS retrieval_fee_total,
           archive_fee_total + retrieval_fee_total AS fees_total
    FROM ({holdings_sql}), {_OPTIONS}"""


def _daily_costs_query(holdings_sql: str, days_sql: str) -> str:
    return f"""
    SELECT *, rate * gib / 30 * day_no AS cost_plain,
           rate * gib / 30 * greatest(day_no, minimum_days + 1) AS cost_min_duration,
           cost_min_duration + fees_total AS cost_with_fees
    FROM ({_fees_query(holdings_sql)}), (SELECT unnest({days_sql})::INT AS day_no)"""


def _cheapest_option_query(costs_sql: str, partition_key: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT * FROM ({costs_sql})
        QUALIFY cost_with_fees <= min(cost_with_fees) OVER (PARTITION BY {partition_key}) * (1 + 1e-9))
    QUALIFY preference = min(preference) OVER (PARTITION BY {partition_key})"""


INFORMATION = f"""
SELECT namespace, name, bucket, location_type, home AS location, storage_bytes / 1e9 AS usage_gb,
       gib AS usage_gib, usage_gb * 0.026 AS reported_monthly_cost,
       gib * 0.026 AS actual_monthly_cost, n_files, n_files_no_logs
FROM ({HOLDINGS})
"""

STORAGE_AND_RETRIEVAL = f"""
SELECT namespace, name, location, storage_class, rate * gib AS monthly_cost,
       monthly_cost / 30 AS daily_cost, retrieval_rate * gib AS retrieval_cost
FROM ({HOLDINGS}), {_OPTIONS}
"""

NETWORK_MATRIX = f"""
SELECT namespace, name, from_location, if(from_location = 'us', 0, 0.01 * gib) AS cost_to_us,
       if(from_location = 'us', 0.01 * gib, 0) AS cost_to_us_central1,
       from_location = home AS is_current
FROM (SELECT *, unnest(['us', 'us-central1']) AS from_location FROM ({HOLDINGS}))
"""

OPERATION_CHARGES = f"""
SELECT *, n_files / 10000 * 0.05 AS cost_standard, n_files / 10000 * 0.10 AS cost_nearline,
       n_files / 10000 * 0.10 AS cost_coldline, n_files / 10000 * 0.50 AS cost_archive
FROM (SELECT namespace, name, unnest([true, false]) AS with_logs,
             unnest([n_files, n_files_no_logs]) AS n_files
      FROM ({HOLDINGS}))
"""

FEES = f"""
SELECT namespace, name, location, storage_class, COLUMNS('_fee_'), fees_total
FROM ({_fees_query(HOLDINGS)})
"""

MONTHLY_CURVE = f"""
SELECT namespace, name, location, storage_class, month_no, rate * gib * month_no AS cumulative_cost
FROM ({HOLDINGS}), {_OPTIONS}, (SELECT unnest(range(1, 20))::INT AS month_no)
"""

DAILY_CURVES = f"""
SELECT namespace, name, location, storage_class, day_no, cost_plain, cost_min_duration,
       cost_with_fees
FROM ({_daily_costs_query(HOLDINGS, "range(1, 551)")})
"""

BREAK_EVEN = f"""
WITH curves AS (
    SELECT *, location = 'us' AND storage_class = 'standard' AS is_baseline FROM ({DAILY_CURVES}))
SELECT namespace, name, o.location, o.storage_class,
       min(day_no) FILTER (o.cost_with_fees <= b.cost_with_fees * (1 + 1e-9)) AS break_even_day
FROM curves o JOIN curves b USING (namespace, name, day_no)
WHERE b.is_baseline AND NOT o.is_baseline GROUP BY ALL
"""

_HORIZONS = "[7, 15, 30, 45, 60, 90, 120, 150, 180, 270, 360, 540]"

RECOMMENDATIONS = f"""
SELECT namespace, name, day_no AS days_archived, location, storage_class,
       cost_with_fees AS cumulative_cost,
       if(home = 'us', 0.026, 0.020) * gib / 30 * day_no AS cost_to_remain,
       cumulative_cost - cost_to_remain AS cost_difference
FROM ({_cheapest_option_query(_daily_costs_query(HOLDINGS, _HORIZONS), "namespace, name, day_no")})
"""

_SCENARIOS = f"""
SELECT namespace, name, lower(location) AS home, scenario,
       count(path) FILTER (scenario = 'as_is' OR NOT nominated) AS n_files,
       coalesce(sum(size_bytes) FILTER (scenario = 'as_is' OR NOT nominated), 0)::BIGINT
           AS total_bytes,
       total_bytes / 2 ** 30 AS gib
FROM (SELECT *, unnest(['as_is', 'cleaned']) AS scenario FROM workspaces)
JOIN bucket_location USING (bucket) LEFT JOIN ({FLAGGED_OBJECTS}) USING (namespace, name)
WHERE location IN ('US', 'US-CENTRAL1') GROUP BY namespace, name, location, scenario
"""

CLEANUP_SCENARIO_COMPARISON = f"""
SELECT namespace, name, scenario, n_files, total_bytes, location, storage_class,
       cost_with_fees AS cumulative_cost
FROM ({_cheapest_option_query(_daily_costs_query(_SCENARIOS, "[360]"), "namespace, name, scenario")})
"""

RESTORE_FEES = f"""
WITH priced AS (
    SELECT bucket, lower(location) AS place FROM bucket_location
    WHERE location IN ('US', 'US-CENTRAL1')),
files AS (
    SELECT workspace_bucket, archive_root, coalesce(size_bytes, 0) AS size_bytes,
           home.place <> away.place AS crossing, away.place,
           greatest(date_diff('microsecond', updated_at, '2025-01-01') // 86400000000, 0) AS age
    FROM ({BUCKET_RESTORES})
    JOIN (SELECT DISTINCT path AS source, updated_at FROM bucket_objects) USING (source)
    LEFT JOIN priced home ON home.bucket = workspace_bucket
    LEFT JOIN priced away ON away.bucket = split_part(archive_root, '/', 1))
SELECT workspace_bucket, archive_root, storage_class, count(*) AS n_files,
       sum(size_bytes)::BIGINT AS total_bytes, n_files / 10000 * 0.05 AS operations_fee,
       total_bytes / 2 ** 30 * retrieval_rate AS retrieval_fee,
       total_bytes / 2 ** 30 * 0.01 * crossing::INT AS network_fee,
       sum(size_bytes / 2 ** 30 * rate / 30 * greatest(minimum_days - age, 0))
           FILTER (crossing IS NOT NULL) AS early_deletion_fee,
       operations_fee + retrieval_fee + network_fee + early_deletion_fee AS total_fee
FROM files JOIN {_OPTIONS} ON location = coalesce(place, 'us')
GROUP BY workspace_bucket, archive_root, storage_class, retrieval_rate, crossing
"""
