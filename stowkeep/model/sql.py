"""DuckDB reference queries that compute the expected results for data-model job tests."""

from stowkeep.plans.sql import BUCKET_PAIRS

# A row's attributes as a list of (key, value); null unless they are a JSON object.
_FIELDS = """map_entries(CASE WHEN json_type(try_cast(attributes AS JSON)) = 'OBJECT'
    THEN attributes::JSON::MAP(VARCHAR, JSON) END)"""

_VALUE_TYPE = """CASE coalesce(json_type(value), 'NULL')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""

_STRING_VALUE = "CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END"

_OBJECTS = "(SELECT DISTINCT path, size_bytes, true AS stored FROM bucket_objects)"

ENTITY_VALUES = f"""
SELECT namespace, name, entity_type, entity, field.key AS column_name, field.value AS value
FROM (SELECT *, unnest({_FIELDS}) AS field FROM (SELECT DISTINCT * FROM entities))
"""

UNLINKED_VALUES = f"""
SELECT * FROM ({ENTITY_VALUES}) v
WHERE NOT EXISTS (SELECT 1 FROM entities t WHERE t.namespace = v.namespace AND t.name = v.name
                  AND t.entity_type = v.column_name)
"""

WORKSPACE_ATTRIBUTES = f"""
SELECT namespace, name, key AS column_name, {_VALUE_TYPE} AS value_type,
       {_STRING_VALUE} AS string_value, coalesce(value::VARCHAR, 'null') AS value_json,
       coalesce(starts_with(string_value, 'gs://'), false)
           AND key NOT IN ('description', 'tag:tags') AS is_bucket_path
FROM (SELECT namespace, name, unnest({_FIELDS}, max_depth := 2) FROM workspaces)
"""

PATH_OCCURRENCES = f"""
WITH RECURSIVE top AS ({UNLINKED_VALUES}),
opened AS (
    SELECT * FROM top
    UNION ALL
    SELECT * REPLACE (unnest(json_extract(value, '$[*]')) AS value) FROM opened
    WHERE json_type(value) = 'ARRAY'),
items AS (
    SELECT * REPLACE (unnest(json_extract(value, '$.items[*]')) AS value) FROM top
    WHERE (value ->> '$.itemsType') = 'AttributeValue')
SELECT namespace, name, entity_type AS table_name, entity, column_name, {_STRING_VALUE} AS path
FROM (SELECT * FROM opened UNION ALL SELECT * FROM items) WHERE starts_with(path, 'gs://')
UNION ALL
SELECT namespace, name, 'workspace data', NULL, column_name, string_value
FROM ({WORKSPACE_ATTRIBUTES}) WHERE is_bucket_path
"""

VALUE_ERRORS = f"""
SELECT DISTINCT namespace, name, entity_type, entity, NULL AS column_name,
       'unreadable' AS problem, NULL AS items_type
FROM entities WHERE attributes IS NOT NULL AND {_FIELDS} IS NULL
UNION ALL
SELECT namespace, name, entity_type, entity, column_name, 'unknown_items_type',
       CASE WHEN json_type(value, '$.itemsType') = 'VARCHAR' THEN value ->> '$.itemsType' END AS tag
FROM ({UNLINKED_VALUES})
WHERE list_contains(json_keys(value), 'itemsType')
  AND coalesce(tag, '') NOT IN ('AttributeValue', 'EntityReference')
"""

LIST_LEAVES = f"""
WITH RECURSIVE elements AS (
    SELECT *, []::BIGINT[] AS way FROM ({ENTITY_VALUES}) WHERE json_type(value) = 'ARRAY'
    UNION ALL
    SELECT * EXCLUDE (position) REPLACE (list_append(way, position) AS way)
    FROM (SELECT * REPLACE (unnest(json_extract(value, '$[*]')) AS value),
                 unnest(range(json_array_length(elements.value)::BIGINT)) AS position
          FROM elements WHERE json_type(elements.value) = 'ARRAY'))
SELECT namespace, name, entity_type, entity, column_name,
       row_number() OVER (PARTITION BY namespace, name, entity_type, entity, column_name
                          ORDER BY way)::INT AS leaf_no,
       len(way)::INT AS depth, {_VALUE_TYPE} AS leaf_type, {_STRING_VALUE} AS string_value
FROM elements WHERE leaf_type <> 'list'
"""

TYPE_CATALOGUE = f"""
SELECT namespace, name, entity_type, count(*) AS n_entities,
       count(*) FILTER (coalesce(len(keys), 0) = 0) AS n_without_attributes,
       coalesce(len(list_distinct(flatten(list(keys)))), 0) AS n_columns,
       contains(entity_type, '_set') AS is_set_type
FROM (SELECT DISTINCT *, [field.key FOR field IN {_FIELDS}] AS keys FROM entities)
GROUP BY namespace, name, entity_type
"""

MISSING_PATHS = f"""
SELECT m.namespace, m.name, path, split_part(path, '/', 3) AS bucket,
       CASE WHEN w.bucket IS NULL THEN 'outside'
            WHEN w.namespace = m.namespace AND w.name = m.name THEN 'own'
            ELSE 'other_workspace' END AS bucket_kind,
       count(*) AS n_mentions
FROM ({PATH_OCCURRENCES}) m LEFT JOIN workspaces w ON w.bucket = split_part(path, '/', 3)
WHERE path NOT IN (SELECT path FROM bucket_objects)
GROUP BY ALL
"""

COLUMN_FOOTPRINTS = f"""
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY path) AS n_columns
    FROM (SELECT DISTINCT * EXCLUDE (entity) FROM ({PATH_OCCURRENCES})))
SELECT namespace, name, table_name, column_name, count(*) AS n_paths, count(stored) AS n_existing,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(size_bytes) FILTER (n_columns = 1), 0)::BIGINT AS exclusive_bytes
FROM uses LEFT JOIN {_OBJECTS} USING (path) GROUP BY ALL
"""

SET_FOOTPRINTS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM (SELECT DISTINCT namespace, name, entity_type, entity FROM entities)),
top AS ({ENTITY_VALUES}),
links AS (
    SELECT * FROM top
    UNION ALL
    SELECT * REPLACE (unnest(json_extract(value, '$.items[*]')) AS value) FROM top
    WHERE (value ->> '$.itemsType') = 'EntityReference'),
edges AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS target
    FROM links l JOIN nodes a USING (namespace, name, entity_type, entity)
    JOIN nodes b ON b.namespace = l.namespace AND b.name = l.name
        AND b.entity_type = (value ->> '$.entityType') AND b.entity = (value ->> '$.entityName')
    WHERE json_type(value, '$.entityType') = 'VARCHAR'
      AND json_type(value, '$.entityName') = 'VARCHAR'),
reached (root, id, distance) USING KEY (root, id) AS (
    SELECT id, id, 0 FROM nodes WHERE ends_with(entity_type, '_set')
    UNION ALL
    SELECT DISTINCT r.root, target, r.distance + 1 FROM reached r JOIN edges USING (id)
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached s WHERE s.root = r.root AND s.id = target)),
reach AS (
    SELECT root, count(*) - 1 AS n_reached, max(distance) AS max_depth FROM reached GROUP BY root),
needed AS (
    SELECT DISTINCT root, path FROM reached JOIN nodes n USING (id)
    JOIN ({PATH_OCCURRENCES}) m ON m.namespace = n.namespace AND m.name = n.name
        AND m.table_name = n.entity_type AND m.entity = n.entity)
SELECT namespace, name, entity_type, entity, n_reached, max_depth, count(path) AS n_paths,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM reach JOIN nodes ON id = root LEFT JOIN needed USING (root) LEFT JOIN {_OBJECTS} USING (path)
GROUP BY ALL
"""

DEPENDENCIES = f"""
SELECT m.namespace, m.name, w.namespace AS owner_namespace, w.name AS owner_name,
       count(*) AS n_paths, count(*) - count(stored) AS n_missing,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT namespace, name, path FROM ({PATH_OCCURRENCES})) m
LEFT JOIN {_OBJECTS} USING (path) JOIN workspaces w ON w.bucket = split_part(path, '/', 3)
WHERE m.namespace <> w.namespace OR m.name <> w.name
GROUP BY ALL
"""

MOVE_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT bucket, split_part(path, '/', 3) AS other
    FROM ({PATH_OCCURRENCES}) JOIN workspaces USING (namespace, name)
    WHERE other IN (SELECT bucket FROM workspaces)),
edges AS MATERIALIZED (SELECT * FROM links UNION SELECT other, bucket FROM links),
connected AS (
    SELECT namespace, name, bucket FROM workspaces
    UNION
    SELECT namespace, name, other FROM connected JOIN edges USING (bucket))
SELECT namespace, name, min(bucket) AS group_bucket, count(*) AS group_size
FROM connected GROUP BY ALL
"""

MOVING_SOURCES = f"""
SELECT source_bucket, min(destination_bucket) AS target FROM ({BUCKET_PAIRS})
GROUP BY source_bucket HAVING count(*) = 1 AND target <> source_bucket
"""

PATH_CHANGES = f"""
SELECT namespace, name, table_name, entity, column_name, path AS old_path,
       'gs://' || target || '/' || substr(path, 6) AS nested_path,
       'gs://' || target || substr(path, 6 + length(source_bucket)) AS mirror_path
FROM ({PATH_OCCURRENCES})
JOIN ({MOVING_SOURCES}) ON starts_with(path, 'gs://' || source_bucket || '/')
QUALIFY length(source_bucket) = max(length(source_bucket)) OVER (PARTITION BY path)
"""

VALIDATED_REQUESTS = """
WITH types AS (
    SELECT namespace, name, list_sort(list(DISTINCT entity_type)) AS known
    FROM entities GROUP BY ALL)
SELECT DISTINCT namespace, name, entity_type,
       CASE WHEN bucket IS NULL THEN 'unknown_workspace'
            WHEN NOT coalesce(list_contains(known, entity_type), false) THEN 'unknown_type'
            WHEN status_code IS NULL THEN 'no_export'
            WHEN status_code <> 200 THEN 'export_failed' ELSE 'ok' END AS status,
       coalesce(array_to_string(known, ','), '') AS known_types
FROM table_manifest LEFT JOIN workspaces USING (namespace, name)
LEFT JOIN types USING (namespace, name)
LEFT JOIN entity_exports USING (namespace, name, entity_type)
"""
