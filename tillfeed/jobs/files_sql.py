"""Reference SQL for the jobs in ``files`` that do not need to parse file contents."""

LATEST_OBJECTS_SQL = """
SELECT prefix, object_id, object_key, modified_at, count(*) OVER (PARTITION BY prefix) AS n_objects
FROM (SELECT *, left(object_key, strpos(object_key, '/')) AS prefix FROM stored_objects)
QUALIFY row_number() OVER (
    PARTITION BY prefix ORDER BY modified_at DESC, object_key, object_id) = 1
"""

CATALOG_LANDED_FILES_SQL = """
WITH paths AS (
    SELECT object_id, content, string_split(url_decode(replace(object_key, '+', ' ')), '/') AS parts
    FROM stored_objects
    WHERE starts_with(object_key, 'pos-files/')
),
files AS (
    SELECT object_id, content, parts[-1] AS file_name, string_split(parts[-1], '.') AS pieces,
        CASE WHEN len(parts) >= 3 THEN parts[2] ELSE 'unknown' END AS vendor,
        CASE WHEN len(parts) >= 4 THEN parts[3] END AS batch_label
    FROM paths
)
SELECT object_id, vendor, batch_label, file_name,
    CASE WHEN len(pieces) > 1 THEN array_to_string(pieces[:-2], '.') ELSE file_name END
        AS base_name,
    CASE WHEN len(pieces) > 1 THEN lower(pieces[-1]) ELSE '' END AS extension,
    octet_length(content) AS size_bytes, sha256(content) AS sha256,
    min(object_id) OVER (PARTITION BY vendor, file_name, content) AS first_object_id
FROM files
"""
