"""Reference SQL for the jobs in ``mail`` that do not need to decode messages."""

from tillfeed.jobs.common_sql import VENDOR_CTES

EXPAND_FEED_RULES_SQL = f"""
WITH {VENDOR_CTES},
lists AS (
    SELECT vendor, ordinal, section, '' AS name, json_extract(rules, section) AS entries
    FROM rule_documents,
        unnest(['keywords', 'from_email', 'file_filter', 'subject_filter']) AS s(section)
    UNION ALL
    SELECT vendor, ordinal, 'missing', name, json_extract(rules, '$.missing."' || name || '"')
    FROM rule_documents, unnest(json_keys(rules, '$.missing')) AS k(name)
)
SELECT vendor, ordinal, section, name, (place - 1)::INTEGER AS position, value
FROM lists, unnest(json_extract_string(entries, '$[*]')) WITH ORDINALITY AS e(value, place)
UNION ALL
SELECT vendor, ordinal, 'columns', name, (place - 1)::INTEGER,
    json_extract_string(column_map, '$."' || name || '"')
FROM rule_documents, unnest(json_keys(column_map)) WITH ORDINALITY AS k(name, place)
"""
