"""DuckDB reference queries for the jobs in ``dimensions``.

Newly generated surrogate keys are omitted because their values are arbitrary.
"""

from tillfeed.jobs.common_sql import (
    WHITESPACE_REGEX,
    VENDOR_CTES,
    key,
    null_if_blank,
    strip,
    zip_digits,
)

_STORE_KEY_COLUMNS = (
    "store",
    "store_code",
    "address",
    "city",
    "county",
    "state",
    "postal_code",
)
STORE = ", ".join(_STORE_KEY_COLUMNS)

KNOWN_LOCATIONS_SQL = """
SELECT loc_id, upper(loc_name) AS loc_name, store_code, upper(address) AS address,
    upper(city_name) AS city, upper(state_name) AS state, upper(county_name) AS county, postal_code
FROM dim_location
LEFT JOIN dim_city USING (city_id)
LEFT JOIN dim_state USING (state_id)
LEFT JOIN dim_county USING (county_id)
"""

_NORMALIZED_STORE_COLUMNS = ", ".join(
    f"upper({strip('l.' + col)}) AS {col}" for col in _STORE_KEY_COLUMNS[1:-1]
)
_STORE_MATCH_CONDITION = " AND ".join(
    f"(s.{col} IS NULL OR s.{col} = coalesce({key('k.' + col)}, ''))"
    for col in _STORE_KEY_COLUMNS
)

STORE_CTES = f"""
store_lines AS (
    SELECT * FROM (
        SELECT file_id, line_no, vendor, {null_if_blank("l.store_code")} AS spelling,
            upper({strip("chain")}) AS store, {_NORMALIZED_STORE_COLUMNS},
            CASE WHEN {strip("l.city")} <> '' THEN nullif({zip_digits("l.postal_code")}, '') END
                AS postal_code
        FROM feed_lines l LEFT JOIN vendors USING (vendor)
    )
    WHERE concat({STORE}) <> ''
),
known AS (SELECT *, loc_name AS store FROM ({KNOWN_LOCATIONS_SQL})),
new_stores AS (
    SELECT * FROM (
        SELECT {STORE}, count(*) AS n_lines, min(file_id) AS first_file_id,
            first(vendor ORDER BY file_id, line_no) AS vendor, min(spelling) AS spelling
        FROM store_lines GROUP BY {STORE}
    ) s
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE {_STORE_MATCH_CONDITION})
)"""

PRODUCT_CTES = f"""
brand_ids AS (
    SELECT {key("brand_name")} AS name, max(brand_id) AS brand_id FROM dim_brand GROUP BY 1
),
first_lines AS (
    SELECT * FROM (SELECT *, {strip("product_upc")} AS upc FROM feed_lines) l
    WHERE vendor IN (SELECT vendor FROM feed_rules WHERE layout = 'syndicated') AND upc <> ''
        AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE {strip("p.upc")} = l.upc)
    QUALIFY row_number() OVER (PARTITION BY file_id, vendor, upc ORDER BY line_no) = 1
),
new_products AS (
    SELECT * FROM first_lines LEFT JOIN brand_ids ON name = {key("brand")}
    WHERE name IS DISTINCT FROM 'TORVELLE'
    QUALIFY row_number() OVER (PARTITION BY upc ORDER BY file_id, line_no) = 1
)"""

LIST_FILE_STORES_SQL = f"""
WITH {VENDOR_CTES}, {STORE_CTES}
SELECT file_id, vendor, {STORE}, count(*) AS n_lines,
    to_json([{STORE}]) IN (SELECT to_json([{STORE}]) FROM new_stores) AS is_new
FROM store_lines GROUP BY file_id, vendor, {STORE}
"""

DETECT_NEW_STORES_SQL = f"""
WITH {VENDOR_CTES}, {STORE_CTES}
SELECT {STORE}, n_lines, first_file_id FROM new_stores
"""

AREA_LOOKUP_SQL = f"""
WITH named AS (
    SELECT 'state' AS kind, {key("state")} AS name FROM feed_lines
    UNION SELECT 'county', {key("county")} FROM feed_lines
),
listed AS (
    SELECT 'state' AS kind, {key("state_name")} AS name, state_id AS id FROM dim_state
    UNION ALL SELECT 'county', {key("county_name")}, county_id FROM dim_county
)
SELECT kind, name, min(id) AS known_id, min(id) IS NULL AS added
FROM named LEFT JOIN listed USING (kind, name)
WHERE name IS NOT NULL
GROUP BY kind, name
"""

CITY_LOOKUP_SQL = f"""
WITH pairs AS (
    SELECT DISTINCT {key("city")} AS name, coalesce({zip_digits("postal_code")}, '') AS code
    FROM feed_lines
),
looked_up AS (
    SELECT name, code, max(code) OVER (PARTITION BY name) AS highest_code, (
        SELECT min(city_id) FROM dim_city
        WHERE {key("city_name")} = name AND (code = '' OR {strip("postal_code")} = code)
    ) AS known_id
    FROM pairs WHERE name IS NOT NULL
)
SELECT name AS city_name, code AS postal_code, known_id,
    known_id IS NULL AND (code <> '' OR highest_code = '') AS added
FROM looked_up
"""

ADDED_LOCATIONS_SQL = f"""
WITH {VENDOR_CTES}, {STORE_CTES},
merged AS (
    SELECT {STORE}, min(spelling) AS spelling
    FROM (
        SELECT {", ".join(f"nullif({col}, '') AS {col}" for col in _STORE_KEY_COLUMNS)}, spelling
        FROM new_stores
    )
    GROUP BY {STORE}
)
SELECT 1 AS loc_type, store AS loc_name, spelling AS store_code, address, city, county, state,
    postal_code,
    (SELECT min(city_id) FROM dim_city c WHERE {key("city_name")} = s.city
        AND (s.postal_code IS NULL OR {strip("c.postal_code")} = s.postal_code)) AS known_city_id,
    (SELECT min(county_id) FROM dim_county WHERE {key("county_name")} = s.county)
        AS known_county_id,
    (SELECT min(state_id) FROM dim_state WHERE {key("state_name")} = s.state) AS known_state_id
FROM merged s
"""

DETECT_NEW_PRODUCTS_SQL = f"""
WITH {PRODUCT_CTES}
SELECT upc, file_id, line_no, vendor, brand_id FROM new_products
"""

ADDED_PRODUCTS_SQL = rf"""
WITH {PRODUCT_CTES}
SELECT upc, {null_if_blank("product")} AS prod_name, brand_id,
    upper({null_if_blank("flavor")}[1]) || lower({null_if_blank("flavor")}[2:]) AS flavour,
    regexp_replace({null_if_blank("strength")}, '^([0-9]+){WHITESPACE_REGEX}*[Mm][Gg]$', '\1 MILLIGRAM')
        AS strength,
    coalesce(nullif(
        regexp_extract(upper(product), '([0-9]+){WHITESPACE_REGEX}*(PK|PCK|PACK)($|[^\pL0-9_])', 1), ''), '1')
        || ' Pack' AS pack_cnt,
    nullif(regexp_extract(upper(product), '([0-9]+){WHITESPACE_REGEX}*(CT|COUNT)($|[^\pL0-9_])', 1), '')
        || ' COUNT' AS pouch_cnt
FROM new_products
"""

DIMENSION_ALERT_DIGESTS_SQL = f"""
WITH {VENDOR_CTES}, {STORE_CTES}, {PRODUCT_CTES},
items AS (
    SELECT vendor, 'stores_added' AS kind,
        concat_ws('|', {", ".join(f"coalesce({col}, '')" for col in _STORE_KEY_COLUMNS)}) AS item
    FROM new_stores
    UNION SELECT vendor, 'products_added', upc FROM new_products
)
SELECT vendor, kind, count(*) AS n_items, string_agg(item, chr(10) ORDER BY item) AS listing
FROM items GROUP BY vendor, kind
"""
