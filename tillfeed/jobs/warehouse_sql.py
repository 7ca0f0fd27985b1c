"""Reference SQL for the expected output of the ``warehouse`` jobs that read staged rows."""

from tillfeed.jobs.common_sql import money, null_if_blank, cast_quantity
from tillfeed.jobs.lines_sql import MATCH_CTES
from tillfeed.schemas import SALE_TEXT_COLUMNS

_KEYS_USED = """concat_ws(' ',
        CASE WHEN store_code IS NOT NULL THEN 'STORE_CODE' END,
        CASE WHEN city_id IS NULL THEN NULL
            WHEN postal_code IS NULL THEN 'CITY_ONLY' ELSE 'CITY+POSTAL' END,
        CASE WHEN state_id IS NOT NULL THEN 'STATE' END,
        CASE WHEN county_id IS NOT NULL THEN 'COUNTY' END,
        CASE WHEN address IS NOT NULL THEN 'ADDRESS' END,
        CASE WHEN store_name IS NOT NULL THEN 'STORE_NAME' END)"""

_MEASURES = f"""week_ending AS trans_date, {cast_quantity("eq_units")} AS trans_qty,
    {money("sales")} AS total_sales"""

_AUDIT_COLUMNS = f"""loc_id, prod_id, store_code, city_id, state_id, county_id, address,
    {_KEYS_USED} AS keys_used, product_upc, {_MEASURES}"""

_CITY_MATCH_CONDITION = """upper(trim(city_name, ' ')) = upper(trim(s.city, ' '))
    AND (s.postal_code IS NULL OR trim(s.postal_code, ' ') = trim(c.postal_code, ' '))"""
_STATE_MATCH_CONDITION = "upper(trim(state_name, ' ')) = upper(trim(s.state, ' '))"
_COUNTY_MATCH_CONDITION = "upper(trim(county_name, ' ')) = upper(trim(s.county, ' '))"
_ADDRESS_MATCH_CONDITION = (
    "(s.address IS NULL OR upper(trim(s.address, ' ')) = upper(trim(l.address, ' ')))"
)
_NAME_MATCH_CONDITION = "upper(trim(l.loc_name, ' ')) = upper(trim(s.store_name, ' '))"

LOCATED_CTES = f"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM staged_rows),
location_matches AS (
    SELECT row_id, loc_id FROM numbered s JOIN dim_location l ON {_NAME_MATCH_CONDITION}
    UNION
    SELECT row_id, loc_id FROM numbered s JOIN dim_location l
        ON l.loc_type = 1 AND l.store_code = s.store_code
        AND upper(trim(l.loc_name, ' ')) = upper(trim(s.store, ' ')) AND {_ADDRESS_MATCH_CONDITION}
),
located AS (SELECT * FROM numbered LEFT JOIN location_matches USING (row_id)),
facts AS (
    SELECT file_id, vendor, loaded_at, loc_id, prod_id, {_MEASURES} FROM located
    WHERE week_ending IS NOT NULL AND (loc_id IS NOT NULL OR prod_id IS NOT NULL)
)"""

LOAD_AUDIT_SQL = f"""
WITH {LOCATED_CTES}
SELECT {_AUDIT_COLUMNS}
FROM (
    SELECT *,
        (SELECT min(city_id) FROM dim_city c WHERE {_CITY_MATCH_CONDITION}) AS city_id,
        (SELECT min(state_id) FROM dim_state WHERE {_STATE_MATCH_CONDITION}) AS state_id,
        (SELECT min(county_id) FROM dim_county WHERE {_COUNTY_MATCH_CONDITION}) AS county_id
    FROM located s
)
"""

LOAD_FACT_SQL = f"""
WITH {LOCATED_CTES} SELECT loc_id, prod_id, trans_date, trans_qty, total_sales FROM facts
"""

LOAD_FACT_TOTALS_SQL = f"""
WITH written AS (
    SELECT 'audit_pos' AS table_name, 1 AS n, * FROM ({LOAD_AUDIT_SQL})
    UNION ALL BY NAME SELECT 'fact_pos' AS table_name, 1 AS n, * FROM ({LOAD_FACT_SQL})
), totals AS (
    SELECT table_name, '1' AS batch_id, count(n) AS n_rows, count(n) - count(loc_id) AS n_unlocated,
        count(n) FILTER (prod_id = 0) AS n_unknown_product,
        coalesce(sum(trans_qty), 0)::DECIMAL(38, 4) AS trans_qty,
        coalesce(sum(total_sales), 0) AS total_sales
    FROM (VALUES ('audit_pos'), ('fact_pos')) names(table_name) LEFT JOIN written USING (table_name)
    GROUP BY ALL
)
UNPIVOT totals ON COLUMNS(* EXCLUDE (table_name, batch_id)) INTO NAME total VALUE value
"""

LOAD_AUDIT_BY_GEOGRAPHY_SQL = f"""
WITH combinations AS MATERIALIZED (
    SELECT s.* EXCLUDE (prod_id), city_id, state_id, county_id, row_number() OVER () AS row_id
    FROM staged_rows s
    LEFT JOIN dim_city c ON {_CITY_MATCH_CONDITION}
    LEFT JOIN dim_state ON {_STATE_MATCH_CONDITION}
    LEFT JOIN dim_county ON {_COUNTY_MATCH_CONDITION}
),
location_matches AS (
    SELECT row_id, loc_id FROM combinations s JOIN dim_location l ON {_NAME_MATCH_CONDITION}
    UNION
    SELECT row_id, loc_id FROM combinations s JOIN dim_location l
        ON l.store_code = s.store_code AND {_ADDRESS_MATCH_CONDITION}
        AND (s.city_id IS NULL OR s.city_id = l.city_id)
        AND (s.state_id IS NULL OR s.state_id = l.state_id)
        AND (s.county_id IS NULL OR s.county_id = l.county_id)
)
SELECT {_AUDIT_COLUMNS}
FROM combinations
LEFT JOIN location_matches USING (row_id)
LEFT JOIN dim_product ON upc = product_upc
"""

EXPORT_CANONICAL_CSV_SQL = f"""
SELECT file_id, vendor,
    strftime(min(loaded_at) OVER (PARTITION BY file_id, vendor), '%Y-%m-%dT%H-%M-%S')
        AS batch_label,
    trans_date, week_ending,
    {", ".join(f"nullif({name}, '') AS {name}" for name in SALE_TEXT_COLUMNS)},
    prod_id, eq_units, sales
FROM staged_rows
"""

MERGE_RESTATED_WEEKS_SQL = f"""
WITH {LOCATED_CTES},
stored AS (
    SELECT loc_id, coalesce(prod_id, 0) AS prod_id, trans_date,
        sum(trans_qty) AS qty, sum(total_sales) AS money, true AS found
    FROM fact_pos WHERE loc_id IS NOT NULL GROUP BY 1, 2, 3
),
winning_rows AS (
    SELECT * FROM facts WHERE loc_id IS NOT NULL
    QUALIFY file_id = first_value(file_id) OVER (
        PARTITION BY loc_id, coalesce(prod_id, 0), trans_date ORDER BY loaded_at DESC, file_id DESC)
),
incoming AS (
    SELECT loc_id, coalesce(prod_id, 0) AS prod_id, trans_date, file_id,
        sum(trans_qty) AS qty, sum(total_sales) AS money
    FROM winning_rows GROUP BY 1, 2, 3, 4
)
SELECT loc_id, prod_id, trans_date,
    if(file_id IS NULL, stored.qty, incoming.qty)::DECIMAL(28,2) AS trans_qty,
    if(file_id IS NULL, stored.money, incoming.money)::DECIMAL(28,4) AS total_sales,
    CASE WHEN file_id IS NULL THEN 'kept' WHEN found THEN 'replaced' ELSE 'inserted' END AS action,
    file_id
FROM stored FULL JOIN incoming USING (loc_id, prod_id, trans_date)
"""

REMATCH_UNKNOWN_PRODUCTS_SQL = f"""
WITH barcodes AS (
    SELECT {null_if_blank("product_upc")} AS u, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
        min(week_ending) AS first_week, max(week_ending) AS last_week
    FROM staged_rows ANTI JOIN dim_product USING (prod_id)
    GROUP BY 1
),
{MATCH_CTES}
SELECT coalesce(u, '') AS product_upc, coalesce(prod_id, 0) AS prod_id, tier AS match_tier,
    n_rows, n_files, first_week, last_week
FROM barcodes
LEFT JOIN (SELECT u, tier, min(prod_id) AS prod_id FROM matches GROUP BY u, tier) USING (u)
"""
