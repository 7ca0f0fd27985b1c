"""Reference SQL for the expected output of the ``streams`` jobs after all input is processed."""

from tillfeed.jobs.common_sql import VENDOR_CTES, key, money, cast_quantity, strip
from tillfeed.jobs.dimensions_sql import STORE_CTES
from tillfeed.jobs.warehouse_sql import LOAD_FACT_SQL

STREAM_LOAD_WAREHOUSE_SQL = LOAD_FACT_SQL

STREAM_STAGING_CHANGES_SQL = f"""
SELECT file_id, vendor, count(*) AS n_rows, count(*) - count(week_ending) AS n_undated,
    max(loaded_at) AS last_loaded_at, sum({money("sales")})::DECIMAL(28,4) AS total_sales
FROM staged_rows GROUP BY file_id, vendor
"""

STREAM_WEEKLY_TOTALS_SQL = f"""
SELECT vendor, week_ending, coalesce(prod_id, 0) AS prod_id, count(*) AS n_rows,
    sum({cast_quantity("eq_units")})::DECIMAL(28,2) AS trans_qty,
    sum({money("sales")})::DECIMAL(28,4) AS total_sales, max(loaded_at) AS last_loaded_at
FROM staged_rows WHERE week_ending IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_REPORTING_SPELLS_SQL = f"""
WITH deliveries AS (SELECT vendor, {strip("store_code")} AS store_code, loaded_at FROM staged_rows),
gaps AS (
    SELECT *, loaded_at > lag(loaded_at) OVER (PARTITION BY vendor, store_code ORDER BY loaded_at)
        + INTERVAL 336 HOUR AS is_start
    FROM deliveries WHERE store_code <> ''
),
spells AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY vendor, store_code ORDER BY loaded_at)
        AS spell
    FROM gaps
)
SELECT vendor, store_code, min(loaded_at) AS first_at, max(loaded_at) AS last_at, count(*) AS n_rows
FROM spells GROUP BY vendor, store_code, spell
"""

# Insert counts per (store, store_code) depend on arrival order; ``at_most`` is the upper bound.
GROWN_STORES_SQL = f"""
WITH {VENDOR_CTES}, {STORE_CTES}
SELECT store, store_code, count(*) AS at_most, EXISTS (
    SELECT 1 FROM dim_location l
    WHERE {key("l.loc_name")} = s.store AND {key("l.store_code")} = s.store_code
) AS was_listed
FROM new_stores s WHERE store IS NOT NULL AND store_code <> ''
GROUP BY store, store_code
"""
