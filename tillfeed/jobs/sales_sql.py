"""Reference SQL for the ``sales`` jobs: expected output, or exact values for approximate jobs."""

from tillfeed.jobs.common_sql import (
    MONEY_SUM,
    QUANTITY_SUM,
    VENDOR_CTES,
    key,
    label,
    null_if_blank,
)

_CHAIN_CTES = f"""
chain_facts AS (
    SELECT fact_pos.*, {key("loc_name")} AS chain FROM fact_pos JOIN dim_location USING (loc_id)
    WHERE loc_type = 1 AND {key("loc_name")} IS NOT NULL
)"""

MARKET_CELL_CTES = """
cells AS (
    SELECT loc_id, prod_id, brand_id, trans_date, sum(trans_qty) AS units, sum(total_sales) AS money
    FROM fact_pos JOIN dim_location USING (loc_id) JOIN dim_product USING (prod_id)
    WHERE loc_type = 2 AND trans_qty > 0 AND total_sales > 0
    GROUP BY 1, 2, 3, 4
)"""

MEASURED_CTES = f"""
{VENDOR_CTES},
measured AS (
    SELECT * FROM staged_rows JOIN dim_product USING (prod_id) LEFT JOIN vendors USING (vendor)
    WHERE price IS NULL AND sales > 0 AND eq_units > 0 AND isfinite(sales) AND isfinite(eq_units)
)"""

WEEKLY_BRAND_SHARE_SQL = f"""
WITH weekly AS (
    SELECT loc_type, trans_date, {label("brand_name")} AS brand,
        {QUANTITY_SUM} AS trans_qty, {MONEY_SUM} AS total_sales
    FROM fact_pos JOIN dim_location USING (loc_id)
    LEFT JOIN dim_product USING (prod_id) LEFT JOIN dim_brand USING (brand_id)
    WHERE loc_type IN (1, 2) GROUP BY 1, 2, 3
)
SELECT *, trans_qty::DOUBLE / nullif(sum(trans_qty) OVER week, 0)::DOUBLE AS unit_share,
    rank() OVER (week ORDER BY trans_qty DESC)::INTEGER AS unit_rank
FROM weekly WINDOW week AS (PARTITION BY loc_type, trans_date)
"""

GEOGRAPHY_ROLLUP_SQL = f"""
SELECT date_trunc('month', trans_date)::DATE AS month_start, depth,
    if(depth >= 1, {label("state_name")}, '') AS state,
    if(depth >= 2, {label("county_name")}, '') AS county,
    if(depth >= 3, {label("city_name")}, '') AS city,
    count(DISTINCT loc_id) AS n_stores, {QUANTITY_SUM} AS trans_qty, {MONEY_SUM} AS total_sales
FROM fact_pos JOIN dim_location USING (loc_id)
LEFT JOIN dim_city USING (city_id) LEFT JOIN dim_state USING (state_id)
LEFT JOIN dim_county USING (county_id), unnest([0, 1, 2, 3]) AS depths(depth)
WHERE loc_type = 1 GROUP BY 1, 2, 3, 4, 5
"""

PRODUCT_ATTRIBUTE_CUBE_SQL = f"""
SELECT if(subset & 1 > 0, {label("flavour")}, '') AS flavour,
    if(subset & 2 > 0, {label("strength")}, '') AS strength,
    if(subset & 4 > 0, {label("pack_cnt")}, '') AS pack_cnt,
    count(DISTINCT prod_id) AS n_products, count(DISTINCT loc_id) AS n_markets,
    {QUANTITY_SUM} AS trans_qty, {MONEY_SUM} AS total_sales
FROM fact_pos JOIN dim_location USING (loc_id) JOIN dim_product USING (prod_id),
    range(8) AS subsets(subset)
WHERE loc_type = 2 GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_PER_CHAIN_SQL = f"""
WITH {_CHAIN_CTES},
quarterly AS (
    SELECT chain, date_trunc('quarter', trans_date)::DATE AS quarter_start, prod_id, prod_name,
        {QUANTITY_SUM} AS trans_qty, count(DISTINCT loc_id) AS n_stores
    FROM chain_facts JOIN dim_product USING (prod_id) GROUP BY 1, 2, 3, 4
)
SELECT chain, quarter_start,
    row_number() OVER (PARTITION BY chain, quarter_start ORDER BY trans_qty DESC, prod_id)::INTEGER
        AS place,
    prod_id, prod_name, trans_qty, n_stores
FROM quarterly QUALIFY place <= 10
"""

ROLLING_PRODUCT_TRENDS_SQL = f"""
WITH weekly AS (
    SELECT prod_id, trans_date, {QUANTITY_SUM} AS trans_qty
    FROM fact_pos JOIN dim_location USING (loc_id) JOIN dim_product USING (prod_id)
    WHERE loc_type = 1 GROUP BY 1, 2
),
spans AS (
    SELECT w.prod_id, w.trans_date, w.trans_qty,
        sum(e.trans_qty) FILTER (w.trans_date - e.trans_date < 28)::DECIMAL(28,2) AS qty_4w,
        sum(e.trans_qty) FILTER (w.trans_date - e.trans_date < 91)::DECIMAL(28,2) AS qty_13w,
        sum(e.trans_qty) FILTER (w.trans_date - e.trans_date < 364)::DECIMAL(28,2) AS qty_52w,
        sum(e.trans_qty) FILTER (w.trans_date - e.trans_date = 364)::DECIMAL(28,2) AS qty_year_ago
    FROM weekly w JOIN weekly e ON e.prod_id = w.prod_id AND e.trans_date <= w.trans_date
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN qty_year_ago > 0 THEN trans_qty::DOUBLE / qty_year_ago::DOUBLE END AS year_ratio
FROM spans
"""

DISTRIBUTION_AND_VELOCITY_SQL = f"""
WITH {_CHAIN_CTES},
sold AS (
    SELECT *, date_trunc('month', trans_date)::DATE AS month_start FROM chain_facts
    WHERE trans_qty > 0
),
active AS (SELECT chain, month_start, count(DISTINCT loc_id) AS n_active FROM sold GROUP BY 1, 2)
SELECT chain, month_start, prod_id, count(DISTINCT loc_id) AS n_selling, n_active,
    count(DISTINCT loc_id) / n_active AS distribution,
    sum(trans_qty)::DOUBLE / count(DISTINCT (loc_id, trans_date)) AS velocity
FROM sold JOIN dim_product USING (prod_id) JOIN active USING (chain, month_start)
GROUP BY chain, month_start, prod_id, n_active
"""

SAME_STORE_GROWTH_SQL = f"""
WITH {_CHAIN_CTES},
weekly AS (
    SELECT chain, loc_id, trans_date, {QUANTITY_SUM} AS qty FROM chain_facts GROUP BY 1, 2, 3
)
SELECT w.chain, w.trans_date, count(*) AS n_stores, sum(w.qty)::DECIMAL(28,2) AS qty_now,
    sum(e.qty)::DECIMAL(28,2) AS qty_year_ago,
    CASE WHEN sum(e.qty) > 0 THEN sum(w.qty)::DOUBLE / sum(e.qty)::DOUBLE END AS year_ratio
FROM weekly w JOIN weekly e ON e.loc_id = w.loc_id AND e.trans_date = w.trans_date - 364
GROUP BY 1, 2
"""

PROMOTION_LIFT_SQL = f"""
WITH {MARKET_CELL_CTES},
priced AS (
    SELECT *, (money * 20000 + units * 100)::HUGEINT // (units * 200)::HUGEINT AS cents FROM cells
),
judged AS (
    SELECT c.prod_id, c.units, c.cents * 10 <= max(e.cents) * 9 AS is_offer
    FROM priced c JOIN priced e ON e.loc_id = c.loc_id AND e.prod_id = c.prod_id
        AND c.trans_date - e.trans_date BETWEEN 1 AND 56
    GROUP BY c.loc_id, c.prod_id, c.trans_date, c.units, c.cents
)
SELECT prod_id, count(*) FILTER (is_offer) AS n_offer, count(*) FILTER (NOT is_offer) AS n_regular,
    sum(units) FILTER (is_offer)::DOUBLE / n_offer AS offer_units,
    sum(units) FILTER (NOT is_offer)::DOUBLE / n_regular AS regular_units,
    offer_units / regular_units AS lift
FROM judged GROUP BY prod_id
"""

APPROX_FREQUENT_UPCS_SQL = f"""
SELECT vendor, upc AS product_upc, count(*) AS n_rows,
    sum(count(*)) OVER (PARTITION BY vendor)::BIGINT AS vendor_rows
FROM (SELECT vendor, {null_if_blank("product_upc")} AS upc FROM staged_rows)
WHERE upc IS NOT NULL GROUP BY vendor, upc QUALIFY n_rows >= 0.002 * vendor_rows
"""

EXACT_BRAND_REACH_SQL = """
SELECT brand_id, period, count(*) AS n_facts, count(DISTINCT loc_id) AS n_locations,
    count(DISTINCT (loc_id, prod_id)) AS n_listings
FROM fact_pos JOIN dim_product USING (prod_id),
    unnest([strftime(trans_date, '%Y-%m'), 'all']) AS periods(period)
WHERE trans_qty > 0 AND loc_id IS NOT NULL AND brand_id IS NOT NULL
GROUP BY brand_id, period
"""

SORTED_PRICES_SQL = f"""
WITH {MEASURED_CTES}
SELECT prod_id, list_sort(list(sales / eq_units)) AS prices FROM measured GROUP BY prod_id
"""
