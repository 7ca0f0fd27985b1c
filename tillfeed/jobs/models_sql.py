"""Reference SQL for the jobs in ``models``: their output, or their training and evaluation data."""

from tillfeed.jobs.common_sql import key
from tillfeed.jobs.sales_sql import MARKET_CELL_CTES, MEASURED_CTES

LEARN_PRICE_ELASTICITY_SQL = f"""
WITH {MARKET_CELL_CTES},
logs AS (
    SELECT *, ln(money::DOUBLE / units::DOUBLE) AS x, ln(units::DOUBLE) AS y FROM cells
    WHERE brand_id IS NOT NULL
),
centred AS (
    SELECT brand_id, loc_id, prod_id, x - avg(x) OVER series AS dx, y - avg(y) OVER series AS dy
    FROM logs WINDOW series AS (PARTITION BY loc_id, prod_id) QUALIFY count(*) OVER series > 1
)
SELECT brand_id, count(DISTINCT (loc_id, prod_id)) AS n_series, count(*) AS n_cells,
    CASE WHEN sum(dx * dx) >= 0.000001 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred GROUP BY brand_id
"""

WEEKLY_STORE_VOLUME_SQL = """
SELECT loc_id, trans_date, sum(trans_qty)::DOUBLE AS units
FROM fact_pos JOIN dim_location USING (loc_id) WHERE loc_type = 1 AND trans_qty > 0 GROUP BY 1, 2
"""

HELD_OUT_PRODUCTS_SQL = """
SELECT prod_id, brand_id FROM dim_product WHERE brand_id IS NULL OR prod_id % 5 = 0
"""

HELD_OUT_SALES_SQL = f"""
WITH {MEASURED_CTES}
SELECT file_id, prod_id, sum(sales) AS sales, sum(eq_units) AS eq_units
FROM measured WHERE file_id % 5 = 0 GROUP BY 1, 2
"""

HELD_OUT_WEEKS_SQL = """
WITH cells AS (
    SELECT loc_id, prod_id, trans_date, sum(trans_qty)::DECIMAL(28,2) AS qty
    FROM fact_pos JOIN dim_product USING (prod_id)
    WHERE trans_qty > 0 AND loc_id IS NOT NULL GROUP BY 1, 2, 3
),
ahead AS (
    SELECT loc_id, prod_id, trans_date + unnest([7, 14, 21, 28]) AS trans_date, qty AS cutoff_qty
    FROM cells WHERE cells.trans_date = (SELECT max(trans_date) - 28 FROM fact_pos)
)
SELECT ahead.*, qty AS actual_qty FROM ahead LEFT JOIN cells USING (loc_id, prod_id, trans_date)
"""

STORE_STRENGTH_UNITS_SQL = f"""
SELECT loc_id, {key("strength")} AS strength, sum(trans_qty)::DOUBLE AS units
FROM fact_pos JOIN dim_location USING (loc_id) JOIN dim_product p USING (prod_id)
WHERE loc_type = 1 AND trans_qty > 0 AND {key("p.strength")} IS NOT NULL GROUP BY 1, 2
"""
