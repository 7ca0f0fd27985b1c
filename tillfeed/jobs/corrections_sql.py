"""DuckDB reference queries for the jobs in ``corrections``."""

from tillfeed.jobs.common_sql import null_if_blank
from tillfeed.jobs.quality_sql import (
    CLUSTER_DUPLICATE_PRODUCTS_SQL,
    CLUSTER_DUPLICATE_STORES_SQL,
    FIND_REPEATED_LOADS_SQL,
)
from tillfeed.jobs.warehouse_sql import LOCATED_CTES


def _merge_summary_sql(
    dimension: str, id_col: str, name_col: str, code_col: str, clusters_sql: str
) -> str:
    return f"""(
    WITH ids AS (
        SELECT {id_col}, max({id_col}) OVER (PARTITION BY cluster_id) AS kept_id FROM ({clusters_sql})
    ), merged AS (
        SELECT kept_id,
            arg_max({name_col}, {id_col}) FILTER ({null_if_blank(name_col)} IS NOT NULL) AS name,
            arg_max({code_col}, {id_col}) FILTER ({null_if_blank(code_col)} IS NOT NULL) AS code,
            count(*) AS n_members
        FROM dim_{dimension} JOIN ids USING ({id_col}) GROUP BY kept_id
    ), totals AS (
        SELECT kept_id, count(f.{id_col}) AS n_facts, count(*) FILTER (f.{id_col} != kept_id) AS n_moved,
            sum(trans_qty) AS trans_qty, sum(total_sales) AS total_sales
        FROM ids LEFT JOIN fact_pos f ON f.{id_col} = ids.{id_col} GROUP BY kept_id
    )
    SELECT '{dimension}' AS kind, * FROM merged JOIN totals USING (kept_id)
)"""


CONSOLIDATE_STAR_SQL = f"""
{_merge_summary_sql("product", "prod_id", "prod_name", "upc", CLUSTER_DUPLICATE_PRODUCTS_SQL)}
UNION ALL
{_merge_summary_sql("location", "loc_id", "loc_name", "store_code", CLUSTER_DUPLICATE_STORES_SQL)}
"""

WITHDRAW_REPEATED_LOADS_SQL = f"""
WITH {LOCATED_CTES}
SELECT vendor, trans_date AS week_ending,
    count(DISTINCT file_id) FILTER (is_repeat) AS n_files_removed,
    count(*) FILTER (is_repeat) AS n_removed,
    sum(trans_qty) FILTER (is_repeat) AS removed_qty,
    sum(total_sales) FILTER (is_repeat) AS removed_sales,
    count(*) FILTER (NOT is_repeat) AS n_rows,
    sum(trans_qty) FILTER (NOT is_repeat) AS trans_qty,
    sum(total_sales) FILTER (NOT is_repeat) AS total_sales
FROM facts JOIN ({FIND_REPEATED_LOADS_SQL}) USING (file_id, vendor)
GROUP BY ALL
"""
