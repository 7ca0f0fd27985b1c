"""Reference SQL for the expected output of the ``quality`` jobs."""

from tillfeed.analytics.quality import STAR_FOREIGN_KEYS
from tillfeed.jobs.common_sql import (
    key,
    money,
    null_if_blank,
    nearest_saturday,
    normalize_integer_text,
    words,
)
from tillfeed.jobs.warehouse_sql import LOCATED_CTES
from tillfeed.schemas import SALE_COLUMNS

FIND_REPEATED_LOADS_SQL = f"""
WITH files AS (
    SELECT file_id, vendor, count(*) AS n_rows, string_agg(line ORDER BY line) AS content
    FROM (
        SELECT file_id, vendor, json_array({", ".join(SALE_COLUMNS)})::VARCHAR AS line
        FROM staged_rows
    )
    GROUP BY file_id, vendor
)
SELECT file_id, vendor, n_rows, min(file_id) OVER copies AS original_file_id,
    count(*) OVER copies AS n_copies, file_id > min(file_id) OVER copies AS is_repeat
FROM files WINDOW copies AS (PARTITION BY vendor, content)
"""

_FOREIGN_KEY_CHECK_TEMPLATE = """
SELECT '{table}' AS table_name, '{id}' AS column_name, count(*) AS n_rows,
    count(*) - count(t.{id}) AS n_null, count(t.{id}) - count(d.{id}) AS n_dangling,
    count(DISTINCT t.{id}) - count(DISTINCT d.{id}) AS n_dangling_ids,
    (SELECT count(*) FROM {dimension}) - count(DISTINCT d.{id}) AS n_unused
FROM {table} t LEFT JOIN {dimension} d ON t.{id} = d.{id}
"""

CHECK_STAR_INTEGRITY_SQL = "UNION ALL".join(
    _FOREIGN_KEY_CHECK_TEMPLATE.format(
        table=table.name, dimension=dimension.name, id=dimension.columns[0]
    )
    for table, dimension in STAR_FOREIGN_KEYS
)

RECONCILE_STAGING_TO_FACT_SQL = f"""
WITH {LOCATED_CTES},
staged AS (
    SELECT vendor, count(*) AS n_staged, count(*) - count(week_ending) AS n_undated,
        sum({money("sales")}) AS money
    FROM staged_rows GROUP BY vendor
),
dated AS (
    SELECT vendor, count(*) FILTER (loc_id IS NULL AND prod_id IS NULL) AS n_keyless,
        count(*) - count(DISTINCT row_id) AS n_extra
    FROM located WHERE week_ending IS NOT NULL GROUP BY vendor
),
loaded AS (
    SELECT vendor, count(*) AS n_fact, count(*) - count(loc_id) AS n_unlocated,
        sum(total_sales) AS money
    FROM facts GROUP BY vendor
)
SELECT vendor, n_staged, n_undated, coalesce(n_keyless, 0) AS n_keyless,
    coalesce(n_extra, 0) AS n_extra, coalesce(n_fact, 0) AS n_fact,
    coalesce(n_unlocated, 0) AS n_unlocated,
    coalesce(staged.money, 0)::DECIMAL(28,4) AS staged_sales,
    coalesce(loaded.money, 0)::DECIMAL(28,4) AS fact_sales
FROM staged LEFT JOIN dated USING (vendor) LEFT JOIN loaded USING (vendor)
"""

UNRESOLVED_LOCATIONS_SQL = f"""
WITH {LOCATED_CTES}
SELECT vendor, store_code, upper(trim(store, ' ')) AS store,
    upper(trim(store_name, ' ')) AS store_name, upper(trim(address, ' ')) AS address,
    count(DISTINCT loc_id) AS n_locations, count(DISTINCT row_id) AS n_rows,
    max(loaded_at) AS last_loaded_at
FROM located GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT loc_id) <> 1
"""

MISSING_STORE_WEEKS_SQL = f"""
WITH booked AS (SELECT DISTINCT loc_id, {nearest_saturday("trans_date")} AS week FROM fact_pos),
spans AS (
    SELECT loc_id, min(week) AS first_week, (SELECT max(week) FROM booked) AS last_week
    FROM booked WHERE loc_id IS NOT NULL GROUP BY loc_id
),
expected AS (
    SELECT loc_id, last_week, first_week + days::INTEGER AS week
    FROM spans, unnest(generate_series(0, last_week - first_week, 7)) AS d(days)
),
missing AS (
    SELECT *, week - 7 * row_number() OVER (PARTITION BY loc_id ORDER BY week)::INTEGER AS run
    FROM expected ANTI JOIN booked USING (loc_id, week)
)
SELECT loc_id, min(week) AS first_week, max(week) AS last_week, count(*)::INTEGER AS n_weeks,
    bool_or(week = missing.last_week) AS still_open
FROM missing GROUP BY loc_id, run
"""

DELIVERY_LATENESS_SQL = """
WITH files AS (
    SELECT vendor, max(week_ending) AS week, min(loaded_at) AS arrived_at
    FROM staged_rows GROUP BY file_id, vendor HAVING max(week_ending) IS NOT NULL
),
judged AS (
    SELECT vendor, arrived_at::DATE - week AS delay, EXISTS (
        SELECT 1 FROM files o
        WHERE o.vendor = f.vendor AND o.week > f.week AND o.arrived_at < f.arrived_at
    ) AS overtaken
    FROM files f
)
SELECT vendor, count(*) AS n_files, median(delay)::DOUBLE AS median_delay,
    max(delay)::INTEGER AS max_delay, count(*) FILTER (delay > 7) AS n_late,
    count(*) FILTER (overtaken) AS n_out_of_order
FROM judged GROUP BY vendor
"""

WEEK_STAMP_DRIFT_SQL = f"""
SELECT vendor, week_ending, own_week, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
    count(*) / sum(count(*)) OVER (PARTITION BY vendor, week_ending) AS row_share,
    own_week <> week_ending AS shifted
FROM (SELECT *, {nearest_saturday("trans_date")} AS own_week FROM staged_rows)
WHERE own_week IS NOT NULL AND week_ending IS NOT NULL
GROUP BY vendor, week_ending, own_week
"""

WEEKLY_VOLUME_OUTLIERS_SQL = """
WITH cells AS (
    SELECT loc_id, prod_id, trans_date, sum(trans_qty)::DECIMAL(28,2) AS trans_qty,
        count(*) AS n_facts, (sum(trans_qty) * 100)::DOUBLE AS hundredths
    FROM fact_pos JOIN dim_product USING (prod_id)
    WHERE loc_id IS NOT NULL AND trans_qty > 0 GROUP BY 1, 2, 3
),
series AS (
    SELECT loc_id, prod_id, median(hundredths) AS middle FROM cells
    GROUP BY 1, 2 HAVING count(*) >= 8
)
SELECT loc_id, prod_id, trans_date, trans_qty, n_facts, middle / 100 AS median_qty,
    hundredths / middle AS ratio
FROM cells JOIN series USING (loc_id, prod_id) WHERE hundredths > 5 * middle
"""

UPC_KEY_COLLISIONS_SQL = f"""
WITH tier_keys AS (
    SELECT prod_id, unnest([1, 2, 3, 4, 5]) AS match_tier,
        unnest([d, right(d[:-2], 12), right(d, 12), d[:-2], {normalize_integer_text("d")}]) AS match_key
    FROM (SELECT prod_id, {null_if_blank("upc")} AS d FROM dim_product)
)
SELECT match_tier, match_key, count(*) AS n_products, min(prod_id) AS lowest_prod_id,
    max(prod_id) AS highest_prod_id
FROM tier_keys WHERE match_key <> '' GROUP BY 1, 2 HAVING count(*) > 1
"""

_CLUSTER_SQL_TEMPLATE = """
WITH RECURSIVE nodes AS ({nodes}),
links AS (SELECT a.id AS a, b.id AS b FROM nodes a JOIN nodes b ON {linked}),
reached(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON a = other
)
SELECT id AS {id}, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
"""

CLUSTER_DUPLICATE_PRODUCTS_SQL = _CLUSTER_SQL_TEMPLATE.format(
    id="prod_id",
    nodes=f"""SELECT prod_id AS id, {normalize_integer_text(null_if_blank("upc"))} AS code,
        {key("prod_name")} AS name FROM dim_product""",
    linked="a.name = b.name OR a.code = b.code OR a.code = b.code[:-2] OR b.code = a.code[:-2]",
)

CLUSTER_DUPLICATE_STORES_SQL = _CLUSTER_SQL_TEMPLATE.format(
    id="loc_id",
    nodes=f"""SELECT loc_id AS id, loc_type, city_id, {key("loc_name")} AS name,
        {key("store_code")} AS code, {key("address")} AS street FROM dim_location""",
    linked="""a.name = b.name AND (a.code = b.code OR a.street = b.street AND a.city_id = b.city_id
        OR a.loc_type = 2 AND b.loc_type = 2)""",
)

_NAME_WORD_CTES = f"""
name_words AS (
    SELECT prod_id, len(words) AS size, unnest(words) AS word
    FROM (SELECT prod_id, {words("prod_name")} AS words FROM dim_product)
)"""

SIMILAR_PRODUCT_NAMES_SQL = f"""
WITH {_NAME_WORD_CTES}
SELECT a.prod_id AS prod_id_a, b.prod_id AS prod_id_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM name_words a JOIN name_words b ON a.word = b.word AND a.prod_id < b.prod_id
GROUP BY a.prod_id, b.prod_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

SUGGEST_PRODUCT_MATCHES_SQL = f"""
WITH {_NAME_WORD_CTES},
descriptions AS (
    SELECT {key("product")} AS description, count(*) AS n_rows
    FROM staged_rows ANTI JOIN dim_product USING (prod_id) GROUP BY 1
),
description_words AS (
    SELECT description, len(words) AS size, unnest(words) AS word
    FROM (SELECT description, {words("description")} AS words FROM descriptions)
),
best AS (
    SELECT description, prod_id, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM description_words a JOIN name_words b USING (word)
    GROUP BY description, prod_id, a.size, b.size
    HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
    QUALIFY row_number() OVER (PARTITION BY description ORDER BY similarity DESC, prod_id) = 1
)
SELECT description, n_rows, prod_id, similarity
FROM descriptions LEFT JOIN best USING (description) WHERE description IS NOT NULL
"""
