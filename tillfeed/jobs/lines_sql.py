"""Reference SQL for the jobs in ``lines``."""

import re

from tillfeed.jobs.common_sql import (
    VENDOR_CTES,
    measure,
    null_if_blank,
    number,
    nearest_saturday,
    strip,
    normalize_integer_text,
    zip_digits,
)
from tillfeed.jobs.dimensions_sql import PRODUCT_CTES, STORE, STORE_CTES
from tillfeed.operators.date_formats import COMMON_PATTERNS

# Requires a ``barcodes`` table with distinct values in column ``u``.
MATCH_CTES = f"""
listed AS (
    SELECT prod_id, d, d[:-2] AS body, {normalize_integer_text("d")} AS whole
    FROM (SELECT prod_id, {null_if_blank("upc")} AS d FROM dim_product)
),
hits AS (
    SELECT u, prod_id, 1 AS tier FROM barcodes JOIN listed ON u = d
    UNION ALL SELECT u, prod_id, 2 FROM barcodes JOIN listed ON u = right(body, 12)
    UNION ALL SELECT u, prod_id, 3 FROM barcodes JOIN listed ON u = right(d, 12)
    UNION ALL SELECT u, prod_id, 4 FROM barcodes JOIN listed ON {normalize_integer_text("u")} = body
    UNION ALL SELECT u, prod_id, 5 FROM barcodes JOIN listed ON {normalize_integer_text("u")} = whole
),
matches AS (
    SELECT * FROM hits
    QUALIFY tier = 1 OR row_number() OVER (PARTITION BY u ORDER BY tier, prod_id) = 1
)"""

_MATCHED_CTES = f"""
coded AS (
    SELECT file_id, line_no, vendor, product, {null_if_blank("product_upc")} AS u FROM feed_lines
),
barcodes AS (SELECT DISTINCT u FROM coded),
{MATCH_CTES},
matched AS (SELECT * FROM coded LEFT JOIN matches USING (u))"""

_DATE_CTES = rf"""
date_cells AS (SELECT *, {null_if_blank("trans_date")} AS t FROM feed_lines),
dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(t, '\d{{4}}(0[1-9]|[1-4]\d|5[0-3])')
            THEN date_trunc('week', make_date(t[:4]::INTEGER, 1, 7))::TIMESTAMP
                + to_days(7 * (t[5:]::INTEGER - 1) - 2)
        WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
            THEN try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime(t, '%m/%d/%Y')
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d\d')
            THEN try_strptime(t[:-3] || '20' || t[-2:], '%m/%d/%Y')
        WHEN regexp_full_match(t, '\d{{8}}') THEN try_strptime(t, '%Y%m%d')
        WHEN regexp_full_match(t, '[A-Za-z]{{3}} \d\d?, \d{{4}}') THEN try_strptime(t, '%b %d, %Y')
    END AS sold_at
    FROM date_cells
),
good_dates AS (
    SELECT file_id, vendor, max(sold_at) AS latest FROM dated GROUP BY file_id, vendor
    HAVING count(sold_at) = count(t) AND count(t) > 0
),
stamped AS (
    SELECT file_id, line_no, vendor, sold_at AS trans_date, {nearest_saturday("latest")} AS week_ending
    FROM dated JOIN good_dates USING (file_id, vendor) LEFT JOIN vendors USING (vendor)
    WHERE layout IS DISTINCT FROM 'wide' OR sold_at = latest
)"""

_BAD_SALES_CTES = f"""
bad_sales AS (
    SELECT DISTINCT file_id, vendor FROM feed_lines JOIN vendors USING (vendor)
    WHERE price IS NOT NULL AND {number("sales")} IS NULL
)"""

_LOADED_CTES = """
loaded AS (
    SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY trans_date DESC)::INTEGER AS recency
    FROM (
        SELECT DISTINCT vendor, upper(chain) AS chain, trans_date
        FROM fact_pos JOIN dim_location USING (loc_id)
        JOIN vendors ON upper(loc_name) = upper(chain)
    )
)"""

MATCH_PRODUCTS_SQL = f"""
WITH {_MATCHED_CTES}
SELECT file_id, line_no, u AS product_upc, coalesce(prod_id, 0) AS prod_id, tier AS match_tier
FROM matched
"""

_TIER_COUNTS = ", ".join(
    f"count(DISTINCT line_no) FILTER (tier = {tier}) AS n_tier{tier}"
    for tier in range(1, 6)
)

SUMMARIZE_MATCHES_SQL = f"""
WITH {_MATCHED_CTES}
SELECT file_id, vendor, count(DISTINCT line_no) AS n_lines, count(*) AS n_rows, {_TIER_COUNTS},
    count(*) FILTER (tier IS NULL) AS n_unmatched,
    coalesce(string_agg(DISTINCT u, ',' ORDER BY u) FILTER (tier IS NULL), '') AS unmatched_upcs,
    count(*) = count(tier) AS strict_ok
FROM matched GROUP BY file_id, vendor
"""

LIST_UNMATCHED_BARCODES_SQL = f"""
WITH {_MATCHED_CTES}
SELECT vendor, u AS product_upc, count(*) AS n_lines, count(DISTINCT file_id) AS n_files,
    min(file_id) AS first_file_id, min({null_if_blank("product")}) AS description
FROM matched WHERE tier IS NULL AND u IS NOT NULL GROUP BY vendor, u
"""

STAMP_WEEK_ENDING_SQL = f"WITH {VENDOR_CTES}, {_DATE_CTES} SELECT * FROM stamped"

CONFORM_MEASURES_SQL = f"""
WITH {VENDOR_CTES}, {_BAD_SALES_CTES}
SELECT file_id, line_no, vendor, chain AS store,
    CASE WHEN {strip("l.postal_code")} <> '' THEN {zip_digits("l.postal_code")} END AS postal_code,
    {measure("l.sales")} AS sales,
    CASE WHEN price IS NULL THEN {measure("l.eq_units")}
        ELSE round_even({number("l.sales")} / price, 0) + 0.0 END AS eq_units
FROM feed_lines l ANTI JOIN bad_sales USING (file_id, vendor) LEFT JOIN vendors USING (vendor)
"""

RECENT_LOADED_WEEKS_SQL = f"""
WITH {VENDOR_CTES}, {_LOADED_CTES} SELECT * FROM loaded WHERE recency <= 5
"""

SELECT_NEW_WEEKS_SQL = f"""
WITH {VENDOR_CTES}, {_DATE_CTES}, {_LOADED_CTES},
files AS (
    SELECT file_id, vendor, chain, week_ending, count(*) AS n_lines
    FROM stamped JOIN vendors USING (vendor) WHERE layout = 'wide'
    GROUP BY file_id, vendor, chain, week_ending
)
SELECT file_id, f.vendor, week_ending, n_lines, CASE
    WHEN recency <= 5 THEN 'already_loaded'
    WHEN row_number() OVER (
        PARTITION BY upper(f.chain), CASE WHEN f.chain IS NULL THEN f.vendor END, week_ending
        ORDER BY file_id, f.vendor) = 1 THEN 'load'
    ELSE 'repeat_in_batch' END AS decision
FROM files f LEFT JOIN loaded l ON l.vendor = f.vendor AND l.trans_date = f.week_ending
"""

BACKFILL_WIDE_WEEKS_SQL = f"""
WITH {VENDOR_CTES}, {_DATE_CTES}, {_LOADED_CTES},
weekly AS (
    SELECT *, {nearest_saturday("sold_at")} AS week_ending
    FROM dated JOIN good_dates USING (file_id, vendor) JOIN vendors USING (vendor)
    WHERE layout = 'wide' AND chain IS NOT NULL AND sold_at IS NOT NULL
)
SELECT file_id, line_no, vendor, week_ending, {null_if_blank("w.store_code")} AS store_code,
    {null_if_blank("w.product_upc")} AS product_upc, {measure("w.sales")} AS sales,
    {measure("w.eq_units")} AS eq_units
FROM weekly w
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.vendor = w.vendor AND l.trans_date = week_ending)
QUALIFY file_id = min(file_id) OVER (PARTITION BY upper(chain), week_ending)
"""

FILE_RUN_METRICS_SQL = f"""
WITH {VENDOR_CTES}, {_DATE_CTES}, {_BAD_SALES_CTES}, {_MATCHED_CTES}, {STORE_CTES}, {PRODUCT_CTES},
counted AS (
    SELECT file_id, vendor, 'line' AS what FROM feed_lines
    UNION ALL SELECT file_id, vendor, 'good_date' FROM good_dates
    UNION ALL SELECT file_id, vendor, 'bad_sales' FROM bad_sales
    UNION ALL SELECT file_id, vendor, 'product' FROM new_products
    UNION ALL SELECT file_id, vendor, 'row'
    FROM stamped JOIN matched USING (file_id, line_no, vendor)
    ANTI JOIN bad_sales USING (file_id, vendor)
    UNION ALL SELECT file_id, vendor,
        CASE WHEN to_json([{STORE}]) IN (SELECT to_json([{STORE}]) FROM new_stores)
            THEN 'new_store' ELSE 'store' END
    FROM (SELECT DISTINCT file_id, vendor, {STORE} FROM store_lines)
)
SELECT file_id, vendor,
    CASE WHEN NOT bool_or(what = 'good_date') THEN 'bad_date'
        WHEN bool_or(what = 'bad_sales') THEN 'bad_sales' ELSE 'ok' END AS status,
    count(*) FILTER (what = 'line') AS n_lines,
    count(*) FILTER (what = 'row') AS n_rows_out,
    count(*) FILTER (what IN ('store', 'new_store')) AS n_stores,
    count(*) FILTER (what = 'new_store') AS n_new_stores,
    count(*) FILTER (what = 'product') AS n_new_products
FROM counted GROUP BY file_id, vendor
"""

# Maps each datetime pattern token to the column it populates and the regex that matches it.
_DATE_PATTERN_TOKENS = {
    "yyyy": ("y", r"(\d{4})"),
    "yy": ("yy", r"(\d\d)"),
    "MMMM": ("month_name", "([a-z]+)"),
    "MMM": ("month_sign", "([a-z]{3})"),
    "MM": ("m", r"(\d\d)"),
    "M": ("m", r"(\d\d?)"),
    "dd": ("d", r"(\d\d)"),
    "d": ("d", r"(\d\d?)"),
    "H": ("h", r"([01]?\d|2[0-3])"),
    "h": ("clock", "(0?[1-9]|1[0-2])"),
    "mm": ("mi", r"([0-5]\d)"),
    "ss": ("s", r"([0-5]\d)"),
    "a": ("half", "([ap]m)"),
    "'T'": (None, "t"),
    "[": (None, "(?:"),
    "]": (None, ")?"),
    ".": (None, r"\."),
}


def _build_date_fields_sql(pattern_index: int, pattern: str) -> str:
    tokens = re.findall("|".join([*map(re.escape, _DATE_PATTERN_TOKENS), "."]), pattern)
    field_names, regex_parts = zip(
        *(_DATE_PATTERN_TOKENS.get(token, (None, token)) for token in tokens)
    )
    regex = f"'^{''.join(regex_parts)}$'"
    return f"""SELECT *, {pattern_index} AS place, $${pattern}$$ AS date_format,
        unnest(regexp_extract(lower(t), {regex}, {list(filter(None, field_names))}))
        FROM cells WHERE regexp_matches(lower(t), {regex})"""


INFER_DATE_FORMATS_SQL = f"""
WITH {VENDOR_CTES}, {_DATE_CTES},
cells AS MATERIALIZED (
    SELECT file_id, vendor, t, sold_at, count(*) AS n FROM dated WHERE t IS NOT NULL GROUP BY ALL
),
fields AS ({" UNION ALL BY NAME ".join(_build_date_fields_sql(*p) for p in enumerate(COMMON_PATTERNS))}),
readings AS (
    SELECT *, TRY_CAST(printf(
        '%04d-%02d-%02d %02d:%02d:%02d',
        coalesce(nullif(y::INT, 0), 2000 + yy::INT),
        coalesce(m::INT, month(try_strptime(month_sign, '%b')),
            month(try_strptime(month_name, '%B'))),
        d::INT,
        coalesce(TRY_CAST(h AS INT), clock::INT % 12 + if(half = 'pm', 12, 0), 0),
        coalesce(TRY_CAST(mi AS INT), 0),
        coalesce(TRY_CAST(s AS INT), 0)
    ) AS TIMESTAMP) AS moment
    FROM fields
),
fits AS (
    SELECT file_id, vendor, place, date_format, sum(n)::BIGINT AS n_read,
        sum(n) FILTER (sold_at IS NULL)::BIGINT AS n_refused,
        sum(n) FILTER (sold_at != moment)::BIGINT AS n_misread,
        min(moment) AS first_at, max(moment) AS latest_at,
        list((t, moment) ORDER BY t) AS reading,
        sum(sum(n)) OVER (PARTITION BY vendor, place) AS habit
    FROM readings WHERE moment IS NOT NULL GROUP BY file_id, vendor, place, date_format
),
best AS (
    SELECT *, count(DISTINCT reading) OVER (PARTITION BY file_id, vendor, n_read) AS n_readings
    FROM fits
    QUALIFY row_number() OVER (
        PARTITION BY file_id, vendor
        ORDER BY n_read DESC, habit DESC, latest_at::DATE - first_at::DATE, place
    ) = 1
)
SELECT file_id, vendor, date_format, coalesce(n_readings > 1, false) AS is_ambiguous, n_dated,
    coalesce(n_read, 0) AS n_read, coalesce(n_refused, 0) AS n_refused,
    coalesce(n_misread, 0) AS n_misread, first_at, latest_at
FROM (SELECT file_id, vendor, sum(n)::BIGINT AS n_dated FROM cells GROUP BY ALL)
LEFT JOIN best USING (file_id, vendor)
"""
