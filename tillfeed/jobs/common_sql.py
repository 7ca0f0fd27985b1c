"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules hold reference queries for job output and favor readability over performance. Names
ending in ``_CTES`` hold common table expressions for use in a ``WITH`` clause.
"""

from __future__ import annotations

WHITESPACE_REGEX = r"[\t-\r\x{85}\pZ]"


def strip(expr: str) -> str:
    return (
        f"regexp_replace({expr}, '^{WHITESPACE_REGEX}+|{WHITESPACE_REGEX}+$', '', 'g')"
    )


def null_if_blank(expr: str) -> str:
    return f"nullif({strip(expr)}, '')"


def key(expr: str) -> str:
    return f"upper({null_if_blank(expr)})"


def label(expr: str) -> str:
    return f"coalesce({key(expr)}, 'UNKNOWN')"


def zip_digits(expr: str) -> str:
    return f"left(regexp_replace({expr}, '[^0-9]', '', 'g'), 5)"


def words(expr: str) -> str:
    return rf"list_distinct(regexp_extract_all(upper({expr}), '[\pL\p{{Nd}}]+'))"


def normalize_integer_text(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[0-9]*\.?[0-9]*') AND {expr} NOT IN ('', '.')
        THEN coalesce(nullif(ltrim(split_part({expr}, '.', 1), '0'), ''), '0') ELSE {expr} END"""


def number(expr: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({strip(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST({strip(expr)} AS DOUBLE))
        THEN TRY_CAST({strip(expr)} AS DOUBLE) END"""


def measure(expr: str) -> str:
    return f"CASE WHEN {expr} IS NOT NULL THEN coalesce({number(expr)}, 0) END"


def nearest_saturday(expr: str) -> str:
    return f"(CAST({expr} AS DATE) + [-2, -3, 3, 2, 1, 0, -1][isodow({expr})])"


def cast_quantity(expr: str) -> str:
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(18,2))"


def money(expr: str) -> str:
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(18,4))"


QUANTITY_SUM = "coalesce(sum(trans_qty), 0)::DECIMAL(28,2)"
MONEY_SUM = "coalesce(sum(total_sales), 0)::DECIMAL(28,4)"

VENDOR_CTES = f"""
rule_documents AS (
    SELECT vendor, ordinal, layout,
        CASE WHEN json_valid(rules_json) THEN rules_json END AS rules,
        CASE WHEN json_valid(columns_json) THEN columns_json END AS column_map
    FROM feed_rules
),
vendors AS (
    SELECT vendor, layout, chain,
        CASE WHEN {number("price")} > 0 THEN {number("price")} END AS price
    FROM (
        SELECT vendor, layout, json_extract_string(rules, '$.missing.Store[0]') AS chain,
            json_extract_string(rules, '$.missing."EQ Units"[0]') AS price
        FROM rule_documents
    )
)"""
