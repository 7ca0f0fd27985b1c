"""Parse the JSON documents of the ``feed_rules`` table into typed columns or flattened rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_LIST_KEYS = ("keywords", "from_email", "file_filter", "subject_filter")

_RULES_DDL = ", ".join(
    [f"{key} array<string>" for key in RULE_LIST_KEYS]
    + ["missing map<string,array<string>>", "header_row int"]
)


def parse_rules(feed_rules: DataFrame) -> DataFrame:
    """Return one row per vendor with a column per setting; ``columns`` preserves its key order."""
    return feed_rules.select(
        "vendor",
        "ordinal",
        "layout",
        _parse_document(F.col("rules_json"), _RULES_DDL).alias("rules"),
        F.map_entries(
            _parse_document(F.col("columns_json"), "map<string,string>")
        ).alias("columns"),
    ).select("vendor", "ordinal", "layout", "rules.*", "columns")


def expand_rules(feed_rules: DataFrame) -> DataFrame:
    """Return one row per list entry and per column mapping, with its section and position."""
    list_rows = [_list_rows(key, F.lit(""), F.col(key)) for key in RULE_LIST_KEYS]
    default_rows = F.transform(
        F.map_entries("missing"),
        lambda entry: _list_rows("missing", entry.key, entry.value),
    )
    column_rows = F.transform(
        "columns", lambda entry, i: _row("columns", entry.key, i, entry.value)
    )
    sections = F.array_compact(
        F.array(*list_rows, F.flatten(F.array_compact(default_rows)), column_rows)
    )
    return parse_rules(feed_rules).select(
        "vendor", "ordinal", F.inline(F.flatten(sections))
    )


def _parse_document(json_text: Column, schema: str) -> Column:
    """Parse JSON, or return null if malformed; ``from_json`` alone could return partial settings."""
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), json_text, F.lit("]"))) == 1
    )
    return F.from_json(
        F.when(is_single_value, json_text), schema, {"allowSingleQuotes": "false"}
    )


def _list_rows(section: str, name: Column, values: Column) -> Column:
    return F.transform(values, lambda value, i: _row(section, name, i, value))


def _row(section: str, name: Column, position: Column, value: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        name.alias("name"),
        position.alias("position"),
        value.alias("value"),
    )
