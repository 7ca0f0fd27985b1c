"""Infer each file's date format from all of its date values.

``03/04/2026`` is ambiguous on its own, but a file uses a single format, and its other values
usually identify it. Lines are pre-aggregated by date string and each distinct string is parsed
once per pattern, so only that aggregation processes every line of a large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.date_patterns import parse_by_pattern
from tillfeed.functions.dates import parse_feed_date
from tillfeed.functions.text import non_blank
from tillfeed.operators.joins import join_aggregate
from tillfeed.schemas import FILE_KEY
from tillfeed.scratch import materialize
from tillfeed.settings import Settings

# Common date patterns. List order is the final tie-breaker, so month-first precedes day-first.
_DAY_PATTERNS = (
    *("yyyy-M-d", "yyyy/M/d", "yyyy.M.d", "yyyyMMdd"),
    *("M/d/yyyy", "M/d/yy", "M-d-yyyy", "MMM d, yyyy", "MMMM d, yyyy"),
    *("d/M/yyyy", "d/M/yy", "d-M-yyyy", "d.M.yyyy", "d.M.yy"),
    *("d-MMM-yyyy", "d-MMM-yy", "d-MMMM-yyyy", "d MMM yyyy", "d MMMM yyyy"),
)
COMMON_PATTERNS = (
    *(f"{day_pattern}[ H:mm[:ss]]" for day_pattern in _DAY_PATTERNS),
    "yyyy-M-d'T'H:mm[:ss]",
    "M/d/yyyy h:mm[:ss] a",
    "d/M/yyyy h:mm[:ss] a",
)


def infer_date_formats(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per file with date values, with the ``date_format`` that parses the most lines.

    Candidates are ``settings.date_formats`` and ``COMMON_PATTERNS``. Ties are broken by the most
    ``lines`` parsed across the vendor, then the narrowest date range in the file, then list order.
    ``is_ambiguous`` is set if a tie-breaker had to choose between patterns with different results.
    The format is null if no pattern parses any value.

    ``n_dated`` counts lines with a non-blank date. The format parses ``n_read`` of them, ranging
    from ``first_at`` to ``latest_at``. If each value were parsed independently instead,
    ``n_refused`` of those would fail and reject the file, and ``n_misread`` would silently parse
    to a different date.
    """
    date_counts = _count_date_cells(lines)
    totals = date_counts.groupBy(*FILE_KEY).agg(F.sum("n_lines").alias("n_dated"))
    inferred = totals.join(
        _select_best_patterns(date_counts, _parse_with_patterns(date_counts, settings)),
        FILE_KEY,
        "left",
    )
    count_cols = ["n_read", "n_refused", "n_misread"]
    return inferred.fillna(
        {**dict.fromkeys(count_cols, 0), "is_ambiguous": False}
    ).select(
        *FILE_KEY,
        F.get(F.lit(_patterns(settings)), F.col("pattern")).alias("date_format"),
        "is_ambiguous",
        "n_dated",
        *count_cols,
        "first_at",
        "latest_at",
    )


def normalize_dates(lines: DataFrame, settings: Settings) -> DataFrame:
    """Rewrite dates in ISO format where parsing them independently would fail or be incorrect.

    ``lines`` should be materialized. Each file is parsed with the format that
    ``infer_date_formats`` selects. Values that do not match that format are left unchanged, so an
    invalid date still rejects the file.
    """
    date_counts = _count_date_cells(lines)
    parsed_dates = _parse_with_patterns(date_counts, settings)
    corrections = materialize(
        date_counts.join(
            _select_best_patterns(date_counts, parsed_dates).select(
                *FILE_KEY, "pattern"
            ),
            FILE_KEY,
        )
        .join(
            parsed_dates.filter(~F.col("moment").eqNullSafe(F.col("alone"))),
            ["cell", "pattern"],
        )
        .select(
            *FILE_KEY,
            "trans_date",
            F.col("moment").cast("string").substr(1, 19).alias("_iso"),
        )
    )
    joined = lines.join(corrections, [*FILE_KEY, "trans_date"], "left")
    return joined.withColumn("trans_date", F.nvl("_iso", "trans_date")).select(
        lines.columns
    )


def _patterns(settings: Settings) -> list[str]:
    return [*settings.date_formats, *COMMON_PATTERNS]


def _count_date_cells(lines: DataFrame) -> DataFrame:
    date_counts = lines.groupBy(*FILE_KEY, "trans_date").agg(
        F.count("*").alias("n_lines")
    )
    return materialize(
        date_counts.withColumn("cell", non_blank("trans_date")).dropna(subset="cell")
    )


def _parse_with_patterns(date_counts: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per distinct ``cell`` and matching ``pattern``.

    ``moment`` is the timestamp parsed with that pattern. ``alone`` is the result of parsing the
    value independently with ``parse_feed_date``.
    """
    cell = F.col("cell")
    attempts = (
        F.struct(
            F.lit(index).alias("pattern"),
            parse_by_pattern(cell, pattern).alias("moment"),
        )
        for index, pattern in enumerate(_patterns(settings))
    )
    matches = F.filter(
        F.array(*attempts), lambda attempt: attempt["moment"].isNotNull()
    )
    default_parsed = parse_feed_date(cell, settings.date_formats).alias("alone")
    return materialize(
        date_counts.select(cell)
        .distinct()
        .select(cell, default_parsed, F.inline(matches))
    )


def _select_best_patterns(date_counts: DataFrame, parsed_dates: DataFrame) -> DataFrame:
    """Return each file's best ``pattern`` and its metrics, from at most one candidate per pattern."""

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_lines")).otherwise(0))

    metrics = {
        "n_read": F.sum("n_lines"),
        "n_refused": count_lines_where(F.col("alone").isNull()),
        "n_misread": count_lines_where(F.col("alone") != F.col("moment")),
        "first_at": F.min("moment"),
        "latest_at": F.max("moment"),
        "fingerprint": F.bit_xor(F.xxhash64("trans_date", "moment")),
    }
    pattern_stats = materialize(
        date_counts.join(parsed_dates, "cell")
        .groupBy(*FILE_KEY, "pattern")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    vendor_totals = pattern_stats.groupBy("vendor", "pattern").agg(
        F.sum("n_read").alias("habit")
    )
    span_days = F.datediff("latest_at", "first_at")
    candidate = F.struct(
        -F.col("n_read"), -F.col("habit"), span_days, "pattern", *metrics
    )
    best = F.col("best")

    def is_conflicting_tie(other: Column) -> Column:
        return (other["n_read"] == best["n_read"]) & (
            other["fingerprint"] != best["fingerprint"]
        )

    return (
        join_aggregate(pattern_stats, vendor_totals, ["vendor", "pattern"])
        .groupBy(*FILE_KEY)
        .agg(F.min(candidate).alias("best"), F.collect_list(candidate).alias("all"))
        .withColumn("is_ambiguous", F.exists("all", is_conflicting_tie))
        .select(
            *FILE_KEY,
            "is_ambiguous",
            "best.pattern",
            *(f"best.{name}" for name in metrics),
        )
    )
