"""Vendor feed configuration: routing rules, file layouts and column mappings."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillfeed.functions.constants import typed_literal
from tillfeed.functions.measures import parse_number
from tillfeed.functions.text import stripped
from tillfeed.operators.rules import RULE_LIST_KEYS, parse_rules

LONG = "long"
WIDE = "wide"
SYNDICATED = "syndicated"
LAYOUTS = (LONG, WIDE, SYNDICATED)

# Settings are maintained manually and embedded in query plans as literals. A larger table is
# assumed to be the wrong input and is rejected without being collected in full.
MAX_VENDORS = 10_000


@dataclass(frozen=True)
class FeedSpec:
    """Feed configuration for a single vendor."""

    vendor: str
    layout: str | None = None
    # Maps canonical names to source headers. The first one present in a file is its anchor column.
    columns: Mapping[str, str] = field(default_factory=dict)
    # The retail chain that the vendor's stores belong to.
    chain: str | None = None
    # Fixed price used to derive units for vendors that only report sales amounts.
    unit_price: float | None = None
    # Zero-based header row index, for files whose header cannot be detected.
    header_row: int | None = None
    keywords: tuple[str, ...] = ()
    from_email: tuple[str, ...] = ()
    file_filter: tuple[str, ...] = ()
    subject_filter: tuple[str, ...] = ()

    @property
    def configured(self) -> bool:
        """Whether the feed has the valid layout and column mapping needed to transform files."""
        return self.layout in LAYOUTS and bool(self.columns)


@dataclass(frozen=True)
class Settings:
    """Deployment options and all vendor feeds. Feed order breaks routing ties."""

    feeds: tuple[FeedSpec, ...]
    # The sender of report notifications, and the vendor under which fetched reports are landed.
    notifier: str = "notify@panelith.example"
    report_vendor: str = "panelith"
    # Products of this brand are maintained manually and never inserted from panel files.
    house_brand: str = "TORVELLE"
    # File extensions to transform.
    formats: tuple[str, ...] = ("csv", "xlsx", "xls")
    # Number of a chain's latest loaded weeks that a wide file may not reload; None for all weeks.
    recent_weeks: int | None = 5
    # Whether to reject a file with any unmatched barcode instead of loading it under product 0.
    reject_unmatched: bool = False
    # Whether to retry files that earlier runs did not accept, e.g. after a configuration fix.
    retry_rejected: bool = False
    # Extra datetime patterns, such as "dd.MM.yyyy", for dates that match no built-in format.
    date_formats: tuple[str, ...] = ()
    # Whether to infer a single best-matching date format for each landed file.
    infer_dates: bool = False

    @classmethod
    def from_rules(cls, feed_rules: DataFrame, **options: Any) -> Settings:
        """Load the settings from a ``feed_rules`` table."""
        price = parse_number(stripped(F.get(F.col("missing")["EQ Units"], 0)))
        parsed = parse_rules(feed_rules).withColumns(
            {
                "chain": F.get(F.col("missing")["Store"], 0),
                "unit_price": F.when(price > 0, price),
            }
        )
        rows = parsed.take(MAX_VENDORS + 1)
        if len(rows) > MAX_VENDORS:
            raise ValueError(f"feed_rules has more than {MAX_VENDORS} vendors")
        rows.sort(key=lambda row: (row.ordinal, row.vendor))
        return cls(tuple(_parse_feed_spec(row) for row in rows), **options)

    def vendors(self, *layouts: str) -> list[str]:
        """Return the vendors that use one of ``layouts``."""
        return [feed.vendor for feed in self.feeds if feed.layout in layouts]

    def configured_vendors(self, *layouts: str) -> list[str]:
        """Return the vendors that use one of ``layouts`` and have a column mapping."""
        return [
            feed.vendor
            for feed in self.feeds
            if feed.configured and feed.layout in layouts
        ]

    def only(self, vendors: Collection[str]) -> Settings:
        """Return a copy of the settings restricted to the feeds of ``vendors``."""
        return replace(
            self, feeds=tuple(feed for feed in self.feeds if feed.vendor in vendors)
        )

    def per_vendor(self, getter: Callable[[FeedSpec], Any], data_type: str) -> Column:
        """Look up ``getter(spec)`` by each row's ``vendor`` without a join; null if unknown."""
        values = {feed.vendor: getter(feed) for feed in self.feeds}
        return typed_literal(values, f"map<string,{data_type}>")[F.col("vendor")]

    def chain(self) -> Column:
        return self.per_vendor(lambda feed: feed.chain, "string")

    def unit_price(self) -> Column:
        return self.per_vendor(lambda feed: feed.unit_price, "double")


def _parse_feed_spec(row: Row) -> FeedSpec:
    return FeedSpec(
        vendor=row.vendor,
        layout=row.layout,
        columns={
            name: header for name, header in row.columns or () if header is not None
        },
        chain=row.chain,
        unit_price=row.unit_price,
        header_row=row.header_row,
        **{
            key: tuple(e for e in row[key] or () if e is not None)
            for key in RULE_LIST_KEYS
        },
    )
