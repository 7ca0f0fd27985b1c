"""Parse report-ready notifications from a panel provider's portal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillfeed.functions.text import non_blank, non_empty

# The portal's message patterns, in priority order. The capture group is the report name.
NOTIFICATION_PATTERNS = (
    "run (.+?) is now available",
    "Data on Demand run (.+?) is",
    "your (.+?) is now available",
)


def is_notification(sender: Column | str, expected_sender: str) -> Column:
    return F.lower(sender).contains(expected_sender.lower())


def extract_report_name(body: Column | str) -> Column:
    """Extract the report name, preserving case, or null if no pattern matches within one line."""
    candidates = (
        non_empty(F.regexp_extract(body, f"(?idu){p}", 1))
        for p in NOTIFICATION_PATTERNS
    )
    return non_blank(F.coalesce(*candidates))
