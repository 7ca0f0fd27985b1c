"""Embed small lookup tables in a query plan as literals."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a typed expression that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
