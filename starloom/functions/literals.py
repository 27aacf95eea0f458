"""Literals that are too large to build one element at a time."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string that Spark parses once during planning."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
