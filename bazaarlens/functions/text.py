"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, trim, when

from bazaarlens.functions import as_column

UNKNOWN = "Unknown"


def fill_blank(text: Column | str, replacement: str = UNKNOWN) -> Column:
    """Replace null, empty or space-only text with ``replacement``. Other values are not trimmed."""
    text = as_column(text)
    return when(trim(text) != "", text).otherwise(lit(replacement))
