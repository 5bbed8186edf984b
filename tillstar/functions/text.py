"""Name matching that ignores letter case and accents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.csv_fields import trim_blanks

# ICU collation: case- and accent-insensitive comparison of whole strings.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def name_equals(column: Column, value: str) -> Column:
    """``column`` equals ``value`` ignoring case, accents and surrounding blanks.

    A null column never matches.
    """
    left = F.collate(trim_blanks(column), CASE_ACCENT_INSENSITIVE)
    right = F.collate(F.lit(value.strip(" \t")), CASE_ACCENT_INSENSITIVE)
    return F.coalesce(left == right, F.lit(False))
