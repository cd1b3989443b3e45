"""Text normalisation shared by the holiday, region and currency columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces, ...).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip(c: Column) -> Column:
    """Remove white space at both ends; null stays null."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def upper_code(c: Column) -> Column:
    """Trimmed, upper-cased code (region, currency, priority); null stays null."""
    return F.upper(strip(c))


def name_key(c: Column) -> Column:
    """Key under which two spellings of one name compare equal: trimmed, case folded."""
    return F.lower(strip(c))


def is_blank(c: Column) -> Column:
    return c.isNull() | (strip(c) == "")
