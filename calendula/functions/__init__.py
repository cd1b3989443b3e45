"""Column-level building blocks: calendar attributes, Easter and text normalisation."""

from calendula.functions import dates, text
from calendula.functions.dates import (
    calendar_date, compat_easter_sunday, easter_sunday, period_keys,
)

__all__ = ["dates", "text", "calendar_date", "easter_sunday", "compat_easter_sunday",
           "period_keys"]
