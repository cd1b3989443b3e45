"""calendula: a PySpark calendar library.

Builds daily date dimensions (holidays, business days, ISO weeks, fiscal periods,
localised names, "current period" labels) and attaches the same attributes to fact
tables of any size with native Column expressions and bounded broadcast joins.

The most used entry points are re-exported here::

    from calendula import CalendarSpec, build_calendar, attach_calendar
"""

from calendula.operators.attach import attach_calendar, calendar_attributes, with_holidays
from calendula.operators.business_days import regional_business_days, with_business_days_between
from calendula.operators.checks import check_date_key, check_sort_keys
from calendula.operators.holidays import (
    all_holidays, default_holiday_lookup, fixed_holidays, holiday_lookup, moveable_holidays,
    regional_holiday_calendar, regional_holiday_lookup,
)
from calendula.operators.transforms import (
    with_civil, with_fiscal, with_relative, with_week, with_workdays,
)
from calendula.plans.dimension import annotate, build_calendar, order_by_label, refresh
from calendula.spec import CALENDAR_SCHEMA, CalendarSpec

__all__ = [
    "CalendarSpec", "CALENDAR_SCHEMA", "build_calendar", "refresh", "annotate",
    "order_by_label", "attach_calendar", "calendar_attributes", "with_holidays",
    "with_civil", "with_week", "with_workdays", "with_relative", "with_fiscal",
    
    "regional_holiday_lookup", "default_holiday_lookup",
    "regional_business_days", "with_business_days_between", "check_date_key",
    "check_sort_keys",
]
