"""Calendar parameters, built-in holiday rules, labels and the published schema.

Everything here is plain Python data: the build functions turn it into Spark
literals or tiny DataFrames, so no value in this module ever depends on data size.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Built-in fixed-date holidays of the default (national, Brazilian) calendar:
# (month, day, name), in calendar order.
DEFAULT_FIXED_HOLIDAYS: tuple[tuple[int, int, str], ...] = (
    (1, 1, "Confraternização Universal"),
    (1, 25, "Aniversário de São Paulo"),
    (4, 21, "Tiradentes"),
    (5, 1, "Dia do Trabalho"),
    (7, 9, "Revolução Constitucionalista"),
    (9, 7, "Independência do Brasil"),
    (10, 12, "Nossa Senhora Aparecida"),
    (11, 2, "Finados"),
    (11, 15, "Proclamação da República"),
    (11, 20, "Consciência Negra"),
    (12, 24, "Véspera de Natal"),
    (12, 25, "Natal"),
    (12, 31, "Véspera de Ano Novo"),
)

# Built-in moveable holidays: (days from Easter Sunday, name).
DEFAULT_EASTER_HOLIDAYS: tuple[tuple[int, str], ...] = (
    (-48, "Segunda-feira de Carnaval"),
    (-47, "Terça-feira de Carnaval"),
    (-46, "Quarta-feira de Cinzas"),
    (-2, "Sexta-feira Santa"),
    (0, "Páscoa"),
    (60, "Corpus Christi"),
)

# Portuguese (pt-BR) month names, January to December.
PT_BR_MONTHS: tuple[str, ...] = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# Portuguese (pt-BR) weekday names, Monday (1) to Sunday (7).
PT_BR_WEEKDAYS: tuple[str, ...] = (
    "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
    "Sexta-feira", "Sábado", "Domingo",
)

# Labels used for the "current period" columns.
CURRENT_DAY = "Data atual"
CURRENT_WEEK = "Semana atual"
CURRENT_MONTH = "Mês atual"
CURRENT_QUARTER = "Trimestre atual"
CURRENT_YEAR = "Ano atual"

DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_YEARS_AHEAD = 5
DEFAULT_FISCAL_START = 4

# The 32 published columns, in order.
CALENDAR_SCHEMA = T.StructType([
    T.StructField("cal_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("is_holiday", T.IntegerType()),
    T.StructField("year_num", T.IntegerType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("month_num", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("month_abbr", T.StringType()),
    T.StructField("year_month_label", T.StringType()),
    T.StructField("year_month_key", T.IntegerType()),
    T.StructField("quarter_num", T.IntegerType()),
    T.StructField("year_quarter_key", T.IntegerType()),
    T.StructField("year_quarter_label", T.StringType()),
    T.StructField("weekday_num", T.IntegerType()),
    T.StructField("weekday_name", T.StringType()),
    T.StructField("weekday_abbr", T.StringType()),
    T.StructField("iso_week", T.IntegerType()),
    T.StructField("iso_year", T.IntegerType()),
    T.StructField("iso_week_key", T.IntegerType()),
    T.StructField("iso_week_label", T.StringType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("is_business_day", T.IntegerType()),
    T.StructField("rel_day", T.StringType()),
    T.StructField("rel_week", T.StringType()),
    T.StructField("rel_month", T.StringType()),
    T.StructField("rel_quarter", T.StringType()),
    T.StructField("rel_year", T.StringType()),
    T.StructField("fiscal_year_label", T.StringType()),
    T.StructField("fiscal_month_num", T.IntegerType()),
    T.StructField("fiscal_month_name", T.StringType()),
    T.StructField("fiscal_month_abbr", T.StringType()),
    T.StructField("fiscal_quarter_label", T.StringType()),
])

CALENDAR_COLUMNS: tuple[str, ...] = tuple(f.name for f in CALENDAR_SCHEMA.fields)

# Label column -> the key column a BI tool should sort it by.
SORT_BY: dict[str, str] = {
    "month_name": "month_num",
    "month_abbr": "month_num",
    "fiscal_month_name": "fiscal_month_num",
    "fiscal_month_abbr": "fiscal_month_num",
    "year_month_label": "year_month_key",
    "rel_month": "year_month_key",
    "year_quarter_label": "year_quarter_key",
    "rel_quarter": "year_quarter_key",
    "weekday_name": "weekday_num",
    "weekday_abbr": "weekday_num",
    "iso_week_label": "iso_week_key",
    "rel_week": "iso_week_key",
    "rel_day": "cal_date",
    "rel_year": "year_num",
}

# Display folder of every column.
FOLDERS: dict[str, str] = {
    **{c: "Dia" for c in ("cal_date", "day_of_month", "weekday_num", "weekday_name",
                          "weekday_abbr", "rel_day")},
    **{c: "Dias Úteis / Feriados" for c in ("holiday_name", "is_holiday", "is_weekend",
                                            "is_business_day")},
    **{c: "Ano" for c in ("year_num", "iso_year", "rel_year", "fiscal_year_label")},
    **{c: "Meses" for c in ("month_num", "month_name", "month_abbr", "year_month_label",
                            "year_month_key", "rel_month", "fiscal_month_num",
                            "fiscal_month_name", "fiscal_month_abbr")},
    **{c: "Trimestres" for c in ("quarter_num", "year_quarter_key", "year_quarter_label",
                                 "rel_quarter", "fiscal_quarter_label")},
    **{c: "Semanas" for c in ("iso_week", "iso_week_key", "iso_week_label", "rel_week")},
}


def _as_date(value: dt.date | str | None, what: str) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value.date() if isinstance(value, dt.datetime) else value
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{what} must be a yyyy-MM-dd date, got {value!r}") from exc


@dataclass(frozen=True)
class CalendarSpec:
    """Parameters of one calendar build.

    ``end`` is 31 December of ``as_of.year + years_ahead`` unless given explicitly.
    ``compat`` reproduces legacy calendar tables, faults included (weekday numbers
    with Sunday = 1, its Easter rule, one row per holiday, week labels with the
    calendar year, fiscal labels with '/' before the fiscal start month).
    """

    start: dt.date = DEFAULT_START
    as_of: dt.date = field(default_factory=dt.date.today)
    years_ahead: int = DEFAULT_YEARS_AHEAD
    fiscal_start_month: int = DEFAULT_FISCAL_START
    end_date: dt.date | None = None
    compat: bool = False
    months: tuple[str, ...] = PT_BR_MONTHS
    weekdays: tuple[str, ...] = PT_BR_WEEKDAYS

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start, "start"))
        object.__setattr__(self, "as_of", _as_date(self.as_of, "as_of"))
        object.__setattr__(self, "end_date", _as_date(self.end_date, "end"))

    @property
    def end(self) -> dt.date:
        if self.end_date is not None:
            return self.end_date
        return dt.date(self.as_of.year + self.years_ahead, 12, 31)

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def validate(self) -> "CalendarSpec":
        if self.start is None:
            raise ValueError("start date is required")
        if not isinstance(self.fiscal_start_month, int) or not 1 <= self.fiscal_start_month <= 12:
            raise ValueError(f"fiscal start month must be 1..12, got {self.fiscal_start_month!r}")
        if self.end_date is None and (self.years_ahead is None or self.years_ahead < 0):
            raise ValueError(f"years_ahead must be >= 0, got {self.years_ahead!r}")
        if self.start > self.end:
            raise ValueError(f"start {self.start} is after end {self.end}")
        if len(self.months) != 12 or len(self.weekdays) != 7:
            raise ValueError("12 month names and 7 weekday names are required")
        return self

    def with_(self, **changes) -> "CalendarSpec":
        return replace(self, **changes)
