"""Shared fragments of the DuckDB reference SQL that states what each job returns.

The reference SQL is an independent, plain statement of each result (cross joins
and single-node windows are fine there); tests compare the Spark jobs with it.
"""

from __future__ import annotations

MONTHS = ("['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto',"
          "'Setembro','Outubro','Novembro','Dezembro']")
WEEKDAYS = ("['Segunda-feira','Terça-feira','Quarta-feira','Quinta-feira','Sexta-feira',"
            "'Sábado','Domingo']")


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def code(x: str) -> str:
    return f"upper({strip(x)})"


def key(x: str) -> str:
    return f"lower({strip(x)})"


def month_abbr(d: str) -> str:
    return f"substr({MONTHS}[month({d})], 1, 3)"


def ym_label(d: str) -> str:
    return f"{month_abbr(d)} || '/' || strftime({d}, '%y')"


def iso_label(d: str) -> str:
    return f"'S' || lpad(CAST(week({d}) AS VARCHAR), 2, '0') || '-' || CAST(isoyear({d}) AS VARCHAR)"


def fiscal_label(d: str, fs: int | str = 4) -> str:
    return (f"CASE WHEN month({d}) >= {fs} THEN year({d}) || '-' || (year({d}) + 1) "
            f"ELSE (year({d}) - 1) || '-' || year({d}) END")


def fiscal_month(d: str, fs: int | str = 4) -> str:
    return f"CAST(((month({d}) - {fs} + 12) % 12) + 1 AS INTEGER)"


def fiscal_quarter(d: str, fs: int | str = 4) -> str:
    return f"'T' || CAST((((month({d}) - {fs} + 12) % 12) + 3) // 3 AS VARCHAR)"


def easter_cte(years: str) -> str:
    """CTE body: (y, e) Gregorian Easter for every ``y`` of the ``years`` relation."""
    return f"""SELECT y, CAST(make_date(y, 3, 22) + CAST(h + l - 7 * ((a + 11 * h + 22 * l) // 451)
               AS INTEGER) AS DATE) AS e
      FROM (SELECT y, a, h, (32 + 2 * (b % 4) + 2 * (c // 4) - h - (c % 4)) % 7 AS l
            FROM (SELECT y, a, b, c,
                         (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h
                  FROM (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM {years})))"""


def rule_ctes(first_year: int = 2015, last_year: int = 2030, years: str | None = None) -> str:
    """CTEs rules, yrs, easter, fixed_h, moveable_h, all_h over ``holiday_rules``."""
    yrs = years or f"SELECT CAST(range AS INTEGER) AS y FROM range({first_year}, {last_year + 1})"
    return f"""
rules AS (
  SELECT rule_id, region_code, {strip('holiday_name')} AS name, lower({strip('rule_kind')}) AS kind,
         month, day, offset_days, first_year, last_year FROM holiday_rules),
yrs AS ({yrs}),
easter AS ({easter_cte('yrs WHERE y >= 1583')}),
fixed_h AS (
  SELECT rule_id, region_code, cal_date, name AS holiday_name, y AS year FROM (
    SELECT r.*, yrs.y, CASE WHEN r.day <= day(last_day(make_date(yrs.y, r.month, 1)))
                        THEN make_date(yrs.y, r.month, r.day) END AS cal_date
    FROM rules r JOIN yrs ON yrs.y BETWEEN coalesce(r.first_year, yrs.y)
                                   AND coalesce(r.last_year, yrs.y)
    WHERE r.kind = 'fixed' AND r.month BETWEEN 1 AND 12 AND r.day BETWEEN 1 AND 31)
  WHERE cal_date IS NOT NULL),
moveable_h AS (
  SELECT r.rule_id, r.region_code, CAST(e.e + r.offset_days AS DATE) AS cal_date,
         r.name AS holiday_name, e.y AS year
  FROM rules r JOIN easter e ON e.y BETWEEN coalesce(r.first_year, e.y) AND coalesce(r.last_year, e.y)
  WHERE r.kind = 'easter' AND r.offset_days IS NOT NULL),
all_h AS (
  SELECT rule_id, 'fixed' AS rule_kind, region_code, cal_date, holiday_name, year FROM fixed_h
  UNION ALL
  SELECT rule_id, 'easter', region_code, cal_date, holiday_name, year FROM moveable_h),
regions AS (SELECT DISTINCT {code('region_code')} AS region FROM holiday_rules
            WHERE region_code IS NOT NULL),
all_regions AS (SELECT region FROM regions UNION ALL SELECT NULL),
regional_h AS (
  SELECT t.region AS region_code, h.cal_date, arg_min(h.holiday_name, h.rule_id) AS holiday_name,
         list_sort(list(h.rule_id)) AS rule_ids
  FROM all_h h JOIN all_regions t
    ON (h.region_code IS NULL) OR (t.region = {code('h.region_code')})
  GROUP BY t.region, h.cal_date, {key('h.holiday_name')}),
lookup AS (
  SELECT region_code, cal_date,
         array_to_string(list_sort(list_distinct(list(holiday_name))), ' / ') AS holiday_name,
         CAST(count(DISTINCT holiday_name) AS INTEGER) AS n_holidays, 1 AS is_holiday
  FROM regional_h GROUP BY region_code, cal_date)"""


DEFAULT_RULES = """
default_rules AS (
  SELECT * FROM (VALUES
    (1, 1, 'Confraternização Universal', NULL), (1, 25, 'Aniversário de São Paulo', NULL),
    (4, 21, 'Tiradentes', NULL), (5, 1, 'Dia do Trabalho', NULL),
    (7, 9, 'Revolução Constitucionalista', NULL), (9, 7, 'Independência do Brasil', NULL),
    (10, 12, 'Nossa Senhora Aparecida', NULL), (11, 2, 'Finados', NULL),
    (11, 15, 'Proclamação da República', NULL), (11, 20, 'Consciência Negra', NULL),
    (12, 24, 'Véspera de Natal', NULL), (12, 25, 'Natal', NULL),
    (12, 31, 'Véspera de Ano Novo', NULL),
    (NULL, NULL, 'Segunda-feira de Carnaval', -48), (NULL, NULL, 'Terça-feira de Carnaval', -47),
    (NULL, NULL, 'Quarta-feira de Cinzas', -46), (NULL, NULL, 'Sexta-feira Santa', -2),
    (NULL, NULL, 'Páscoa', 0), (NULL, NULL, 'Corpus Christi', 60)
  ) AS t(month, day, name, offset_days))"""


def default_lookup_ctes(years: str) -> str:
    """CTEs dyrs, deaster, default_rules, dlookup: built-in holidays per date."""
    return f"""
dyrs AS ({years}),
deaster AS ({easter_cte('dyrs WHERE y >= 1583')}),
{DEFAULT_RULES.strip()},
dh AS (
  SELECT make_date(y, month, day) AS cal_date, name FROM default_rules, dyrs
  WHERE month IS NOT NULL
  UNION ALL
  SELECT CAST(e + offset_days AS DATE), name FROM default_rules, deaster
  WHERE offset_days IS NOT NULL),
dlookup AS (
  SELECT cal_date, array_to_string(list_sort(list_distinct(list(name))), ' / ') AS holiday_name,
         CAST(count(DISTINCT name) AS INTEGER) AS n_holidays
  FROM dh GROUP BY cal_date)"""


CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY ingested_at DESC) AS rn
    FROM postings) WHERE rn = 1)"""


def business_days_ctes(start: str = "2015-01-01", end: str = "2030-12-31") -> str:
    """CTE bdays: regional business-day calendar (needs rule_ctes)."""
    return f"""
spine AS (SELECT CAST(range AS DATE) AS cal_date
          FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY)),
bdays0 AS (
  SELECT t.region AS region_code, s.cal_date, l.holiday_name,
         CASE WHEN l.holiday_name IS NULL THEN 0 ELSE 1 END AS is_holiday,
         CASE WHEN isodow(s.cal_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM spine s CROSS JOIN all_regions t
  LEFT JOIN lookup l ON l.region_code IS NOT DISTINCT FROM t.region AND l.cal_date = s.cal_date),
bdays AS (
  SELECT *, CAST((1 - is_holiday) * (1 - is_weekend) AS INTEGER) AS is_business_day,
         CAST(sum((1 - is_holiday) * (1 - is_weekend)) OVER (
           PARTITION BY region_code ORDER BY cal_date) AS INTEGER) AS business_day_index
  FROM bdays0)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip().rstrip(",") for p in parts if p.strip())
