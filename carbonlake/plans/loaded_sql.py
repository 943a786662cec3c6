"""DuckDB SQL that states the loaded tables from the landed tables.

These texts are a second, independent statement of the ingest rules, used by
the tests to check the Spark jobs: the landed tables are registered as views
named ``installations``, ``emissions``, ``allowances``, ``country_codes`` and
``rejected_rows``. :data:`LOADED_TABLES_CTE` defines ``loaded_installations``,
``loaded_emissions``, ``loaded_allowances`` and ``joined_emissions``; other SQL
constants prepend it.
"""

from __future__ import annotations

from carbonlake.schemas import ACCEPTED_COUNTRY_CODES

RUN_TS_SQL = "TIMESTAMP '2025-07-01 00:00:00'"
AS_OF_SQL = "TIMESTAMP '2025-07-01 00:00:00'"
ACCEPTED_SQL = "(" + ", ".join(f"'{c}'" for c in ACCEPTED_COUNTRY_CODES) + ")"


def num(c: str) -> str:
    """A plain number in trimmed text as DOUBLE, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)")


def valid_id(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, 'EU[0-9]{{6}}'), false)"


def rdate(c: str) -> str:
    """The valid yyyy-MM-dd date at the start of the trimmed text, else NULL."""
    head = f"substr(trim({c}), 1, 10)"
    return f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({head} AS DATE) END)"


def blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def empty(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def repair(c: str) -> str:
    """UTF-8 misread as Latin-1, repaired; anything else unchanged."""
    return (f"(CASE WHEN {c} IS NULL THEN NULL WHEN {c} = '' THEN '' "
            f"WHEN regexp_matches({c}, '[^\\x{{00}}-\\x{{FF}}]') THEN {c} "
            f"ELSE coalesce(TRY(decode(from_hex(array_to_string(list_transform(string_split({c}, ''), "
            f"lambda ch: lpad(to_hex(unicode(ch)), 2, '0')), '')))), {c}) END)")


def rules(named: list[tuple[str, str]]) -> str:
    """Sorted list of the rule names whose failure condition holds."""
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in named)
    return f"list_sort(list_filter([{items}], lambda r: r IS NOT NULL))"


INSTALLATION_RULES = rules([
    ("country_code_accepted", f"NOT coalesce(country_code IN {ACCEPTED_SQL}, false)"),
    ("installation_id_pattern", f"NOT {valid_id('installation_id')}"),
    ("installation_id_unique",
     "min(line_no) OVER (PARTITION BY source_file, installation_id) "
     "<> max(line_no) OVER (PARTITION BY source_file, installation_id)"),
    ("latitude_range", f"NOT {blank('latitude')} AND ({num('latitude')} IS NULL OR {num('latitude')} < -90 "
                       f"OR {num('latitude')} > 90)"),
    ("longitude_range", f"NOT {blank('longitude')} AND ({num('longitude')} IS NULL OR {num('longitude')} < -180 "
                        f"OR {num('longitude')} > 180)"),
    ("name_not_null", empty("name")),
    ("sector_not_null", empty("sector")),
])

EMISSION_RULES = rules([
    ("activity_type_not_null", empty("activity_type")),
    ("installation_id_pattern", f"NOT {valid_id('installation_id')}"),
    ("reporting_date_type", f"NOT {blank('reporting_date')} AND {rdate('reporting_date')} IS NULL"),
    ("verified_tonnes_non_negative", f"{num('verified_tonnes')} IS NULL OR {num('verified_tonnes')} < 0"),
    ("year_range", f"{num('year')} IS NULL OR NOT ({num('year')} >= 2005 AND {num('year')} < 2101)"),
])

ALLOWANCE_RULES = rules([
    ("allocated_tonnes_non_negative", f"{num('allocated_tonnes')} IS NULL OR {num('allocated_tonnes')} < 0"),
    ("installation_id_pattern", f"NOT {valid_id('installation_id')}"),
    ("surrendered_tonnes_non_negative", f"{num('surrendered_tonnes')} IS NULL OR {num('surrendered_tonnes')} < 0"),
    ("year_range", f"{num('year')} IS NULL OR NOT ({num('year')} >= 2005 AND {num('year')} < 2101)"),
])

LANDING_DESC = "landed_at DESC, source_file DESC, line_no DESC"

LOADED_TABLES_CTE = f"""
flagged_installations AS (SELECT *, {INSTALLATION_RULES} AS failed_rules FROM installations),
flagged_emissions AS (SELECT *, {EMISSION_RULES} AS failed_rules FROM emissions),
flagged_allowances AS (SELECT *, {ALLOWANCE_RULES} AS failed_rules FROM allowances),
loaded_installations AS (
  SELECT installation_id, {repair('name')} AS name, country_code, sector,
         {num('latitude')} AS latitude, {num('longitude')} AS longitude,
         source_file AS _source_file, {RUN_TS_SQL} AS _loaded_at
  FROM flagged_installations WHERE len(failed_rules) = 0
  QUALIFY row_number() OVER (PARTITION BY installation_id ORDER BY {LANDING_DESC}) = 1
),
typed_emissions AS (
  SELECT installation_id, CAST(trunc({num('year')}) AS INTEGER) AS year, activity_type,
         {num('verified_tonnes')} AS verified_tonnes, {rdate('reporting_date')} AS reporting_date,
         {blank('reporting_date')} AS undated, source_file, line_no, landed_at
  FROM flagged_emissions WHERE len(failed_rules) = 0
),
loaded_emissions AS (
  SELECT installation_id, year, activity_type, verified_tonnes, reporting_date,
         source_file AS _source_file, {RUN_TS_SQL} AS _loaded_at
  FROM typed_emissions
  QUALIFY row_number() OVER (PARTITION BY installation_id, year, activity_type
                             ORDER BY undated DESC, reporting_date DESC NULLS LAST, {LANDING_DESC}) = 1
),
loaded_allowances AS (
  SELECT installation_id, CAST(trunc({num('year')}) AS INTEGER) AS year,
         {num('allocated_tonnes')} AS allocated_tonnes, {num('surrendered_tonnes')} AS surrendered_tonnes,
         source_file AS _source_file, {RUN_TS_SQL} AS _loaded_at
  FROM flagged_allowances WHERE len(failed_rules) = 0
  QUALIFY row_number() OVER (PARTITION BY installation_id, CAST(trunc({num('year')}) AS INTEGER)
                             ORDER BY {LANDING_DESC}) = 1
),
joined_emissions AS (
  SELECT md5(e.installation_id || '-' || CAST(e.year AS VARCHAR) || '-' || e.activity_type) AS emission_id,
         e.installation_id, i.name AS installation_name, i.sector, i.country_code, c.country_name,
         c.population, e.year, e.activity_type, e.verified_tonnes
  FROM loaded_emissions e JOIN loaded_installations i USING (installation_id)
  LEFT JOIN country_codes c ON c.country_code = i.country_code
),
country_emissions_base AS (
  SELECT country_code, any_value(country_name) AS country_name, any_value(population) AS population, year,
         sum(verified_tonnes) AS total_emissions_tonnes, count(DISTINCT installation_id) AS installation_count
  FROM joined_emissions GROUP BY country_code, year
),
country_emissions_mart AS (
  SELECT country_code, country_name, population, year, total_emissions_tonnes, installation_count,
         CASE WHEN population IS NULL OR population = 0 THEN NULL
              ELSE total_emissions_tonnes / population END AS emissions_per_capita,
         CASE WHEN prev IS NULL OR prev = 0 THEN NULL
              ELSE (total_emissions_tonnes - prev) * 100 / prev END AS yoy_pct_change
  FROM (SELECT *, lag(total_emissions_tonnes) OVER (PARTITION BY country_code ORDER BY year) AS prev
        FROM country_emissions_base)
),
installation_year_totals AS (
  SELECT installation_id, year, sum(verified_tonnes) AS total_emissions_tonnes
  FROM joined_emissions GROUP BY installation_id, year
)
"""


def with_loaded(select_sql: str, extra_ctes: str = "") -> str:
    """Prefix a statement with the loaded-table CTEs (and optional further CTEs)."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {LOADED_TABLES_CTE}{more}\n{select_sql}"
