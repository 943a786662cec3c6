"""DuckDB SQL stating the landed-line jobs of :mod:`carbonlake.plans.landing_checks`."""

from __future__ import annotations

from carbonlake.plans.loaded_sql import (
    ALLOWANCE_RULES,
    EMISSION_RULES,
    INSTALLATION_RULES,
    LANDING_DESC,
    blank,
    num,
    rdate,
    repair,
)

READ_SOURCE_SQL = "SELECT * FROM emissions"

REPAIR_ENCODING_SQL = (
    f"SELECT DISTINCT source_file, line_no, name, {repair('name')} AS repaired_name FROM installations")

NORMALIZE_UNITS_SQL = f"""
SELECT DISTINCT source_file, line_no,
       {num('verified_tonnes')} * CASE unit WHEN 't' THEN 1.0 WHEN 'tonnes' THEN 1.0 WHEN 'kt' THEN 1000.0
                                            WHEN 'Mt' THEN 1000000.0 ELSE 1.0 END AS verified_tonnes
FROM emissions"""

COERCE_NUMERIC_SQL = f"""
SELECT DISTINCT 'emissions' AS table_name, source_file, line_no, {num('year')} AS year,
       {num('verified_tonnes')} AS verified_tonnes, NULL::DOUBLE AS allocated_tonnes,
       NULL::DOUBLE AS surrendered_tonnes, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude FROM emissions
UNION ALL
SELECT DISTINCT 'allowances', source_file, line_no, {num('year')}, NULL, {num('allocated_tonnes')},
       {num('surrendered_tonnes')}, NULL, NULL FROM allowances
UNION ALL
SELECT DISTINCT 'installations', source_file, line_no, NULL, NULL, NULL, NULL,
       {num('latitude')}, {num('longitude')} FROM installations"""


def _lost(table: str, column: str) -> str:
    present = f"(NOT {blank(column)} AND {column} NOT IN ('NaN', 'nan', 'NA', 'N/A', 'n/a', 'null'))"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(count(DISTINCT CASE WHEN {present} AND {num(column)} IS NULL "
            f"THEN (source_file, line_no) END) AS BIGINT) AS lost FROM {table}")


COERCION_LOSS_SQL = "\nUNION ALL\n".join([
    _lost("emissions", "year"), _lost("emissions", "verified_tonnes"),
    _lost("allowances", "year"), _lost("allowances", "allocated_tonnes"),
    _lost("allowances", "surrendered_tonnes"),
    _lost("installations", "latitude"), _lost("installations", "longitude"),
])

DEDUPE_LATEST_REPORT_SQL = f"""
SELECT installation_id, year, activity_type, verified_tonnes, unit, reporting_date, report_ref,
       source_file, line_no, landed_at
FROM emissions
QUALIFY row_number() OVER (PARTITION BY installation_id, year, activity_type
                           ORDER BY {blank('reporting_date')} DESC, {rdate('reporting_date')} DESC NULLS LAST,
                                    {LANDING_DESC}) = 1"""

CLEAN_INSTALLATIONS_SQL = f"""
SELECT installation_id, {repair('name')} AS name, country_code, sector, {num('latitude')} AS latitude,
       {num('longitude')} AS longitude, source_file, line_no
FROM installations
QUALIFY row_number() OVER (PARTITION BY installation_id ORDER BY {LANDING_DESC}) = 1"""

CLEAN_EMISSIONS_SQL = f"""
SELECT installation_id, year, activity_type, verified_tonnes, reporting_date, source_file, line_no
FROM (SELECT installation_id, TRY_CAST(trunc({num('year')}) AS INTEGER) AS year, activity_type,
             {num('verified_tonnes')} AS verified_tonnes, reporting_date, source_file, line_no, landed_at
      FROM emissions)
WHERE installation_id IS NOT NULL AND year IS NOT NULL AND verified_tonnes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY installation_id, year, activity_type
                           ORDER BY {blank('reporting_date')} DESC, {rdate('reporting_date')} DESC NULLS LAST,
                                    {LANDING_DESC}) = 1"""

CLEAN_ALLOWANCES_SQL = f"""
SELECT installation_id, year, allocated_tonnes, surrendered_tonnes, source_file, line_no
FROM (SELECT installation_id, TRY_CAST(trunc({num('year')}) AS INTEGER) AS year,
             {num('allocated_tonnes')} AS allocated_tonnes, {num('surrendered_tonnes')} AS surrendered_tonnes,
             source_file, line_no, landed_at FROM allowances)
WHERE installation_id IS NOT NULL AND year IS NOT NULL AND allocated_tonnes IS NOT NULL
  AND surrendered_tonnes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY installation_id, year ORDER BY {LANDING_DESC}) = 1"""


def _validate(table: str, rules_sql: str) -> str:
    return (f"SELECT DISTINCT source_file, line_no, installation_id, failed_rules FROM "
            f"(SELECT *, {rules_sql} AS failed_rules FROM {table}) WHERE len(failed_rules) > 0")


VALIDATE_INSTALLATIONS_SQL = _validate("installations", INSTALLATION_RULES)
VALIDATE_EMISSIONS_SQL = _validate("emissions", EMISSION_RULES)
VALIDATE_ALLOWANCES_SQL = _validate("allowances", ALLOWANCE_RULES)

VALIDATION_REPORT_SQL = f"""
SELECT table_name, rule, count(*) AS failures FROM (
  SELECT 'installations' AS table_name, unnest(failed_rules) AS rule FROM ({VALIDATE_INSTALLATIONS_SQL})
  UNION ALL SELECT 'emissions', unnest(failed_rules) FROM ({VALIDATE_EMISSIONS_SQL})
  UNION ALL SELECT 'allowances', unnest(failed_rules) FROM ({VALIDATE_ALLOWANCES_SQL})
) GROUP BY table_name, rule"""


def _not_null(table: str, src: str, cols: tuple[str, ...]) -> list[str]:
    return [f"SELECT '{table}' AS table_name, source_file, line_no, '{c}_not_null' AS constraint_name "
            f"FROM {src} WHERE {c} IS NULL" for c in cols]


def _key(table: str, src: str, key: tuple[str, ...]) -> str:
    k = ", ".join(key)
    return (f"SELECT '{table}', source_file, line_no, 'key_unique' FROM "
            f"(SELECT *, count(*) OVER (PARTITION BY {k}) AS n FROM {src}) WHERE n > 1")


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH ci AS ({CLEAN_INSTALLATIONS_SQL}), ce AS ({CLEAN_EMISSIONS_SQL}), ca AS ({CLEAN_ALLOWANCES_SQL})
""" + "\nUNION ALL\n".join(
    _not_null("installations", "ci", ("installation_id", "name", "country_code", "sector"))
    + [_key("installations", "ci", ("installation_id",))]
    + _not_null("emissions", "ce", ("installation_id", "year", "activity_type", "verified_tonnes"))
    + [_key("emissions", "ce", ("installation_id", "year", "activity_type")),
       f"SELECT 'emissions', source_file, line_no, 'reporting_date_type' FROM ce "
       f"WHERE NOT {blank('reporting_date')} AND {rdate('reporting_date')} IS NULL"]
    + _not_null("allowances", "ca", ("installation_id", "year", "allocated_tonnes", "surrendered_tonnes"))
    + [_key("allowances", "ca", ("installation_id", "year"))]
)

