"""DuckDB SQL stating the result of :mod:`carbonlake.plans.recovery`."""

from __future__ import annotations

from carbonlake.plans.loaded_sql import (
    ALLOWANCE_RULES,
    EMISSION_RULES,
    INSTALLATION_RULES,
    LANDING_DESC,
    blank,
    num,
    rdate,
    with_loaded,
)


def _amount(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]+)?') THEN replace({c}, ',', '') ELSE {c} END AS {c}"


def _coordinate(c: str) -> str:
    return f"CASE WHEN len({c}) - len(replace({c}, ',', '')) = 1 AND NOT contains({c}, '.') THEN replace({c}, ',', '.') ELSE {c} END AS {c}"


_ID = "replace(upper(trim(installation_id)), '-', '') AS installation_id"
_DATE = ("CASE WHEN len(trim(reporting_date)) = 10 AND try_strptime(trim(reporting_date), '%d/%m/%Y') IS NOT NULL "
         "THEN strftime(try_strptime(trim(reporting_date), '%d/%m/%Y'), '%Y-%m-%d') ELSE reporting_date END AS reporting_date")
_YEAR = f"CAST(trunc({num('year')}) AS INTEGER)"
_TABLES = {
    "installations": ([_ID, "upper(trim(country_code)) AS country_code", _coordinate("latitude"), _coordinate("longitude")],
                      INSTALLATION_RULES, "installation_id", LANDING_DESC),
    "emissions": ([_ID, _amount("verified_tonnes"), _DATE], EMISSION_RULES, f"installation_id, {_YEAR}, activity_type",
                  f"{blank('reporting_date')} DESC, {rdate('reporting_date')} DESC NULLS LAST, {LANDING_DESC}"),
    "allowances": ([_ID, _amount("allocated_tonnes"), _amount("surrendered_tonnes")], ALLOWANCE_RULES, f"installation_id, {_YEAR}", LANDING_DESC),
}


def _ctes(table: str) -> str:
    repairs, rules, key, order = _TABLES[table]
    return f"""judged_{table} AS (SELECT * EXCLUDE failed_rules, valid OR len({rules}) = 0 AS passes FROM (
    SELECT *, true AS valid FROM flagged_{table} WHERE len(failed_rules) = 0
    UNION ALL SELECT * REPLACE ({", ".join(repairs)}), false FROM flagged_{table} WHERE len(failed_rules) > 0)),
kept_{table} AS (SELECT source_file, line_no FROM judged_{table} WHERE passes
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"""


RECOVER_REJECTIONS_SQL = with_loaded("\nUNION ALL\n".join(
    f"SELECT DISTINCT '{table}' AS table_name, source_file, line_no, installation_id, (source_file, line_no) IN (SELECT (source_file, line_no) FROM kept_{table}) AS loaded "
    f"FROM judged_{table} WHERE passes AND NOT valid" for table in _TABLES), ",\n".join(map(_ctes, _TABLES)))
