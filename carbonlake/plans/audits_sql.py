"""DuckDB SQL stating the results of :mod:`carbonlake.plans.audits`."""

from __future__ import annotations

from carbonlake.plans.history_sql import VERSIONS_CTES
from carbonlake.plans.loaded_sql import LANDING_DESC, num, with_loaded

_KEYS = {"installations": "installation_id", "emissions": "installation_id, year, activity_type", "allowances": "installation_id, year"}
_FATES = "\nUNION ALL\n".join(f"""SELECT '{table}' AS table_name, source_file, max(landed_at) AS last_landed_at, count(*) AS deliveries,
  count(DISTINCT line_no) AS lines, count(DISTINCT line_no) FILTER (WHERE len(failed_rules) > 0) AS rejected,
  coalesce((SELECT count(*) FROM loaded_{table} l WHERE l._source_file = f.source_file), 0) AS loaded
FROM flagged_{table} f GROUP BY source_file""" for table in _KEYS)

LOAD_RECONCILIATION_SQL = with_loaded(f"SELECT *, lines - rejected - loaded AS superseded FROM ({_FATES})")

_LANDED_COLUMNS = {
    "installations": ("installation_id", "name", "country_code", "sector", "latitude", "longitude"),
    "emissions": ("installation_id", "year", "activity_type", "verified_tonnes", "reporting_date"),
    "allowances": ("installation_id", "year", "allocated_tonnes", "surrendered_tonnes"),
}
LOAD_REJECTIONS_SQL = with_loaded("\nUNION ALL\n".join(
    f"SELECT DISTINCT 'raw.{table}' AS source_table, source_file, line_no, rule, '{c}' AS column_name, {c} AS value "
    f"FROM (SELECT *, unnest(failed_rules) AS rule FROM flagged_{table}) WHERE starts_with(rule, '{c}_')"
    for table, columns in _LANDED_COLUMNS.items() for c in columns))

# Every year's table is derived anew from the lines landed by its end.
EMISSIONS_VINTAGES_SQL = with_loaded("""
SELECT country_code, year, known_year, sum(verified_tonnes) AS total_emissions_tonnes, count(*) AS report_count,
       count(*) FILTER (WHERE before <> verified_tonnes) AS revised_count
FROM (SELECT *, lag(verified_tonnes) OVER (PARTITION BY installation_id, year, activity_type ORDER BY known_year) AS before FROM known)
JOIN loaded_installations USING (installation_id) GROUP BY ALL""", f"""
known_years AS (SELECT DISTINCT year(landed_at) AS known_year FROM emissions),
known AS (SELECT installation_id, year, activity_type, verified_tonnes, known_year
  FROM typed_emissions JOIN known_years ON year(landed_at) <= known_year
  QUALIFY row_number() OVER (PARTITION BY installation_id, year, activity_type, known_year
                             ORDER BY undated DESC, reporting_date DESC NULLS LAST, {LANDING_DESC}) = 1)""")

RECLASSIFIED_EMISSIONS_SQL = with_loaded("""
SELECT country_code, sector, year, sum(total) AS total_emissions_tonnes, sum(moved_in) AS moved_in_tonnes, sum(moved_out) AS moved_out_tonnes
FROM (SELECT today.country_code, today.sector, year, tonnes AS total, CASE WHEN today <> was THEN tonnes ELSE 0 END AS moved_in, 0 AS moved_out FROM placed
      UNION ALL SELECT was.country_code, was.sector, year, 0, 0, CASE WHEN today <> was THEN tonnes ELSE 0 END FROM placed)
GROUP BY ALL""", VERSIONS_CTES + """,
placed AS (SELECT e.year, e.verified_tonnes AS tonnes,
  (SELECT {'country_code': country_code, 'sector': sector} FROM history h WHERE h.installation_id = e.installation_id AND valid_to IS NULL) AS today,
  coalesce((SELECT arg_max({'country_code': country_code, 'sector': sector}, valid_from) FROM history h
            WHERE h.installation_id = e.installation_id AND valid_from < make_timestamp(e.year + 1, 1, 1, 0, 0, 0)),
           (SELECT arg_min({'country_code': country_code, 'sector': sector}, valid_from) FROM history h
            WHERE h.installation_id = e.installation_id)) AS was
  FROM loaded_emissions e WHERE e.installation_id IN (SELECT installation_id FROM history))""")

EMISSIONS_DRIVERS_SQL = with_loaded("""
SELECT country_code, year, previous_year, sum(change) AS change_tonnes,
       coalesce(sum(change) FILTER (WHERE before IS NULL), 0) AS started_tonnes,
       coalesce(sum(change) FILTER (WHERE now IS NULL), 0) AS stopped_tonnes,
       coalesce(sum(change) FILTER (WHERE now > before), 0) AS increase_tonnes,
       coalesce(sum(change) FILTER (WHERE now < before), 0) AS decrease_tonnes,
       first(installation_id ORDER BY abs(change) DESC, installation_id) AS largest_driver
FROM (SELECT y.country_code, y.year, y.previous_year, i.installation_id, a.total_emissions_tonnes AS now, b.total_emissions_tonnes AS before,
             coalesce(now, 0) - coalesce(before, 0) AS change
      FROM (SELECT country_code, year, lag(year) OVER (PARTITION BY country_code ORDER BY year) AS previous_year FROM country_emissions_mart) y
      JOIN loaded_installations i USING (country_code)
      LEFT JOIN installation_year_totals a ON a.installation_id = i.installation_id AND a.year = y.year
      LEFT JOIN installation_year_totals b ON b.installation_id = i.installation_id AND b.year = y.previous_year
      WHERE previous_year IS NOT NULL AND (a.year IS NOT NULL OR b.year IS NOT NULL))
GROUP BY ALL""")

SURRENDER_SHORTFALL_SQL = with_loaded("""
SELECT b.installation_id, b.country_code, b.year, b.surrendered_tonnes, b.verified_tonnes, b.balance_tonnes,
       CASE WHEN short THEN (SELECT min(year) FROM balances s WHERE s.installation_id = b.installation_id AND s.short AND s.year <= b.year
         AND NOT EXISTS (SELECT 1 FROM balances l WHERE l.installation_id = b.installation_id AND NOT l.short AND l.year > s.year AND l.year < b.year)) END AS short_since
FROM balances b""", """
years AS (SELECT installation_id, year, sum(surrendered) AS surrendered_tonnes, sum(verified) AS verified_tonnes
  FROM (SELECT installation_id, year, surrendered_tonnes AS surrendered, 0 AS verified FROM loaded_allowances
        UNION ALL SELECT installation_id, year, 0, verified_tonnes FROM loaded_emissions) GROUP BY ALL),
balances AS (SELECT installation_id, country_code, year, surrendered_tonnes, verified_tonnes,
    sum(surrendered_tonnes - verified_tonnes) OVER (PARTITION BY installation_id ORDER BY year) AS balance_tonnes, balance_tonnes < -0.01 AS short
  FROM years JOIN loaded_installations USING (installation_id))""")

MISSING_REPORTS_SQL = with_loaded(f"""
SELECT m.installation_id, m.activity_type, m.year, i.country_code,
       before + (after - before) * (m.year - from_year) / (to_year - from_year) AS estimated_tonnes,
       CASE WHEN EXISTS (SELECT 1 FROM loaded_emissions r WHERE r.installation_id = m.installation_id AND r.year = m.year
                         AND lower(trim(r.activity_type)) = lower(trim(m.activity_type))) THEN 'respelled'
            WHEN EXISTS (SELECT 1 FROM flagged_emissions f WHERE len(failed_rules) > 0 AND f.installation_id = m.installation_id
                         AND f.activity_type = m.activity_type AND trunc({num('f.year')}) = m.year) THEN 'rejected'
            ELSE 'not landed' END AS cause
FROM (SELECT *, CAST(unnest(range(from_year + 1, to_year)) AS INTEGER) AS year FROM (
        SELECT installation_id, activity_type, year AS from_year, lead(year) OVER w AS to_year, verified_tonnes AS before, lead(verified_tonnes) OVER w AS after
        FROM loaded_emissions WINDOW w AS (PARTITION BY installation_id, activity_type ORDER BY year))) m
LEFT JOIN loaded_installations i USING (installation_id)""")
