"""DuckDB SQL stating the quality-check jobs of :mod:`carbonlake.plans.quality`."""

from __future__ import annotations

from carbonlake.operators.quality import NOT_NULL_TARGETS, UNIQUE_TARGETS
from carbonlake.plans.loaded_sql import ACCEPTED_SQL, AS_OF_SQL, with_loaded
from carbonlake.plans.marts_sql import ALLOWANCE_CTES, TOP_EMITTER_CTE

CHECKED_TABLE_CTES = ALLOWANCE_CTES + "," + TOP_EMITTER_CTE + """,
stg_installations AS (SELECT installation_id, name AS installation_name, country_code, sector, latitude,
                             longitude, _loaded_at AS loaded_at FROM loaded_installations),
stg_emissions AS (SELECT md5(installation_id || '-' || CAST(year AS VARCHAR) || '-' || activity_type) AS emission_id,
                         installation_id, year, activity_type, verified_tonnes, reporting_date,
                         _loaded_at AS loaded_at FROM loaded_emissions),
stg_allowances AS (SELECT md5(installation_id || '-' || CAST(year AS VARCHAR)) AS allowance_id, installation_id,
                          year, allocated_tonnes, surrendered_tonnes, _loaded_at AS loaded_at FROM loaded_allowances),
sector_trend_rows AS (SELECT sector, country_code, year, sum(verified_tonnes) AS total_emissions_tonnes,
                             count(DISTINCT installation_id) AS installation_count
                      FROM joined_emissions GROUP BY sector, country_code, year)"""

CHECK_SOURCES = {
    "raw.installations": "loaded_installations",
    "raw.emissions": "loaded_emissions",
    "raw.allowances": "loaded_allowances",
    "raw.country_codes": "country_codes",
    "stg_installations": "stg_installations",
    "stg_emissions": "stg_emissions",
    "stg_allowances": "stg_allowances",
    "mart_country_emissions": "country_emissions_mart",
    "mart_sector_trends": "sector_trend_rows",
    "mart_top_emitters": "top_emitter_rows",
    "mart_compliance_gap": "compliance_gap_rows",
}

NOT_NULL_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
    f"AS failures FROM {CHECK_SOURCES[t]}"
    for t, cols in NOT_NULL_TARGETS.items() for c in cols)

CHECK_NOT_NULL_SQL = with_loaded(
    f"SELECT table_name, column_name, failures, failures = 0 AS passed FROM ({NOT_NULL_ROWS_SQL})", CHECKED_TABLE_CTES)

UNIQUE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {CHECK_SOURCES[t]} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_TARGETS)

CHECK_UNIQUE_SQL = with_loaded(f"SELECT * FROM ({UNIQUE_ROWS_SQL})", CHECKED_TABLE_CTES)

CHECK_ACCEPTED_VALUES_SQL = with_loaded(
    f"SELECT country_code, count(*) AS occurrences FROM stg_installations "
    f"WHERE country_code IS NOT NULL AND country_code NOT IN {ACCEPTED_SQL} GROUP BY country_code", CHECKED_TABLE_CTES)

CHECK_VALUE_RANGE_SQL = with_loaded(
    "SELECT emission_id, verified_tonnes FROM stg_emissions "
    "WHERE verified_tonnes < 0 OR verified_tonnes > 100000000", CHECKED_TABLE_CTES)

CHECK_NON_NEGATIVE_SQL = with_loaded(
    "SELECT emission_id, verified_tonnes FROM stg_emissions WHERE verified_tonnes < 0", CHECKED_TABLE_CTES)

CHECK_ORPHANS_SQL = with_loaded(
    "SELECT e.installation_id FROM stg_emissions e "
    "WHERE NOT EXISTS (SELECT 1 FROM stg_installations i WHERE i.installation_id = e.installation_id)", CHECKED_TABLE_CTES)

CHECK_YEAR_RANGE_SQL = with_loaded(
    f"SELECT emission_id, year FROM stg_emissions WHERE year < 2005 OR year > year({AS_OF_SQL}) + 1", CHECKED_TABLE_CTES)

CHECK_FRESHNESS_SQL = f"""
SELECT table_name, last_landed_at,
       CASE WHEN {AS_OF_SQL} - last_landed_at::TIMESTAMP > INTERVAL 30 DAY THEN 'error'
            WHEN {AS_OF_SQL} - last_landed_at::TIMESTAMP > INTERVAL 7 DAY THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT 'installations' AS table_name, max(landed_at) AS last_landed_at FROM installations
      UNION ALL SELECT 'emissions', max(landed_at) FROM emissions
      UNION ALL SELECT 'allowances', max(landed_at) FROM allowances)"""

UNIQUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'unique' AS check_name, '{t}' AS table_name, '{c}' AS column_name, "
    f"(SELECT count(*) FROM (SELECT {c} FROM {CHECK_SOURCES[t]} WHERE {c} IS NOT NULL GROUP BY {c} "
    f"HAVING count(*) > 1)) AS failures"
    for t, c in UNIQUE_TARGETS)

QUALITY_SUMMARY_SQL = with_loaded(f"""
SELECT check_name, table_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'not_null' AS check_name, table_name, column_name, failures FROM ({NOT_NULL_ROWS_SQL})
  UNION ALL {UNIQUE_COUNTS_SQL}
  UNION ALL SELECT 'accepted_values', 'stg_installations', 'country_code',
    (SELECT count(DISTINCT country_code) FROM stg_installations
     WHERE country_code IS NOT NULL AND country_code NOT IN {ACCEPTED_SQL})
  UNION ALL SELECT 'value_range', 'stg_emissions', 'verified_tonnes',
    (SELECT count(*) FROM stg_emissions WHERE verified_tonnes < 0 OR verified_tonnes > 100000000)
  UNION ALL SELECT 'non_negative', 'stg_emissions', 'verified_tonnes',
    (SELECT count(*) FROM stg_emissions WHERE verified_tonnes < 0)
  UNION ALL SELECT 'orphans', 'stg_emissions', 'installation_id',
    (SELECT count(*) FROM stg_emissions e
     WHERE NOT EXISTS (SELECT 1 FROM stg_installations i WHERE i.installation_id = e.installation_id))
  UNION ALL SELECT 'year_range', 'stg_emissions', 'year',
    (SELECT count(*) FROM stg_emissions WHERE year < 2005 OR year > year({AS_OF_SQL}) + 1)
)""", CHECKED_TABLE_CTES)
