"""DuckDB SQL stating the row counts reported by the jobs of :mod:`carbonlake.plans.refresh`."""

from __future__ import annotations

from carbonlake.plans.marts_sql import (
    ALLOWANCE_CTES,
    COUNTRY_SERIES_SQL,
    FLAG_ANOMALIES_SELECT,
    TOP_EMITTER_CTE,
    fit_ctes,
    forecast_select,
    zscore_ctes,
)
from carbonlake.plans.loaded_sql import with_loaded
from carbonlake.plans.quality_sql import QUALITY_SUMMARY_SQL

_ALL = (ALLOWANCE_CTES + ",\n" + TOP_EMITTER_CTE + ",\n" + fit_ctes(COUNTRY_SERIES_SQL, "country_code")
        + ",\nforecast_rows AS (" + forecast_select("country_code") + "),\n"
        + zscore_ctes("country_emissions_mart", "country_code") + ",\nanomaly_rows AS (" + FLAG_ANOMALIES_SELECT + ")")

BUILD_MARTS_SQL = with_loaded("""
SELECT 'mart_country_emissions' AS mart, count(*) AS row_count FROM country_emissions_mart
UNION ALL SELECT 'mart_sector_trends', count(*) FROM (SELECT DISTINCT sector, country_code, year FROM joined_emissions)
UNION ALL SELECT 'mart_top_emitters', count(*) FROM top_emitter_rows
UNION ALL SELECT 'mart_compliance_gap', count(*) FROM compliance_gap_rows""", _ALL)

PUBLISH_FORECAST_SQL = with_loaded("""
SELECT 'mart_emissions_forecast' AS table_name, count(*) AS row_count FROM forecast_rows
UNION ALL SELECT 'mart_emissions_anomalies', count(*) FROM anomaly_rows""", _ALL)

REFRESH_ALL_SQL = with_loaded(f"""
SELECT 'installations' AS name, count(*) AS row_count FROM loaded_installations
UNION ALL SELECT 'emissions', count(*) FROM loaded_emissions
UNION ALL SELECT 'allowances', count(*) FROM loaded_allowances
UNION ALL SELECT 'forecast', (SELECT count(*) FROM forecast_rows) FROM gate WHERE gate_failures = 0
UNION ALL SELECT 'anomalies', (SELECT count(*) FROM anomaly_rows) FROM gate WHERE gate_failures = 0
""", _ALL + f",\ngate AS (SELECT count(*) AS gate_failures FROM ({QUALITY_SUMMARY_SQL}) WHERE NOT passed)")

MART_ROWS_SQL = with_loaded("""
SELECT 'mart_country_emissions' AS mart, country_code, CAST(NULL AS VARCHAR) AS sector, CAST(NULL AS VARCHAR) AS installation_id, year,
       total_emissions_tonnes AS emissions_tonnes, installation_count, yoy_pct_change, CAST(NULL AS BIGINT) AS rank_in_year,
       CAST(NULL AS DOUBLE) AS allocated_tonnes, CAST(NULL AS DOUBLE) AS surrendered_tonnes
FROM country_emissions_mart
UNION ALL
SELECT 'mart_sector_trends', country_code, sector, NULL, year, sum(verified_tonnes), count(DISTINCT installation_id), NULL, NULL, NULL, NULL
FROM joined_emissions GROUP BY sector, country_code, year
UNION ALL
SELECT 'mart_top_emitters', country_code, sector, installation_id, year, total_emissions_tonnes, NULL, NULL, rank_in_year, NULL, NULL
FROM top_emitter_rows
UNION ALL
SELECT 'mart_compliance_gap', country_code, NULL, NULL, year, verified_tonnes, NULL, NULL, NULL, allocated_tonnes, surrendered_tonnes
FROM compliance_gap_rows""", _ALL)
