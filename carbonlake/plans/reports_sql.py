"""DuckDB SQL stating the report jobs of :mod:`carbonlake.plans.reports` with their default selections."""

from __future__ import annotations

from carbonlake.plans.loaded_sql import with_loaded
from carbonlake.plans.marts_sql import (
    ALLOWANCE_CTES,
    COUNTRY_SERIES_SQL,
    FLAG_ANOMALIES_SELECT,
    TOP_EMITTER_CTE,
    fit_ctes,
    forecast_select,
    zscore_ctes,
)

SECTOR_TRENDS_CTE = """sector_trend_rows AS (SELECT sector, country_code, year, sum(verified_tonnes) AS total_emissions_tonnes,
                             count(DISTINCT installation_id) AS installation_count
                      FROM joined_emissions GROUP BY sector, country_code, year)"""

FILTER_OPTIONS_SQL = with_loaded("""
SELECT DISTINCT 'year' AS kind, CAST(year AS VARCHAR) AS value FROM country_emissions_mart
UNION SELECT DISTINCT 'country', country_code FROM country_emissions_mart
UNION SELECT DISTINCT 'sector', sector FROM sector_trend_rows
UNION ALL SELECT 'year_min', CAST(coalesce(min(year), 2013) AS VARCHAR) FROM country_emissions_mart
UNION ALL SELECT 'year_max', CAST(coalesce(max(year), 2023) AS VARCHAR) FROM country_emissions_mart""", SECTOR_TRENDS_CTE)

OVERVIEW_KPIS_SQL = with_loaded("""
SELECT CAST(c.year AS INTEGER) AS year, c.t / 1000000.0 AS total_mt,
       CASE WHEN p.t IS NULL OR p.t = 0 THEN 0.0 ELSE (c.t - p.t) / p.t * 100 END AS pct_change,
       CAST(c.countries AS BIGINT) AS country_count, CAST(c.inst AS BIGINT) AS installation_count
FROM (SELECT year, sum(total_emissions_tonnes) AS t, count(DISTINCT country_code) AS countries,
             sum(installation_count) AS inst FROM country_emissions_mart GROUP BY year) c
LEFT JOIN (SELECT year, sum(total_emissions_tonnes) AS t FROM country_emissions_mart GROUP BY year) p
  ON p.year = c.year - 1
WHERE c.year = (SELECT max(year) FROM country_emissions_mart)""")

LATEST_YEAR_BY_COUNTRY_SQL = with_loaded(
    "SELECT * FROM country_emissions_mart WHERE year = (SELECT max(year) FROM country_emissions_mart)")

SECTOR_SERIES_SQL = with_loaded(
    "SELECT sector, year, sum(total_emissions_tonnes) AS total_emissions_tonnes, "
    "CAST(sum(installation_count) AS BIGINT) AS installation_count FROM sector_trend_rows GROUP BY sector, year",
    SECTOR_TRENDS_CTE)

TOP_EMITTERS_FOR_YEAR_SQL = with_loaded(
    "SELECT * FROM top_emitter_rows WHERE rank_in_year <= 20 "
    "AND year = (SELECT max(year) FROM top_emitter_rows)", TOP_EMITTER_CTE)

COMPLIANCE_SLICE_SQL = with_loaded(
    "SELECT *, (SELECT max(greatest(allocated_tonnes, surrendered_tonnes)) FROM compliance_gap_rows) "
    "AS parity_extent FROM compliance_gap_rows", ALLOWANCE_CTES)

COUNTRY_OUTLOOK_SQL = with_loaded(f"""
SELECT series, CAST(year AS INTEGER) AS year, value, lower_band, upper_band, z_score, severity FROM (
  SELECT country_code, 'actual' AS series, year, total_emissions_tonnes AS value, NULL::DOUBLE AS lower_band,
         NULL::DOUBLE AS upper_band, NULL::DOUBLE AS z_score, NULL::VARCHAR AS severity FROM country_emissions_mart
  UNION ALL
  SELECT country_code, 'forecast', year, forecast_tonnes, lower_band, upper_band, NULL, NULL FROM forecast_rows
  UNION ALL
  SELECT country_code, 'anomaly', year, total_emissions_tonnes, NULL, NULL, z_score, severity FROM anomaly_rows
) WHERE country_code = (SELECT min(country_code) FROM country_emissions_mart)""",
    fit_ctes(COUNTRY_SERIES_SQL, "country_code") + ",\nforecast_rows AS (" + forecast_select("country_code") + "),\n"
    + zscore_ctes("country_emissions_mart", "country_code") + ",\nanomaly_rows AS (" + FLAG_ANOMALIES_SELECT + ")")

RECENT_REJECTIONS_SQL = "SELECT * FROM rejected_rows ORDER BY _loaded_at DESC, id LIMIT 100"

REJECTION_SUMMARY_SQL = (
    "SELECT source_table, error, count(*) AS rejected, min(_loaded_at) AS first_loaded_at, "
    "max(_loaded_at) AS last_loaded_at FROM rejected_rows GROUP BY source_table, error")

PARAMETERIZED_QUERY_SQL = with_loaded(
    "SELECT country_code, year, total_emissions_tonnes FROM country_emissions_mart "
    "WHERE year BETWEEN 2005 AND 2024")
