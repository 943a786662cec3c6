"""DuckDB SQL stating the staging views, joins, marts and series jobs of :mod:`carbonlake.plans.marts`.

Used by the tests as an independent statement of each job's result over the
landed tables (registered as views under their own names).
"""

from __future__ import annotations

from carbonlake.plans.loaded_sql import with_loaded

INGESTED_INSTALLATIONS_SQL = with_loaded("SELECT * FROM loaded_installations")
INGESTED_EMISSIONS_SQL = with_loaded("SELECT * FROM loaded_emissions")
INGESTED_ALLOWANCES_SQL = with_loaded("SELECT * FROM loaded_allowances")

LOADED_ROWS_SQL = with_loaded("""
SELECT 'installations' AS table_name, installation_id, CAST(NULL AS INTEGER) AS year, CAST(NULL AS VARCHAR) AS activity_type,
       name, country_code, sector, latitude, longitude, CAST(NULL AS DOUBLE) AS verified_tonnes, CAST(NULL AS DATE) AS reporting_date,
       CAST(NULL AS DOUBLE) AS allocated_tonnes, CAST(NULL AS DOUBLE) AS surrendered_tonnes, _source_file
FROM loaded_installations
UNION ALL SELECT 'emissions', installation_id, year, activity_type, NULL, NULL, NULL, NULL, NULL, verified_tonnes, reporting_date,
       NULL, NULL, _source_file FROM loaded_emissions
UNION ALL SELECT 'allowances', installation_id, year, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       allocated_tonnes, surrendered_tonnes, _source_file FROM loaded_allowances""")

UPSERTED_ALLOWANCES_SQL = with_loaded(
    "SELECT installation_id, year, allocated_tonnes, surrendered_tonnes, _source_file FROM loaded_allowances")
STREAMED_EMISSION_REPORTS_SQL = with_loaded(
    "SELECT installation_id, year, activity_type, verified_tonnes, reporting_date, _source_file FROM loaded_emissions")
STREAMED_COUNTRY_EMISSIONS_SQL = with_loaded(
    "SELECT country_code, year, total_emissions_tonnes, installation_count FROM country_emissions_mart")

STG_INSTALLATIONS_SQL = with_loaded(
    "SELECT installation_id, name AS installation_name, country_code, sector, latitude, longitude, "
    "_loaded_at AS loaded_at FROM loaded_installations")

STG_EMISSIONS_SQL = with_loaded(
    "SELECT md5(installation_id || '-' || CAST(year AS VARCHAR) || '-' || activity_type) AS emission_id, "
    "installation_id, year, activity_type, verified_tonnes, reporting_date, _loaded_at AS loaded_at "
    "FROM loaded_emissions")

STG_ALLOWANCES_SQL = with_loaded(
    "SELECT md5(installation_id || '-' || CAST(year AS VARCHAR)) AS allowance_id, installation_id, year, "
    "allocated_tonnes, surrendered_tonnes, _loaded_at AS loaded_at FROM loaded_allowances")

EMISSIONS_JOINED_SQL = with_loaded("SELECT * FROM joined_emissions")

ALLOWANCE_CTES = """allowances_net_rows AS (
  SELECT md5(a.installation_id || '-' || CAST(a.year AS VARCHAR)) AS allowance_id, a.installation_id,
         i.country_code, i.sector, a.year, a.allocated_tonnes, a.surrendered_tonnes,
         a.allocated_tonnes - a.surrendered_tonnes AS net_position
  FROM loaded_allowances a JOIN loaded_installations i USING (installation_id)
),
installation_compliance_rows AS (
  SELECT n.installation_id, n.country_code, n.sector, n.year, n.allocated_tonnes, n.surrendered_tonnes,
         coalesce(e.v, 0) AS verified_tonnes, n.allocated_tonnes - coalesce(e.v, 0) AS compliance_gap_tonnes
  FROM allowances_net_rows n
  LEFT JOIN (SELECT installation_id, year, sum(verified_tonnes) AS v FROM loaded_emissions
             GROUP BY installation_id, year) e USING (installation_id, year)
),
compliance_gap_rows AS (
  SELECT country_code, year, sum(allocated_tonnes) AS allocated_tonnes,
         sum(surrendered_tonnes) AS surrendered_tonnes, sum(verified_tonnes) AS verified_tonnes,
         sum(allocated_tonnes) - sum(verified_tonnes) AS compliance_gap_tonnes
  FROM installation_compliance_rows GROUP BY country_code, year
)"""

ALLOWANCES_NET_SQL = with_loaded("SELECT * FROM allowances_net_rows", ALLOWANCE_CTES)
INSTALLATION_COMPLIANCE_SQL = with_loaded("SELECT * FROM installation_compliance_rows", ALLOWANCE_CTES)
COMPLIANCE_GAP_SQL = with_loaded("SELECT * FROM compliance_gap_rows", ALLOWANCE_CTES)

COUNTRY_NET_POSITION_SQL = with_loaded(
    "SELECT country_code, year, sum(allocated_tonnes) AS allocated_tonnes, "
    "sum(surrendered_tonnes) AS surrendered_tonnes, sum(net_position) AS net_position, "
    "count(*) AS installation_count FROM allowances_net_rows GROUP BY country_code, year", ALLOWANCE_CTES)

COUNTRY_EMISSIONS_SQL = with_loaded("SELECT * FROM country_emissions_mart")

SECTOR_TRENDS_SQL = with_loaded(
    "SELECT sector, country_code, year, sum(verified_tonnes) AS total_emissions_tonnes, "
    "count(DISTINCT installation_id) AS installation_count FROM joined_emissions "
    "GROUP BY sector, country_code, year")

SECTOR_ROLLUP_SQL = with_loaded(
    "SELECT sector, year, coalesce(sum(verified_tonnes), 0) AS verified_tonnes FROM joined_emissions "
    "WHERE sector IS NOT NULL AND year IS NOT NULL GROUP BY sector, year")

TOP_EMITTER_CTE = """top_emitter_rows AS (
  SELECT installation_id, installation_name, country_code, sector, year, total_emissions_tonnes,
         CAST(row_number() OVER (PARTITION BY year ORDER BY total_emissions_tonnes DESC, installation_id)
              AS BIGINT) AS rank_in_year
  FROM (SELECT installation_id, any_value(installation_name) AS installation_name,
               any_value(country_code) AS country_code, any_value(sector) AS sector, year,
               sum(verified_tonnes) AS total_emissions_tonnes
        FROM joined_emissions GROUP BY installation_id, year)
  QUALIFY rank_in_year <= 100
)"""

TOP_EMITTERS_SQL = with_loaded("SELECT * FROM top_emitter_rows", TOP_EMITTER_CTE)

INSTALLATION_YOY_SQL = with_loaded("""
SELECT installation_id, year, total_emissions_tonnes,
       CASE WHEN prev IS NULL THEN NULL
            WHEN prev = 0 THEN CASE WHEN total_emissions_tonnes > 0 THEN 'inf'::DOUBLE
                                    WHEN total_emissions_tonnes < 0 THEN '-inf'::DOUBLE END
            ELSE (total_emissions_tonnes - prev) * 100 / prev END AS total_yoy_pct
FROM (SELECT *, lag(total_emissions_tonnes) OVER (PARTITION BY installation_id ORDER BY year) AS prev
      FROM installation_year_totals)""")

EMISSIONS_PER_CAPITA_SQL = with_loaded(
    "SELECT country_code, year, total_emissions_tonnes, population, "
    "CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE total_emissions_tonnes / population END "
    "AS total_emissions_tonnes_per_capita FROM country_emissions_mart")


def fit_ctes(series_sql: str, key: str) -> str:
    """CTEs ``series`` and ``fit`` for an OLS fit per key with explicit residuals."""
    return f"""series AS ({series_sql}),
moments AS (SELECT {key}, count(*) AS n, avg(x) AS mx, avg(y) AS my, max(x) AS last_year
            FROM series GROUP BY {key}),
sums AS (SELECT s.{key}, sum((x - mx) * (x - mx)) AS sxx, sum((x - mx) * (y - my)) AS sxy
         FROM series s JOIN moments m USING ({key}) GROUP BY s.{key}),
coef AS (SELECT m.{key}, n, mx, my, last_year, sxx,
                CASE WHEN n >= 2 AND sxx <> 0 THEN sxy / sxx ELSE 0 END AS slope
         FROM moments m JOIN sums USING ({key})),
fit AS (SELECT c.{key}, n AS n_years, slope, my - slope * mx AS intercept, last_year,
               CASE WHEN n >= 2 AND sxx <> 0
                    THEN sqrt(sum((y - (slope * x + (my - slope * mx))) * (y - (slope * x + (my - slope * mx))))
                              / greatest(n - 2, 1))
                    ELSE 0 END AS stderr
        FROM coef c JOIN series s USING ({key})
        GROUP BY c.{key}, n, slope, my, mx, last_year, sxx)"""


COUNTRY_SERIES_SQL = ("SELECT country_code, CAST(year AS DOUBLE) AS x, total_emissions_tonnes AS y "
                   "FROM country_emissions_mart WHERE year IS NOT NULL AND total_emissions_tonnes IS NOT NULL")
INSTALLATION_SERIES_SQL = ("SELECT installation_id, CAST(year AS DOUBLE) AS x, total_emissions_tonnes AS y "
                        "FROM installation_year_totals WHERE year IS NOT NULL AND total_emissions_tonnes IS NOT NULL")


def forecast_select(key: str) -> str:
    return f"""SELECT {key}, CAST(last_year + h AS INTEGER) AS year,
       greatest(0, slope * (last_year + h) + intercept) AS forecast_tonnes,
       greatest(0, slope * (last_year + h) + intercept - 1.96 * stderr * sqrt(h)) AS lower_band,
       greatest(0, slope * (last_year + h) + intercept + 1.96 * stderr * sqrt(h)) AS upper_band,
       'ols_linear' AS model
FROM fit CROSS JOIN (SELECT unnest([1, 2, 3, 4, 5]) AS h) WHERE n_years >= 4"""


COUNTRY_TREND_SQL = with_loaded(
    "SELECT country_code, n_years, slope, intercept, stderr FROM fit", fit_ctes(COUNTRY_SERIES_SQL, "country_code"))
EMISSIONS_FORECAST_SQL = with_loaded(forecast_select("country_code"), fit_ctes(COUNTRY_SERIES_SQL, "country_code"))
_ORIGINS = """SELECT o.country_code || '/' || CAST(o.year AS VARCHAR) AS origin, CAST(r.year AS DOUBLE) AS x, r.total_emissions_tonnes AS y
FROM country_emissions_mart o JOIN country_emissions_mart r ON r.country_code = o.country_code AND r.year <= o.year"""
FORECAST_BACKTEST_SQL = with_loaded(f"""
SELECT a.country_code, a.year - CAST(split_part(origin, '/', 2) AS INTEGER) AS horizon, count(*) AS comparisons,
       avg(abs(a.total_emissions_tonnes - forecast_tonnes)) AS mean_abs_error_tonnes,
       count(*) FILTER (WHERE a.total_emissions_tonnes BETWEEN lower_band AND upper_band) AS in_band
FROM ({forecast_select("origin")}) f JOIN country_emissions_mart a ON a.country_code = split_part(origin, '/', 1) AND a.year = f.year
GROUP BY ALL""", fit_ctes(_ORIGINS, "origin"))
INSTALLATION_TREND_SQL = with_loaded(
    "SELECT installation_id, n_years, slope, intercept, stderr FROM fit",
    fit_ctes(INSTALLATION_SERIES_SQL, "installation_id"))
INSTALLATION_FORECAST_SQL = with_loaded(forecast_select("installation_id"),
                                        fit_ctes(INSTALLATION_SERIES_SQL, "installation_id"))


def zscore_ctes(source: str, key: str) -> str:
    """CTE ``scored``: percent change and rolling z-score against the three previous changes."""
    return f"""changes AS (
  SELECT {key}, year, total_emissions_tonnes,
         CASE WHEN prev IS NULL THEN NULL
              WHEN prev = 0 THEN CASE WHEN total_emissions_tonnes > 0 THEN 'inf'::DOUBLE
                                      WHEN total_emissions_tonnes < 0 THEN '-inf'::DOUBLE END
              ELSE (total_emissions_tonnes - prev) * 100 / prev END AS yoy_pct
  FROM (SELECT *, lag(total_emissions_tonnes) OVER (PARTITION BY {key} ORDER BY year) AS prev FROM {source})
),
baselines AS (
  SELECT *, count(b) OVER w AS bn, avg(b) OVER w AS bm, stddev_samp(b) OVER w AS bs
  FROM (SELECT *, CASE WHEN isfinite(yoy_pct) THEN yoy_pct END AS b FROM changes)
  WINDOW w AS (PARTITION BY {key} ORDER BY year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
scored AS (
  SELECT {key}, year, total_emissions_tonnes, yoy_pct,
         CASE WHEN bn >= 2 AND yoy_pct IS NOT NULL AND bs <> 0 THEN (yoy_pct - bm) / bs END AS z_score
  FROM baselines
)"""


FLAG_ANOMALIES_SELECT = ("SELECT *, CASE WHEN abs(z_score) > 4.0 THEN 'critical' ELSE 'warning' END AS severity "
         "FROM scored WHERE abs(z_score) > 2.5")

ROLLING_ZSCORE_SQL = with_loaded("SELECT * FROM scored", zscore_ctes("country_emissions_mart", "country_code"))
EMISSIONS_ANOMALIES_SQL = with_loaded(FLAG_ANOMALIES_SELECT, zscore_ctes("country_emissions_mart", "country_code"))
INSTALLATION_ANOMALIES_SQL = with_loaded(FLAG_ANOMALIES_SELECT, zscore_ctes("installation_year_totals", "installation_id"))
