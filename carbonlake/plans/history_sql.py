"""DuckDB SQL stating the installation history jobs of :mod:`carbonlake.plans.history`."""

from __future__ import annotations

from carbonlake.plans.loaded_sql import LANDING_DESC, num, repair, with_loaded

VERSIONS_CTES = f"""batch_rows AS (
  SELECT installation_id, {repair('name')} AS installation_name, country_code, sector,
         {num('latitude')} AS latitude, {num('longitude')} AS longitude, landed_at
  FROM flagged_installations WHERE len(failed_rules) = 0
  QUALIFY row_number() OVER (PARTITION BY landed_at, installation_id ORDER BY {LANDING_DESC}) = 1
),
appearances AS (
  SELECT *, row_number() OVER w AS n,
         lag(installation_name) OVER w AS prev_name, lag(country_code) OVER w AS prev_country,
         lag(sector) OVER w AS prev_sector
  FROM batch_rows WINDOW w AS (PARTITION BY installation_id ORDER BY landed_at)
),
versions AS (
  SELECT installation_id, installation_name, country_code, sector, latitude, longitude,
         landed_at AS valid_from
  FROM appearances
  WHERE n = 1 OR installation_name IS DISTINCT FROM prev_name OR country_code IS DISTINCT FROM prev_country
        OR sector IS DISTINCT FROM prev_sector
),
history AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY installation_id ORDER BY valid_from) AS valid_to FROM versions
)"""

SNAPSHOT_INSTALLATIONS_SQL = with_loaded("SELECT * FROM history", VERSIONS_CTES)

REGISTRY_CHANGES_SQL = with_loaded("""
SELECT installation_id, changed_at, old_installation_name, old_country_code, old_sector,
       new_installation_name, new_country_code, new_sector,
       string_split(concat_ws(',',
         CASE WHEN old_installation_name IS DISTINCT FROM new_installation_name THEN 'installation_name' END,
         CASE WHEN old_country_code IS DISTINCT FROM new_country_code THEN 'country_code' END,
         CASE WHEN old_sector IS DISTINCT FROM new_sector THEN 'sector' END), ',') AS changed
FROM (
  SELECT installation_id, valid_from AS changed_at,
         lag(installation_name) OVER w AS old_installation_name, lag(country_code) OVER w AS old_country_code,
         lag(sector) OVER w AS old_sector, installation_name AS new_installation_name,
         country_code AS new_country_code, sector AS new_sector, row_number() OVER w AS n
  FROM history WINDOW w AS (PARTITION BY installation_id ORDER BY valid_from)
) WHERE n > 1""", VERSIONS_CTES)
