"""The weekly refresh: lookup, ingests, staging, marts, history, quality gate, forecasts.

Marts are built from the stored loaded tables, not from the landed lines, so a
refresh validates each landed line exactly once. The installation-year totals
that feed three of the four marts are stored first, as a table of their own.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.operators import marts, quality, timeseries
from carbonlake.plans.history import snapshot_into
from carbonlake.plans.ingest import LOADED_SCHEMAS, ingest_table, load_country_codes
from carbonlake.plans.ledger import DEFAULT_AS_OF, DEFAULT_RUN_TS
from carbonlake.plans.workspace import dead_letter_for, warehouse_for
from carbonlake.sources.landing import read_source
from carbonlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MART_NAMES = ("mart_country_emissions", "mart_sector_trends", "mart_top_emitters", "mart_compliance_gap")


class QualityGateFailed(RuntimeError):
    """Raised when a declared data-quality assertion fails; carries the failed assertions."""

    def __init__(self, failed: list[tuple[str, str, str, int]]):
        self.failed = failed
        super().__init__("failed assertions: " + "; ".join(f"{c} {t}.{col} ({n})" for c, t, col, n in failed))


def loaded_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The stored loaded tables and country lookup."""
    out = {t: warehouse.read("raw", t, LOADED_SCHEMAS[t]) for t in LOADED_SCHEMAS}
    out["country_codes"] = warehouse.read("raw", "country_codes")
    return out


def staging_views(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Staging and joined views over the stored tables, also registered as temp views."""
    t = loaded_tables(warehouse)
    views = {
        "stg_installations": marts.stg_installations(t["installations"]),
        "stg_emissions": marts.stg_emissions(t["emissions"]),
        "stg_allowances": marts.stg_allowances(t["allowances"]),
        "int_emissions_joined": marts.emissions_joined(t["emissions"], t["installations"], t["country_codes"]),
        "int_allowances_net": marts.allowances_net(t["allowances"], t["installations"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def build_marts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Write the four marts from the stored tables; one row per mart with its row count."""
    t = loaded_tables(warehouse)
    staging_views(spark, warehouse)
    warehouse.replace(marts.installation_years(t["emissions"], t["installations"], t["country_codes"]),
                      "mart", "installation_years")
    iy = warehouse.read("mart", "installation_years")
    net = marts.allowances_net(t["allowances"], t["installations"])
    built = {
        "mart_country_emissions": marts.country_emissions(iy),
        "mart_sector_trends": marts.sector_trends(iy),
        "mart_top_emitters": marts.top_emitters(iy),
        "mart_compliance_gap": marts.compliance_gap(net, t["emissions"]),
    }
    counts = [(name, warehouse.replace(df, "mart", name)) for name, df in built.items()]
    for name in MART_NAMES:
        warehouse.read("mart", name).createOrReplaceTempView(name)
    return spark.createDataFrame(counts, "mart string, row_count bigint")


def publish_forecast(spark: SparkSession, warehouse: Warehouse,
                     run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Replace the forecast and anomaly tables from the stored country mart, even when empty.

    They are the parts of ``mart/emissions_outlook``, so readers never see a new one beside an old one.
    """
    country = warehouse.read("mart", "mart_country_emissions")
    ts = F.lit(run_ts).cast("timestamp")
    fc = timeseries.emissions_forecast(country).select(
        "*", ts.alias("_generated_at"), F.lit("forecast_task").alias("_source_file"))
    an = timeseries.emissions_anomalies(country).select("*", ts.alias("_generated_at"))
    counts = warehouse.replace_together({"mart_emissions_forecast": fc, "mart_emissions_anomalies": an},
                                        "mart", "emissions_outlook")
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def stored_quality_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Every table a quality assertion targets, read from the warehouse."""
    t = loaded_tables(warehouse)
    tables = {
        "raw.installations": t["installations"],
        "raw.emissions": t["emissions"],
        "raw.allowances": t["allowances"],
        "raw.country_codes": t["country_codes"],
        "stg_installations": marts.stg_installations(t["installations"]),
        "stg_emissions": marts.stg_emissions(t["emissions"]),
        "stg_allowances": marts.stg_allowances(t["allowances"]),
    }
    for name in MART_NAMES:
        tables[name] = warehouse.read("mart", name)
    return tables


def refresh_all(spark: SparkSession, landing_root: str, warehouse: Warehouse,
                run_ts: str | dt.datetime = DEFAULT_RUN_TS, as_of: str | dt.date = DEFAULT_AS_OF,
                raise_on_failure: bool = False, fallback_root: str | None = None) -> DataFrame:
    """Run the whole refresh; one row per loaded table (and forecast, anomalies when the gate passes).

    Tables may have landed as Parquet or CSV; those missing are read from ``fallback_root``.

    Every assertion's result is stored as ``mart/quality_summary``. When an
    assertion fails the run stops before forecasting: the forecast and anomaly
    tables are left as they were, their rows are absent, and the failed
    assertions are logged (or raised as :class:`QualityGateFailed` with
    ``raise_on_failure``).
    """
    dead_letter = dead_letter_for(spark, landing_root, warehouse)
    load_country_codes(spark, landing_root, warehouse, fallback_root)
    counts = [(t, ingest_table(spark, landing_root, t, warehouse, dead_letter, run_ts, fallback_root=fallback_root))
              for t in ("installations", "emissions", "allowances")]
    build_marts(spark, warehouse)
    snapshot_into(spark, read_source(spark, landing_root, "installations", fallback_root), warehouse)
    warehouse.replace(quality.quality_summary(stored_quality_tables(warehouse), as_of), "mart", "quality_summary")
    summary = warehouse.read("mart", "quality_summary")
    failed = [(r.check_name, r.table_name, r.column_name, r.failures)
              for r in summary.where(~F.col("passed")).orderBy("check_name", "table_name", "column_name").collect()]
    if failed:
        log.warning("quality gate failed; forecasts not published: %s", QualityGateFailed(failed))
        if raise_on_failure:
            raise QualityGateFailed(failed)
    else:
        published = publish_forecast(spark, warehouse, run_ts).collect()
        names = {"mart_emissions_forecast": "forecast", "mart_emissions_anomalies": "anomalies"}
        counts += [(names[r.table_name], r.row_count) for r in published]
    return spark.createDataFrame(counts, "name string, row_count bigint")


def run_build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Load the lookup and the three tables, then build the marts; returns mart row counts."""
    wh = warehouse_for(spark, root)
    dead_letter = dead_letter_for(spark, root, wh)
    load_country_codes(spark, root, wh)
    for t in ("installations", "emissions", "allowances"):
        ingest_table(spark, root, t, wh, dead_letter)
    return build_marts(spark, wh)


def run_publish_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Build the marts, then replace the forecast and anomaly tables; returns their row counts."""
    wh = warehouse_for(spark, root)
    run_build_marts(spark, root)
    return publish_forecast(spark, wh)


def run_refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """The whole weekly refresh over a data root; returns loaded row counts."""
    return refresh_all(spark, root, warehouse_for(spark, root))
