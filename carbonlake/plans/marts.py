"""Jobs that return the staging views, joins and marts of a data root.

Each ``run_*`` function takes a Spark session and the root holding the landed
tables and returns the named table as a DataFrame, built from the landed lines
through validation and de-duplication exactly as the ingest jobs load them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonlake.operators import marts, timeseries
from carbonlake.plans.ledger import Ledger


def run_stg_installations(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the loaded installations."""
    return Ledger(spark, root).stg_installations


def run_stg_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the loaded emissions with their surrogate key."""
    return Ledger(spark, root).stg_emissions


def run_stg_allowances(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the loaded allowances with their surrogate key."""
    return Ledger(spark, root).stg_allowances


def run_emissions_joined(spark: SparkSession, root: str) -> DataFrame:
    """Loaded emissions with installation and country attributes."""
    return Ledger(spark, root).emissions_joined


def run_allowances_net(spark: SparkSession, root: str) -> DataFrame:
    """Loaded allowances with country, sector and net position."""
    return Ledger(spark, root).allowances_net


def run_country_net_position(spark: SparkSession, root: str) -> DataFrame:
    """Allocated, surrendered and net allowances per country and year."""
    return marts.country_net_position(Ledger(spark, root).allowances_net)


def run_country_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Country-year emissions mart (the flagship)."""
    return Ledger(spark, root).country_emissions


def run_sector_trends(spark: SparkSession, root: str) -> DataFrame:
    """Sector-country-year emissions mart."""
    return Ledger(spark, root).sector_trends


def run_sector_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Verified tonnes per sector and year across countries."""
    ledger = Ledger(spark, root)
    return marts.sector_rollup(ledger.installation_years.withColumnRenamed(
        "total_emissions_tonnes", "verified_tonnes"))


def run_top_emitters(spark: SparkSession, root: str) -> DataFrame:
    """The hundred largest emitters of each year."""
    return Ledger(spark, root).top_emitters


def run_compliance_gap(spark: SparkSession, root: str) -> DataFrame:
    """Country-year compliance gap mart."""
    return Ledger(spark, root).compliance_gap


def run_installation_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Installation-year compliance rows."""
    return Ledger(spark, root).installation_compliance


def run_installation_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Installation-year totals with the change from the previous year present."""
    return Ledger(spark, root).installation_yoy


def run_emissions_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Country-year totals per person."""
    return marts.emissions_per_capita(Ledger(spark, root).country_emissions)


def run_approx_installation_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated emitting installations per country and year."""
    return marts.approx_installation_count(Ledger(spark, root).installation_years)


def run_country_trend(spark: SparkSession, root: str) -> DataFrame:
    """Linear emission trend per country."""
    return timeseries.country_trend(Ledger(spark, root).country_emissions)


def run_emissions_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Five-year country forecasts."""
    return Ledger(spark, root).emissions_forecast


def run_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Errors that country forecasts from past years would have had, by years ahead."""
    return timeseries.forecast_backtest(Ledger(spark, root, reuse={"country_emissions"}).country_emissions)


def run_rolling_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Rolling z-scores of country emission changes."""
    return Ledger(spark, root).country_zscores


def run_emissions_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Flagged country-year anomalies."""
    return Ledger(spark, root).emissions_anomalies


def run_installation_trend(spark: SparkSession, root: str) -> DataFrame:
    """Linear emission trend per installation."""
    return timeseries.installation_trend(Ledger(spark, root).installation_yoy)


def run_installation_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Five-year forecasts per installation."""
    return timeseries.installation_forecast(Ledger(spark, root).installation_yoy)


def run_installation_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Flagged installation-year anomalies."""
    return timeseries.installation_anomalies(Ledger(spark, root).installation_years)
