"""Quality-check jobs over the tables derived from a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonlake.operators import quality
from carbonlake.plans.ledger import Ledger

# Tables the quality jobs read through many branches; each is computed once per job.
LOADED_AND_TOTALS = {"installations", "emissions", "allowances", "installation_years"}


def quality_tables(ledger: Ledger) -> dict[str, DataFrame]:
    """Every table a declared assertion targets, derived lazily from the landed lines."""
    return {
        "raw.installations": ledger.installations,
        "raw.emissions": ledger.emissions,
        "raw.allowances": ledger.allowances,
        "raw.country_codes": ledger.country_codes,
        "stg_installations": ledger.stg_installations,
        "stg_emissions": ledger.stg_emissions,
        "stg_allowances": ledger.stg_allowances,
        "mart_country_emissions": ledger.country_emissions,
        "mart_sector_trends": ledger.sector_trends,
        "mart_top_emitters": ledger.top_emitters,
        "mart_compliance_gap": ledger.compliance_gap,
    }


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the declared not-null columns."""
    return quality.check_not_null(quality_tables(Ledger(spark, root, reuse=LOADED_AND_TOTALS)))


def run_check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the declared unique columns."""
    return quality.check_unique(quality_tables(Ledger(spark, root, reuse=LOADED_AND_TOTALS - {"installation_years"})))


def run_check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged country codes outside the accepted list."""
    return quality.check_accepted_values(Ledger(spark, root).stg_installations)


def run_check_value_range(spark: SparkSession, root: str) -> DataFrame:
    """Staged emissions outside the plausible range."""
    return quality.check_value_range(Ledger(spark, root).stg_emissions)


def run_check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Staged emissions below zero."""
    return quality.check_non_negative(Ledger(spark, root).stg_emissions)


def run_check_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Staged emissions of unknown installations."""
    ledger = Ledger(spark, root)
    return quality.check_orphans(ledger.stg_emissions, ledger.stg_installations)


def run_check_year_range(spark: SparkSession, root: str) -> DataFrame:
    """Staged emissions with an implausible year."""
    ledger = Ledger(spark, root)
    return quality.check_year_range(ledger.stg_emissions, ledger.as_of)


def run_check_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Landing freshness per table."""
    ledger = Ledger(spark, root)
    return quality.check_freshness(ledger.lines_by_table(), ledger.as_of)


def run_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every declared assertion with its failure count."""
    ledger = Ledger(spark, root, reuse=LOADED_AND_TOTALS)
    return quality.quality_summary(quality_tables(ledger), ledger.as_of)
