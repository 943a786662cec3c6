"""Jobs that explain a load and its figures: the fate of every line, later revisions, and what is missing or moved emissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.operators import insights, loading, reconciliation, revisions
from carbonlake.plans.history import run_snapshot_installations
from carbonlake.plans.ingest import ingest_table
from carbonlake.plans.ledger import Ledger
from carbonlake.plans.workspace import dead_letter_for, warehouse_for
from carbonlake.schemas import LANDING_TABLES


def run_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file with its lines counted as loaded, superseded or rejected."""
    ledger = Ledger(spark, root)
    flagged = {table: ledger.flagged(table) for table in LANDING_TABLES}
    latest = {table: loading.LATEST[table](ledger.lines(table), flagged[table]) for table in LANDING_TABLES}
    return reconciliation.reconcile_tables(flagged, latest)


def run_load_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Load the three tables, then return every rule that a rejected line fails, with the value that broke it."""
    warehouse = warehouse_for(spark, root)
    dead_letter = dead_letter_for(spark, root, warehouse)
    for table in LANDING_TABLES:
        ingest_table(spark, root, table, warehouse, dead_letter)
    return reconciliation.rejected_values(dead_letter.appended())


def run_emissions_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Each country's yearly emissions as known at the end of every calendar year."""
    ledger = Ledger(spark, root)
    known_years = [r.year for r in ledger.emission_lines.select(F.year("landed_at").alias("year")).distinct().collect()]
    reports = loading.typed_emissions(ledger.emission_lines, ledger.flagged_emissions)
    return revisions.emissions_vintages(reports, ledger.installations, known_years)


def run_reclassified_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Emissions per country, sector and year, and what later changes of the registry moved."""
    return revisions.reclassified_emissions(Ledger(spark, root).emissions, run_snapshot_installations(spark, root))


def run_emissions_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each country's change in emissions by the installations that started, stopped, rose or fell."""
    return insights.emissions_drivers(Ledger(spark, root, reuse={"installation_years"}).installation_years)


def run_surrender_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Surrendered allowances against verified emissions over the years, and since when an installation is short."""
    ledger = Ledger(spark, root)
    return insights.surrender_shortfall(ledger.allowances, ledger.emissions, ledger.installations)


def run_missing_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports missing from otherwise continuous series, with an estimate and the reason."""
    ledger = Ledger(spark, root, reuse={"emissions"})
    return insights.missing_reports(ledger.emissions, ledger.flagged_emissions, ledger.installations)
