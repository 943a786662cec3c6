"""Report jobs with the dashboards' default selections.

Defaults: the whole year range, all countries and sectors, the latest year
for the top-emitter list and the first country code for the outlook. A report
that reads its mart in more than one branch (rows and a bound derived from
them) checkpoints the mart once rather than computing it per branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carbonlake.operators import reports
from carbonlake.plans.ledger import Ledger
from carbonlake.plans.refresh import MART_NAMES


def run_filter_options(spark: SparkSession, root: str) -> DataFrame:
    """Selectable years, countries and sectors."""
    ledger = Ledger(spark, root, reuse={"installation_years"})
    return reports.filter_options(ledger.country_emissions, ledger.sector_trends)


def run_overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the latest year."""
    return reports.overview_kpis(Ledger(spark, root, reuse={"country_emissions"}).country_emissions)


def run_latest_year_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Country rows of the latest year."""
    return reports.latest_year_by_country(Ledger(spark, root, reuse={"country_emissions"}).country_emissions)


def run_sector_series(spark: SparkSession, root: str) -> DataFrame:
    """Emissions per sector and year over all countries."""
    return reports.sector_series(Ledger(spark, root).sector_trends)


def run_top_emitters_for_year(spark: SparkSession, root: str) -> DataFrame:
    """Twenty largest emitters of the latest year."""
    return reports.top_emitters_for_year(Ledger(spark, root, reuse={"top_emitters"}).top_emitters)


def run_compliance_slice(spark: SparkSession, root: str) -> DataFrame:
    """All compliance-gap rows with the parity extent."""
    return reports.compliance_slice(Ledger(spark, root, reuse={"compliance_gap"}).compliance_gap)


def run_country_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Actuals, forecast and anomalies of the first country."""
    ledger = Ledger(spark, root, reuse={"country_emissions"})
    return reports.country_outlook(ledger.country_emissions, ledger.emissions_forecast,
                                   ledger.emissions_anomalies)


def run_recent_rejections(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most recently quarantined rows."""
    return reports.recent_rejections(Ledger(spark, root).rejected_rows)


def run_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per source table and error."""
    return reports.rejection_summary(Ledger(spark, root).rejected_rows)


def register_views(ledger: Ledger) -> None:
    """Expose the staging views and marts of a data root as temp views for analyst SQL."""
    views = {
        "stg_installations": ledger.stg_installations,
        "stg_emissions": ledger.stg_emissions,
        "stg_allowances": ledger.stg_allowances,
        "int_emissions_joined": ledger.emissions_joined,
        "int_allowances_net": ledger.allowances_net,
        MART_NAMES[0]: ledger.country_emissions,
        MART_NAMES[1]: ledger.sector_trends,
        MART_NAMES[2]: ledger.top_emitters,
        MART_NAMES[3]: ledger.compliance_gap,
        "mart_emissions_forecast": ledger.emissions_forecast,
        "mart_emissions_anomalies": ledger.emissions_anomalies,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def parameterized_query(spark: SparkSession, sql: str, params: Sequence[object] | None = None) -> DataFrame:
    """Run analyst SQL with ``?`` markers bound to positional ``params`` (never spliced into the text)."""
    return spark.sql(sql, args=list(params)) if params else spark.sql(sql)


# An analyst's question: country totals over a year range, largest first.
EXAMPLE_ANALYST_SQL = (
    "SELECT country_code, year, total_emissions_tonnes FROM mart_country_emissions "
    "WHERE year BETWEEN ? AND ? ORDER BY total_emissions_tonnes DESC"
)


def run_parameterized_query(spark: SparkSession, root: str) -> DataFrame:
    """Country totals from 2005 to 2024 through a parameterized statement over the registered views."""
    register_views(Ledger(spark, root))
    return parameterized_query(spark, EXAMPLE_ANALYST_SQL, [2005, 2024])
