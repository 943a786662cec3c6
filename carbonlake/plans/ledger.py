"""All tables of one data root, derived lazily and shared within a Spark session.

A :class:`Ledger` names the landed tables under a root and exposes every table
derived from them (loaded tables, staging views, joins, marts, forecasts) as
lazily built DataFrames. Nothing runs until an action; building the same mart
twice returns the same plan object, so one job that uses a table in several
places plans it once and Spark can reuse the exchange.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carbonlake.operators import loading, marts, timeseries, validation
from carbonlake.plans.workspace import warehouse_for
from carbonlake.sources.landing import landing_state, read_country_codes, read_rejected_rows, read_source
from carbonlake.sources.warehouse import run_key, write_once

# Run time stamped on loaded rows and as-of date of checks when a job is not given one:
# the first moment after the landing window closes.
DEFAULT_RUN_TS = "2025-07-01T00:00:00Z"
DEFAULT_AS_OF = "2025-07-01T00:00:00Z"


class Ledger:
    """Landed tables under ``root`` and their derived tables.

    Tables named in ``reuse`` (any of ``installations``, ``emissions``,
    ``allowances``, ``installation_years``, ``country_emissions``,
    ``top_emitters``, ``compliance_gap``) are stored as Parquet in the warehouse
    the first time they are used, and read from there by every later job until
    other files land. Jobs that read such a table through several differently
    pruned branches, such as the quality summary, then scan only the columns each
    needs instead of recomputing the table per branch.
    """

    def __init__(self, spark: SparkSession, root: str,
                 run_ts: str | dt.datetime = DEFAULT_RUN_TS, as_of: str | dt.date = DEFAULT_AS_OF,
                 reuse: frozenset[str] | set[str] = frozenset()):
        self.spark = spark
        self.root = root
        self.run_ts = run_ts
        self.as_of = as_of
        self.reuse = frozenset(reuse)

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.reuse:
            return df
        folder, _ = write_once(df, warehouse_for(self.spark, self.root).path("derived", name), f"of={self._landing_key}")
        return self.spark.read.schema(df.schema).parquet(folder)

    @cached_property
    def _landing_key(self) -> str:
        return run_key(landing_state(self.spark, self.root), self.run_ts)

    # -- landed
    def lines(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    @cached_property
    def installation_lines(self) -> DataFrame:
        return self.lines("installations")

    @cached_property
    def emission_lines(self) -> DataFrame:
        return self.lines("emissions")

    @cached_property
    def allowance_lines(self) -> DataFrame:
        return self.lines("allowances")

    def lines_by_table(self) -> dict[str, DataFrame]:
        return {"installations": self.installation_lines, "emissions": self.emission_lines,
                "allowances": self.allowance_lines}

    @cached_property
    def country_codes(self) -> DataFrame:
        return read_country_codes(self.spark, self.root)

    @cached_property
    def rejected_rows(self) -> DataFrame:
        return read_rejected_rows(self.spark, self.root)

    # -- contracts
    @cached_property
    def flagged_installations(self) -> DataFrame:
        return validation.flag_installations(self.installation_lines)

    @cached_property
    def flagged_emissions(self) -> DataFrame:
        return validation.flag_emissions(self.emission_lines)

    @cached_property
    def flagged_allowances(self) -> DataFrame:
        return validation.flag_allowances(self.allowance_lines)

    def flagged(self, name: str) -> DataFrame:
        return {"installations": self.flagged_installations, "emissions": self.flagged_emissions,
                "allowances": self.flagged_allowances}[name]

    # -- loaded tables (what the ingest jobs store)
    @cached_property
    def installations(self) -> DataFrame:
        return self._shared("installations", loading.load_installations(self.installation_lines, self.run_ts,
                                                                         self.flagged_installations))

    @cached_property
    def emissions(self) -> DataFrame:
        return self._shared("emissions", loading.load_emissions(self.emission_lines, self.run_ts, self.flagged_emissions))

    @cached_property
    def allowances(self) -> DataFrame:
        return self._shared("allowances", loading.load_allowances(self.allowance_lines, self.run_ts,
                                                                   self.flagged_allowances))

    def loaded(self, name: str) -> DataFrame:
        return {"installations": self.installations, "emissions": self.emissions,
                "allowances": self.allowances}[name]

    # -- staging and joins
    @cached_property
    def stg_installations(self) -> DataFrame:
        return marts.stg_installations(self.installations)

    @cached_property
    def stg_emissions(self) -> DataFrame:
        return marts.stg_emissions(self.emissions)

    @cached_property
    def stg_allowances(self) -> DataFrame:
        return marts.stg_allowances(self.allowances)

    @cached_property
    def emissions_joined(self) -> DataFrame:
        return marts.emissions_joined(self.emissions, self.installations, self.country_codes)

    @cached_property
    def allowances_net(self) -> DataFrame:
        return marts.allowances_net(self.allowances, self.installations)

    @cached_property
    def installation_years(self) -> DataFrame:
        return self._shared("installation_years", marts.installation_years(self.emissions, self.installations, self.country_codes))

    # -- marts
    @cached_property
    def country_emissions(self) -> DataFrame:
        return self._shared("country_emissions", marts.country_emissions(self.installation_years))

    @cached_property
    def sector_trends(self) -> DataFrame:
        return marts.sector_trends(self.installation_years)

    @cached_property
    def top_emitters(self) -> DataFrame:
        return self._shared("top_emitters", marts.top_emitters(self.installation_years))

    @cached_property
    def compliance_gap(self) -> DataFrame:
        return self._shared("compliance_gap", marts.compliance_gap(self.allowances_net, self.emissions))

    @cached_property
    def installation_compliance(self) -> DataFrame:
        return marts.installation_compliance(self.allowances_net, self.emissions)

    @cached_property
    def installation_yoy(self) -> DataFrame:
        return marts.installation_yoy(self.installation_years)

    # -- forecasts and anomalies
    @cached_property
    def emissions_forecast(self) -> DataFrame:
        return timeseries.emissions_forecast(self.country_emissions)

    @cached_property
    def country_zscores(self) -> DataFrame:
        return timeseries.country_zscores(self.country_emissions)

    @cached_property
    def emissions_anomalies(self) -> DataFrame:
        return timeseries.flag_anomalies(self.country_zscores)
