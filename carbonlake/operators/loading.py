"""The loaded tables: validated, de-duplicated landed lines ready to store.

Each ``load_*`` function turns all landed lines of a table into the rows a full
refresh stores: only lines passing the table's contract, one per key chosen by
the table's keep rule, typed, with ``_source_file`` (the kept line's file) and
``_loaded_at`` (the run time). They are pure transformations; the ingest jobs
in :mod:`carbonlake.plans.ingest` write them and quarantine the failures.

``typed_*`` gives all valid lines and ``latest_*`` the kept ones, both with their
landing position, for jobs that follow single lines or merge new ones into a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlake.functions import parse_number, repair_encoding, report_date, truncate_year
from carbonlake.operators.cleaning import report_date_order
from carbonlake.operators.ordering import keep_greatest
from carbonlake.operators.validation import flag_allowances, flag_emissions, flag_installations, passing_lines
from carbonlake.sources.landing import LANDING_ORDER


# Columns that place a line in landing order.
LANDING_POSITION = ("source_file", "line_no", "landed_at")


def timestamp_literal(ts: str | dt.datetime) -> Column:
    """A timestamp literal from a datetime or an ISO text (read in the session time zone)."""
    return F.lit(ts).cast("timestamp")


def _valid(lines: DataFrame, flag, flagged: DataFrame | None) -> DataFrame:
    return passing_lines(flagged if flagged is not None else flag(lines))


def _stored(latest: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """The kept lines as stored: their file and the run time instead of the landing position."""
    columns = [c for c in latest.columns if c not in LANDING_POSITION]
    return latest.select(*columns, F.col("source_file").alias("_source_file"), timestamp_literal(run_ts).alias("_loaded_at"))


def latest_installations(lines: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """The last valid line per installation_id in landing order, typed, with its landing position."""
    typed = _valid(lines, flag_installations, flagged).select(
        "installation_id",
        repair_encoding("name").alias("name"),
        "country_code",
        "sector",
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        *LANDING_POSITION,
    )
    return keep_greatest(typed, ["installation_id"], [], LANDING_ORDER)


def load_installations(lines: DataFrame, run_ts: str | dt.datetime, flagged: DataFrame | None = None) -> DataFrame:
    """Valid installation lines, the last per installation_id in landing order.

    Names are repaired, coordinates parsed; country_code and sector are kept as
    landed (the contract has already accepted them).
    """
    return _stored(latest_installations(lines, flagged), run_ts)


def typed_emissions(lines: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """Valid emissions lines with their year truncated to an integer; ``reporting_date`` stays text."""
    return _valid(lines, flag_emissions, flagged).select(
        "installation_id",
        truncate_year(parse_number("year")).alias("year"),
        "activity_type",
        parse_number("verified_tonnes").alias("verified_tonnes"),
        "reporting_date",
        *LANDING_POSITION,
    )


def latest_emissions(typed: DataFrame) -> DataFrame:
    """The winning report per (installation_id, year, activity_type) of :func:`typed_emissions` rows."""
    return keep_greatest(typed, ["installation_id", "year", "activity_type"], report_date_order(), LANDING_ORDER, few=True)


def load_emissions(lines: DataFrame, run_ts: str | dt.datetime, flagged: DataFrame | None = None) -> DataFrame:
    """Valid emissions lines, one per (installation_id, year, activity_type).

    The year is truncated to an integer and the amount kept in its landed unit.
    An undated report beats every dated one, then the latest report date, then
    the last line in landing order.
    """
    latest = latest_emissions(typed_emissions(lines, flagged))
    return _stored(latest.withColumn("reporting_date", report_date("reporting_date")), run_ts)


def typed_allowances(lines: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """Valid allowance lines with their year truncated to an integer."""
    return _valid(lines, flag_allowances, flagged).select(
        "installation_id",
        truncate_year(parse_number("year")).alias("year"),
        parse_number("allocated_tonnes").alias("allocated_tonnes"),
        parse_number("surrendered_tonnes").alias("surrendered_tonnes"),
        *LANDING_POSITION,
    )


def latest_allowances(typed: DataFrame) -> DataFrame:
    """The last line in landing order per (installation_id, year) of :func:`typed_allowances` rows."""
    return keep_greatest(typed, ["installation_id", "year"], [], LANDING_ORDER)


def load_allowances(lines: DataFrame, run_ts: str | dt.datetime, flagged: DataFrame | None = None) -> DataFrame:
    """Valid allowance lines, the last per (installation_id, year) in landing order."""
    return _stored(latest_allowances(typed_allowances(lines, flagged)), run_ts)


LOADERS = {
    "installations": load_installations,
    "emissions": load_emissions,
    "allowances": load_allowances,
}

# The kept lines of a table with their landing position, from all landed lines and their flags.
LATEST = {
    "installations": latest_installations,
    "emissions": lambda lines, flagged=None: latest_emissions(typed_emissions(lines, flagged)),
    "allowances": lambda lines, flagged=None: latest_allowances(typed_allowances(lines, flagged)),
}
