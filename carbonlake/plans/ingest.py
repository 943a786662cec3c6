"""Ingest jobs: validate landed lines, quarantine failures, store the loaded tables.

Per table: every landed line is checked against the contract; failing lines
go to the dead-letter table (appended, never replaced, and never twice for the
same line); passing lines are de-duplicated by the table's keep rule and
stored as a full refresh. The two outputs each scan the landed table once
rather than caching it: the landed table is the largest input, and a second
columnar scan costs less than materializing all of it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.operators.loading import LOADERS
from carbonlake.operators.quarantine import new_dead_letter_rows
from carbonlake.operators.validation import FLAGGERS, failing_lines, validation_report
from carbonlake.plans.ledger import DEFAULT_RUN_TS
from carbonlake.plans.workspace import dead_letter_for, shared_dir, warehouse_for
from carbonlake.sources.landing import read_country_codes, read_source
from carbonlake.sources.warehouse import DeadLetterTable, Warehouse, run_key
from carbonlake.schemas import LOADED_ALLOWANCES_SCHEMA, LOADED_EMISSIONS_SCHEMA, LOADED_INSTALLATIONS_SCHEMA

LOADED_SCHEMAS = {
    "installations": LOADED_INSTALLATIONS_SCHEMA,
    "emissions": LOADED_EMISSIONS_SCHEMA,
    "allowances": LOADED_ALLOWANCES_SCHEMA,
}


def quarantine(dead_letter: DeadLetterTable, failing_by_table: dict[str, DataFrame],
               run_ts: str | dt.datetime, run: str) -> int:
    """Append the failing lines of one run to the dead-letter table; returns rows appended.

    Ids continue after the greatest existing id. Lines that any earlier run
    quarantined are skipped, so a repeated run appends only lines that are new.
    ``run`` names the kind of run; each call writes a folder of its own.
    """
    run = f"{run}-{uuid.uuid4().hex}"
    max_id = dead_letter.read().agg(F.max("id")).first()[0]
    shared_dir(dead_letter.spark)
    rows = new_dead_letter_rows(failing_by_table, dead_letter.seen_payloads(), run_ts,
                                (max_id or 0) + 1, checkpoint=True)
    return dead_letter.write_run(rows, run)


class ContractViolation(ValueError):
    """Raised by a strict ingest when landed lines fail their contract; carries counts per rule."""

    def __init__(self, table: str, failures: dict[str, int]):
        self.table = table
        self.failures = failures
        super().__init__(f"{table}: " + ", ".join(f"{rule} ({n})" for rule, n in sorted(failures.items())))


def ingest_table(spark: SparkSession, landing_root: str, table: str, warehouse: Warehouse,
                 dead_letter: DeadLetterTable, run_ts: str | dt.datetime = DEFAULT_RUN_TS,
                 on_invalid: str = "quarantine", fallback_root: str | None = None) -> int:
    """Validate, quarantine and load one landing table; returns the loaded row count.

    The table may have landed as Parquet or CSV; if it is missing, ``fallback_root`` is tried.

    ``on_invalid="raise"`` instead refuses the whole batch when any line fails,
    raising :class:`ContractViolation` with every failed rule's count before
    anything is written.
    """
    if on_invalid not in ("quarantine", "raise"):
        raise ValueError(f"on_invalid must be 'quarantine' or 'raise', not {on_invalid!r}")
    lines = read_source(spark, landing_root, table, fallback_root)
    flagged = FLAGGERS[table](lines)
    failing = failing_lines(flagged)
    if on_invalid == "raise":
        counts = {r.rule: r.failures for r in validation_report({table: failing}).collect()}
        if counts:
            raise ContractViolation(table, counts)
    else:
        quarantine(dead_letter, {table: failing}, run_ts, run_key("ingest", table, run_ts))
    return warehouse.replace(LOADERS[table](lines, run_ts, flagged), "raw", table)


def ingest_landing(spark: SparkSession, landing_root: str, warehouse: Warehouse, dead_letter: DeadLetterTable,
                   run_ts: str | dt.datetime = DEFAULT_RUN_TS, fallback_root: str | None = None) -> DataFrame:
    """Load all three landing tables, of Parquet or CSV files, and return the rows that are stored then.

    One row per loaded row: ``table_name`` and the columns of the three tables, null where a table lacks one.
    """
    for table in LOADED_SCHEMAS:
        ingest_table(spark, landing_root, table, warehouse, dead_letter, run_ts, fallback_root=fallback_root)
    stored = [warehouse.read("raw", table, schema).withColumn("table_name", F.lit(table)) for table, schema in LOADED_SCHEMAS.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stored)
    return rows.select("table_name", "installation_id", "year", "activity_type", "name", "country_code", "sector", "latitude",
                       "longitude", "verified_tonnes", "reporting_date", "allocated_tonnes", "surrendered_tonnes", "_source_file")


def load_country_codes(spark: SparkSession, landing_root: str, warehouse: Warehouse, fallback_root: str | None = None) -> int:
    """Replace the stored country lookup with the landed one, unchanged; returns its row count."""
    return warehouse.replace(read_country_codes(spark, landing_root, fallback_root), "raw", "country_codes")


def _ingest_and_read(spark: SparkSession, root: str, table: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    ingest_table(spark, root, table, wh, dead_letter_for(spark, root, wh))
    return wh.read("raw", table, LOADED_SCHEMAS[table])


def run_ingest_installations(spark: SparkSession, root: str) -> DataFrame:
    """Load the installation registry and return the stored table."""
    return _ingest_and_read(spark, root, "installations")


def run_ingest_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Load verified emissions and return the stored table."""
    return _ingest_and_read(spark, root, "emissions")


def run_ingest_allowances(spark: SparkSession, root: str) -> DataFrame:
    """Load allowance positions and return the stored table."""
    return _ingest_and_read(spark, root, "allowances")


def run_load_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored country lookup and return it."""
    wh = warehouse_for(spark, root)
    load_country_codes(spark, root, wh)
    return wh.read("raw", "country_codes")
