"""Loading the tables again with rejected lines whose formatting could be repaired."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.operators.loading import LATEST, LOADERS
from carbonlake.operators.repair import repair_rejected
from carbonlake.operators.validation import FLAGGERS, failing_lines
from carbonlake.plans.ingest import quarantine
from carbonlake.plans.ledger import DEFAULT_RUN_TS
from carbonlake.plans.workspace import dead_letter_for, warehouse_for, written_once
from carbonlake.schemas import LANDING_TABLES
from carbonlake.sources.landing import read_source
from carbonlake.sources.warehouse import DeadLetterTable, Warehouse

LINE = ["source_file", "line_no"]


def recover_table(table: str, lines: DataFrame, warehouse: Warehouse, dead_letter: DeadLetterTable,
                  run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Replace a loaded table with its valid and recovered lines; returns every recovered line and whether it was kept for its key.

    Lines that still fail are quarantined as they landed, unless they are already.
    """
    flagged = FLAGGERS[table](lines)
    judged = written_once(repair_rejected(table, flagged))
    recovered = judged.where("recovered").select(*LINE, "installation_id").distinct()
    quarantine(dead_letter, {table: failing_lines(flagged).join(recovered, LINE, "left_anti").select(flagged.columns)}, run_ts, f"recover-{table}")
    judged = judged.drop("recovered")
    warehouse.replace(LOADERS[table](judged, run_ts, judged), "raw", table)
    kept = LATEST[table](judged, judged).select(*LINE, F.lit(True).alias("kept"))
    return recovered.join(kept, LINE, "left").select(
        F.lit(table).alias("table_name"), *LINE, "installation_id", F.coalesce("kept", F.lit(False)).alias("loaded"))


def run_recover_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Load the three tables with all rejected lines that a repair of their formatting makes valid, and return those lines."""
    warehouse = warehouse_for(spark, root)
    dead_letter = dead_letter_for(spark, root, warehouse)
    return reduce(DataFrame.unionAll, [
        recover_table(table, read_source(spark, root, table), warehouse, dead_letter) for table in LANDING_TABLES])
