"""Upkeep of the warehouse: merged and streamed tables are folded, and copies that no reader needs are removed.

A table's newest committed copy is never touched, and a fold is committed before what it replaces goes, so every table
is complete whenever the upkeep stops. Only folders written by the same run are removed; the report shows rows that
earlier runs have left, which are for an operator's retention policy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carbonlake.plans import upsert
from carbonlake.plans.refresh import MART_NAMES
from carbonlake.sources.warehouse import DeadLetterTable, Warehouse, committed_folders, is_committed, remove_own
from carbonlake.streaming import emission_reports

# Stored tables by their reported name: layer, table, and the part if several are published together.
TABLES = {
    **{f"raw.{table}": ("raw", table, "") for table in ("installations", "emissions", "allowances", "country_codes")},
    "snap_installations": ("history", "snap_installations", "history"),
    **{name: ("mart", name, "") for name in MART_NAMES},
    **{name: ("mart", "emissions_outlook", name) for name in ("mart_emissions_forecast", "mart_emissions_anomalies")},
}
# Tables that jobs keep for themselves.
WORKING_TABLES = {"installation_years": ("mart", "installation_years", ""), "quality_summary": ("mart", "quality_summary", "")}


def _numbered(spark: SparkSession, parent: str, prefix: str) -> dict[int, str]:
    """Committed folders named ``prefix`` and a number, by that number."""
    return {int(name.removeprefix(prefix)): os.path.join(parent, folder) for name, folder in committed_folders(spark, parent, prefix).items()}


def _copies(warehouse: Warehouse, layer: str, table: str, part: str) -> list[str]:
    """All stored copies of a table, oldest first."""
    folders = _numbered(warehouse.spark, warehouse.path(layer, table), "v=")
    copies = [os.path.join(folders[version], part) if part else folders[version] for version in sorted(folders)]
    return [copy for copy in copies if is_committed(warehouse.spark, copy)]


def _rows(spark: SparkSession, folders: list[str]) -> int:
    return spark.read.parquet(*folders).count() if folders else 0


def _fold_allowances(spark: SparkSession, folder: str) -> list[str]:
    """Fold merged allowances into one snapshot; returns all folders that hold rows of them."""
    deltas = committed_folders(spark, folder, "delta=")
    if deltas:
        upsert.compact_allowances(spark, folder)
    bases = _numbered(spark, folder, "base=")
    if bases:
        older = [path for number, path in bases.items() if number < max(bases)]
        remove_own(spark, [os.path.join(folder, d) for d in deltas.values()] + older)
    left = [*committed_folders(spark, folder, "delta=").values(), *committed_folders(spark, folder, "base=").values()]
    return [os.path.join(folder, name) for name in left]


def _fold_reports(spark: SparkSession, folder: str) -> list[str]:
    """Fold the streamed reports into one snapshot; returns all folders that hold rows of them."""
    winners, base = os.path.join(folder, "winners"), os.path.join(folder, "winners_base")
    if _numbered(spark, winners, "epoch="):
        emission_reports.compact_current_reports(spark, folder)
    bases = _numbered(spark, base, "upto=")
    if bases:
        folded = [path for epoch, path in _numbered(spark, winners, "epoch=").items() if epoch <= max(bases)]
        remove_own(spark, folded + [path for epoch, path in bases.items() if epoch < max(bases)])
    return [*_numbered(spark, winners, "epoch=").values(), *_numbered(spark, base, "upto=").values()]


def compact_storage(spark: SparkSession, warehouse: Warehouse, dead_letter: DeadLetterTable, stream_dir: str) -> DataFrame:
    """Remove what no reader needs from every stored table, and return each table's rows and all rows still held for it.

    One row per table that exists: ``table_name``, ``row_count`` (rows a reader gets) and ``stored_rows`` (superseded copies
    included). Rejected rows and history versions are never removed. ``stream_dir`` holds the streamed reports.
    """
    report = []
    for name, place in (TABLES | WORKING_TABLES).items():
        copies = _copies(warehouse, *place)
        if copies:
            left = remove_own(spark, copies[:-1])
            if name in TABLES:
                current = _rows(spark, copies[-1:])
                report.append((name, current, current + _rows(spark, left)))
    rejected = dead_letter.read().count()
    report.append(("raw.rejected_rows", rejected, rejected))
    merged = warehouse.path("raw", "allowances_merged")
    for name, folders, reader in (("upsert_allowances", _fold_allowances(spark, merged), lambda: upsert.current_allowances(spark, merged)),
                                  ("stream_emission_reports", _fold_reports(spark, stream_dir),
                                   lambda: emission_reports.read_current_reports(spark, stream_dir))):
        if folders:
            report.append((name, reader().count(), _rows(spark, folders)))
    return spark.createDataFrame(report, "table_name string, row_count bigint, stored_rows bigint")
