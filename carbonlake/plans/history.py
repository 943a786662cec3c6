"""Keeping the installation history across runs.

``history/snap_installations`` is a series of versions. Each holds the whole history and the
batch rows that were new to it, published together. A row is new if no earlier version holds its
batch and installation, so extracts can land in any order, and replaying one changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.operators.history import apply_batches, registry_batches, registry_changes
from carbonlake.plans.workspace import shared_dir, warehouse_for
from carbonlake.sources.landing import read_source
from carbonlake.sources.warehouse import Warehouse

TABLE = ("history", "snap_installations")


def _updated(history: DataFrame, replayed: DataFrame, new: DataFrame) -> DataFrame:
    """The history with new batch rows; installations with a row no later than the last batch replayed are rebuilt."""
    last = replayed.agg(F.max(F.unix_micros("batch_at"))).first()[0]
    late = new.where(F.unix_micros("batch_at") <= last).select("installation_id").distinct()
    on_time = apply_batches(history.join(late, "installation_id", "left_anti"),
                            new.join(late, "installation_id", "left_anti"))
    rebuilt = apply_batches(None, replayed.unionByName(new).join(late, "installation_id", "left_semi"))
    return on_time.unionByName(rebuilt)


def snapshot_into(spark: SparkSession, installation_lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply registry batch rows that were not replayed yet to the stored history and return its newest version."""
    shared_dir(spark)
    batches = registry_batches(installation_lines)
    versions = warehouse.version_paths(*TABLE)
    if versions:
        replayed = spark.read.parquet(*[os.path.join(v, "batches") for v in versions])
        new = batches.join(replayed, ["installation_id", "batch_at"], "left_anti").select(batches.columns).checkpoint()
        history = warehouse.read(*TABLE, part="history")
        if new.isEmpty():
            return history
        history = _updated(history, replayed, new)
    else:
        new = batches.checkpoint()
        history = apply_batches(None, new)
    warehouse.replace_together({"history": history, "batches": new}, *TABLE)
    return warehouse.read(*TABLE, part="history")


def run_snapshot_installations(spark: SparkSession, root: str) -> DataFrame:
    """Replay the landed registry extracts into the stored history and return it."""
    return snapshot_into(spark, read_source(spark, root, "installations"), warehouse_for(spark, root))


def run_registry_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of name, country or sector in the registry history, with old and new values."""
    return registry_changes(run_snapshot_installations(spark, root))
