"""A copy of an upstream installation registry, kept from its change events alone.

The copy is stored in buckets of installations. Every applied file adds the new state of the installations it has news
of, so the work follows the file and not the registry; the state of an installation with the most events is its current
one. A state remembers when its events happened, deletions included: an event that comes again counts once, and one that
comes late neither undoes a newer change nor revives a deleted installation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.operators.ordering import keep_greatest
from carbonlake.plans.workspace import shared_dir
from carbonlake.sources.warehouse import committed_folders, write_once

VALUES = ("name", "country_code", "sector", "latitude", "longitude")
BUCKETS = 64
_SCHEMA = ("installation_id string, latest struct<changed_at: timestamp, deleted: boolean, "
           + ", ".join(f"{c}: string" for c in VALUES) + ">, event_times array<timestamp>, bucket int")


def _states(spark: SparkSession, folder: str) -> DataFrame:
    """All states that applied files have written."""
    applied = committed_folders(spark, folder, "file=")
    if not applied:
        return spark.createDataFrame([], _SCHEMA)
    # One folder at a time, as each is partitioned by itself.
    parts = [spark.read.schema(_SCHEMA).parquet(f"{folder}/{name}") for name in applied.values()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def apply_events(events: DataFrame, folder: str) -> bool:
    """Bring the copy stored in ``folder`` up to date with a file of events; returns whether it held anything new.

    Events have ``installation_id``, ``event`` (``insert``, ``update`` or ``delete``), ``changed_at`` and the new values of
    :data:`VALUES`, null for a deletion. An installation has at most one event at a time.
    """
    spark = events.sparkSession
    shared_dir(spark)
    latest = F.struct("changed_at", (F.col("event") == "delete").alias("deleted"), *VALUES)
    news = events.groupBy("installation_id").agg(F.max(latest).alias("latest"), F.collect_set("changed_at").alias("event_times")).withColumn(
        "bucket", F.pmod(F.xxhash64("installation_id"), F.lit(BUCKETS)).cast("int")).checkpoint()
    buckets = [r.bucket for r in news.select("bucket").distinct().collect()]
    before = _states(spark, folder).where(F.col("bucket").isin(buckets)).join(news, "installation_id", "left_semi")
    known = before.groupBy("installation_id").agg(F.max(F.size("event_times")).alias("known"))
    merged = before.unionByName(news).groupBy("installation_id", "bucket").agg(
        F.max("latest").alias("latest"), F.array_distinct(F.flatten(F.collect_list("event_times"))).alias("event_times"))
    changed = (merged.join(known, "installation_id", "left").where(F.size("event_times") > F.coalesce("known", F.lit(0)))
               .select("installation_id", "latest", "event_times", "bucket").checkpoint())
    if changed.isEmpty():
        return False
    write_once(changed.repartition("bucket"), folder, f"file={uuid.uuid4().hex}", ["bucket"])
    return True


def registry_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The installations in the copy, with the time of their last event and the number of their different events."""
    current = keep_greatest(_states(spark, folder).drop("bucket"), ["installation_id"], [F.size("event_times")])
    return current.where("not latest.deleted").select(
        "installation_id", *[f"latest.{c}" for c in VALUES], "latest.changed_at",
        F.size("event_times").cast("long").alias("event_count"))
