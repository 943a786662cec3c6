"""Current emissions reports maintained from a stream of landed emission lines.

Landed lines arrive as Parquet files in a landing folder. Two streaming
queries read them:

* the *winners* query validates each line and keeps, per (installation_id,
  year, activity_type), the winning report of the micro-batch: undated beats
  dated, then the latest report date, then the last line in landing order.
  That rule is a total order that does not depend on arrival, so the winner
  among a key's written winners is its current report: a correction arriving
  late replaces the report it supersedes and a stale copy arriving late does
  not. Each micro-batch writes its winners into its own ``epoch=<id>``
  folder; a replayed epoch finds its folder committed and writes nothing, so
  a restart neither loses nor double-counts a line. These folders are the
  stream's state: memory does not grow with the number of keys.
  Alongside, each epoch writes its *deltas*: per (installation_id, year) the
  tonnes added by new winners minus the tonnes of the reports they
  superseded (looked up in earlier epochs, filtered to the years the epoch
  touched), and the number of keys that appeared for the first time.
  Country-year totals are the sum of all deltas, so a superseded report is
  retracted exactly once;
* the *quarantine* query appends each micro-batch's failing lines to the
  dead-letter table under a run named after the epoch, skipping lines that
  are already there.

Both keep their progress in checkpoint folders under the state folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carbonlake.functions import report_date
from carbonlake.operators.cleaning import report_date_order
from carbonlake.operators.loading import latest_emissions, typed_emissions
from carbonlake.operators.marts import installation_years
from carbonlake.operators.validation import failing_lines, flag_emissions
from carbonlake.schemas import LANDED_SCHEMAS
from carbonlake.sources.landing import LANDING_ORDER
from carbonlake.sources.warehouse import DeadLetterTable, committed_folders, write_once

KEY = ["installation_id", "year", "activity_type"]
WINNER_COLUMNS = [*KEY, "verified_tonnes", "reporting_date", *LANDING_ORDER]
# Version of the folder layout under a state folder (winners by epoch and year, deltas by epoch);
# a new layout needs a new state folder.
STATE_LAYOUT = 5


def read_landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed emission files as a stream, with the declared all-text schema."""
    reader = spark.readStream.schema(LANDED_SCHEMAS["emissions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_current_reports(lines: DataFrame, state_dir: str, dead_letter: DeadLetterTable,
                          run_ts: str | dt.datetime, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the winners and quarantine queries; returns both handles.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop).
    """
    trigger = trigger or {"availableNow": True}
    winners_dir = os.path.join(state_dir, "winners")

    deltas_dir = os.path.join(state_dir, "deltas")

    def write_winners(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # Sorted by year so each file's row-group statistics let year filters skip it.
        epoch_path, _ = write_once(latest_emissions(typed_emissions(batch)).sortWithinPartitions("year"),
                                   winners_dir, f"epoch={epoch_id}")
        if f"epoch={epoch_id}" in committed_folders(spark, deltas_dir, f"epoch={epoch_id}"):
            return
        updated = spark.read.parquet(epoch_path)
        years = [r[0] for r in updated.select("year").distinct().collect()]
        previous = _previous_winners(spark, state_dir, epoch_id, years)
        write_once(epoch_deltas(updated, previous), deltas_dir, f"epoch={epoch_id}")

    def write_rejects(batch: DataFrame, epoch_id: int) -> None:
        from carbonlake.plans.ingest import quarantine

        quarantine(dead_letter, {"emissions": failing_lines(flag_emissions(batch))}, run_ts,
                   run=f"stream-emissions-{epoch_id}")

    winners = (lines.writeStream
               .option("checkpointLocation", os.path.join(state_dir, "checkpoints", "winners"))
               .foreachBatch(write_winners).trigger(**trigger).start())
    rejects = (lines.writeStream
               .option("checkpointLocation", os.path.join(state_dir, "checkpoints", "quarantine"))
               .foreachBatch(write_rejects).trigger(**trigger).start())
    return [winners, rejects]


def _winner_rows(spark: SparkSession, state_dir: str, before_epoch: int | None = None,
                 years: list | None = None) -> DataFrame | None:
    """Written winners with their landing position: the newest compacted base plus the epochs after it.

    Limited to epochs before ``before_epoch`` and to ``years`` when given; files
    are sorted by year, so the year filter reaches the Parquet statistics.
    """
    winners_dir = os.path.join(state_dir, "winners")
    base_dir = os.path.join(state_dir, "winners_base")
    bases = {int(n.split("=", 1)[1]): f for n, f in committed_folders(spark, base_dir, "upto=").items()}
    upto = max(bases) if bases else -1
    epochs = {int(n.split("=", 1)[1]): f for n, f in committed_folders(spark, winners_dir, "epoch=").items()}
    wanted = [os.path.join(winners_dir, f) for e, f in sorted(epochs.items())
              if e > upto and (before_epoch is None or e < before_epoch)]
    if bases:
        wanted.append(os.path.join(base_dir, bases[upto]))
    if not wanted or years == []:
        return None
    rows = spark.read.parquet(*wanted).select(WINNER_COLUMNS)
    return rows if years is None else rows.where(F.col("year").isin(*years))


def _previous_winners(spark: SparkSession, state_dir: str, epoch_id: int, years: list) -> DataFrame | None:
    """Winners written before ``epoch_id`` for the given years."""
    return _winner_rows(spark, state_dir, before_epoch=epoch_id, years=years)


def epoch_deltas(updated: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Per (installation_id, year): tonnes of new winners minus superseded ones, and new keys.

    ``updated`` holds this epoch's winner per key; ``previous`` the winners
    already written for those years (``None`` when there are none).
    All rows of an installation-year are brought together once.
    """
    rows = updated.select(*WINNER_COLUMNS, F.lit(True).alias("_new"))
    if previous is not None:
        rows = rows.unionByName(previous.select(*WINNER_COLUMNS, F.lit(False).alias("_new")))
    order = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(report_date_order())], *LANDING_ORDER, "verified_tonnes")
    ranked = rows.select(*KEY, "_new", order.alias("_rank")).repartition("installation_id", "year")
    keys = ranked.groupBy(*KEY).agg(
        F.max("_rank").getField("verified_tonnes").alias("_now"),
        F.max(F.when(~F.col("_new"), F.col("_rank"))).getField("verified_tonnes").alias("_before"),
        F.bool_or("_new").alias("_updated"))
    return keys.where("_updated").groupBy("installation_id", "year").agg(
        F.sum(F.col("_now") - F.coalesce(F.col("_before"), F.lit(0.0))).alias("tonnes_delta"),
        F.count_if(F.col("_before").isNull()).alias("keys_delta"),
    )


def read_current_reports(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current table: for each key, its latest written winner across the base and the epochs."""
    written = _winner_rows(spark, state_dir)
    if written is None:
        return spark.createDataFrame([], "installation_id string, year int, activity_type string, "
                                         "verified_tonnes double, reporting_date date, _source_file string")
    return latest_emissions(written).select(*KEY, "verified_tonnes", report_date("reporting_date").alias("reporting_date"),
                                            F.col("source_file").alias("_source_file"))


def compact_current_reports(spark: SparkSession, state_dir: str) -> int:
    """Fold the committed epochs into a new base snapshot; returns its row count.

    The snapshot is named after the last epoch it includes; readers then read
    it plus only the later epochs. Nothing is removed.
    """
    epochs = [int(n.split("=", 1)[1]) for n in committed_folders(spark, os.path.join(state_dir, "winners"), "epoch=")]
    written = _winner_rows(spark, state_dir)
    if written is None or not epochs:
        return 0
    path, _ = write_once(latest_emissions(written).sortWithinPartitions("year"), os.path.join(state_dir, "winners_base"),
                         f"upto={max(epochs)}")
    return spark.read.parquet(path).count()


def country_totals(current_reports: DataFrame, installations: DataFrame, countries: DataFrame) -> DataFrame:
    """Country-year totals and emitting installations over the current reports."""
    iy = installation_years(current_reports, installations, countries)
    return iy.groupBy("country_code", "year").agg(
        F.sum("total_emissions_tonnes").alias("total_emissions_tonnes"),
        F.count(F.lit(1)).alias("installation_count"),
    )


def read_country_totals(spark: SparkSession, state_dir: str, installations: DataFrame) -> DataFrame:
    """Country-year totals maintained by the stream's deltas.

    Deltas are summed per installation-year (an installation-year with at
    least one current key counts as emitting) and attached to the registry.
    """
    deltas_dir = os.path.join(state_dir, "deltas")
    folders = committed_folders(spark, deltas_dir, "epoch=")
    if not folders:
        return spark.createDataFrame([], "country_code string, year int, total_emissions_tonnes double, "
                                         "installation_count bigint")
    deltas = spark.read.parquet(*[os.path.join(deltas_dir, f) for f in folders.values()])
    per_iy = (deltas.groupBy("installation_id", "year")
              .agg(F.sum("tonnes_delta").alias("tonnes"), F.sum("keys_delta").alias("keys"))
              .where(F.col("keys") > 0))
    joined = per_iy.join(installations.select("installation_id", "country_code"), "installation_id", "inner")
    return joined.groupBy("country_code", "year").agg(
        F.sum("tonnes").alias("total_emissions_tonnes"),
        F.count(F.lit(1)).alias("installation_count"),
    )
