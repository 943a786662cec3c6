"""Type-2 history of the installation registry.

Registry extracts are replayed as batches in ascending ``landed_at``. A new id
opens a version; a change (null-safe, exact text) in name, country or sector
closes the open version at the batch time and opens another; coordinate-only
changes and ids missing from a batch change nothing. Because an open
version's tracked values always equal the id's latest appearance, the history
is a window over each id's appearances: a version starts wherever the tracked
values differ from the previous appearance. Each id has at most one row per
batch, so its window stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.functions import parse_number, repair_encoding
from carbonlake.operators.ordering import keep_greatest
from carbonlake.operators.validation import flag_installations, passing_lines
from carbonlake.sources.landing import landing_order

TRACKED = ("installation_name", "country_code", "sector")
HISTORY_COLUMNS = ("installation_id", "installation_name", "country_code", "sector",
                   "latitude", "longitude", "valid_from", "valid_to")


def registry_batches(installation_lines: DataFrame) -> DataFrame:
    """Per (batch landed_at, installation_id): the last valid line of that batch, typed."""
    valid = passing_lines(flag_installations(installation_lines))
    typed = valid.select(
        "installation_id",
        repair_encoding("name").alias("installation_name"),
        "country_code", "sector",
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        "landed_at", "source_file", "line_no",
    )
    kept = keep_greatest(typed, ["landed_at", "installation_id"], [landing_order()])
    return kept.select("installation_id", *TRACKED, "latitude", "longitude",
                       F.col("landed_at").alias("batch_at"))


def apply_batches(history: DataFrame | None, batches: DataFrame) -> DataFrame:
    """Merge batches newer than the history's last batch into the history.

    ``history`` has :data:`HISTORY_COLUMNS` (or is ``None`` for an empty
    history); ``batches`` is :func:`registry_batches` output already limited
    to unprocessed batches. Closed versions pass through untouched.
    """
    appear = batches.select("installation_id", *TRACKED, "latitude", "longitude", F.col("batch_at").alias("_at"))
    if history is not None:
        open_versions = history.where(F.col("valid_to").isNull()).select(
            "installation_id", *TRACKED, "latitude", "longitude", F.col("valid_from").alias("_at"))
        closed = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
        appear = open_versions.unionByName(appear)
    w = Window.partitionBy("installation_id").orderBy("_at")
    same = None
    for c in TRACKED:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else (same & eq)
    starts = appear.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", same)
    versions = starts.where(F.col("_first") | ~F.col("_same"))
    out = versions.select(
        "installation_id", *TRACKED, "latitude", "longitude",
        F.col("_at").alias("valid_from"),
        F.lead("_at").over(w).alias("valid_to"),
    )
    if history is not None:
        out = closed.unionByName(out)
    return out


def snapshot_installations(installation_lines: DataFrame) -> DataFrame:
    """Replay every registry extract into a fresh history."""
    return apply_batches(None, registry_batches(installation_lines))


def registry_changes(history_rows: DataFrame) -> DataFrame:
    """One row per version that replaced an earlier one: what changed and when.

    For each installation, versions are ordered by ``valid_from``; every
    version after the first is a change made at its ``valid_from``, with the
    previous version's tracked values as ``old_*``. ``changed`` lists the
    tracked columns that differ (null-safe).
    """
    w = Window.partitionBy("installation_id").orderBy("valid_from")
    prev = {c: F.lag(c).over(w) for c in TRACKED}
    first = F.row_number().over(w) == 1
    flagged = history_rows.select(
        "installation_id", F.col("valid_from").alias("changed_at"),
        *[prev[c].alias(f"old_{c}") for c in TRACKED],
        *[F.col(c).alias(f"new_{c}") for c in TRACKED],
        first.alias("_first"),
    )
    changed = F.concat_ws(",", *[
        F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in TRACKED])
    return (flagged.where(~F.col("_first"))
            .withColumn("changed", F.split(changed, ","))
            .drop("_first"))
