"""Dead-letter rows for landed lines that fail their contract.

Each failing line becomes one row: its source table, its landed columns as a
JSON object (null kept as JSON null, line number as a number, ``landed_at`` as
text), the failed rules joined by ``", "``, the run time and a new id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.schemas import LANDED_SCHEMAS

# Fewest buckets used to number new rows in parallel; each holds a contiguous id range.
MIN_ID_BUCKETS = 64


def dead_letter_rows(failing: DataFrame, table: str, run_ts: str | dt.datetime) -> DataFrame:
    """Rows ready for the dead-letter table, without ids (see :func:`assign_ids`).

    ``failing`` holds distinct failing lines with their landed columns and
    ``failed_rules``. ``source_file`` and ``line_no`` are kept for numbering.
    """
    landed = LANDED_SCHEMAS[table].fieldNames()
    members = [F.col(c).cast("string").alias(c) if c == "landed_at" else F.col(c) for c in landed]
    return failing.select(
        F.lit(f"raw.{table}").alias("source_table"),
        F.to_json(F.struct(*members), {"ignoreNullFields": "false"}).alias("payload"),
        F.array_join("failed_rules", ", ").alias("error"),
        F.lit(run_ts).cast("timestamp").alias("_loaded_at"),
        "source_file",
        "line_no",
    )


def assign_ids(rows: DataFrame, order: list[str], first_id: int, buckets: int | None = None) -> DataFrame:
    """Number rows ``first_id, first_id + 1, ...`` in a deterministic order, in parallel.

    Rows are hashed into ``buckets`` groups and numbered within each group by
    ``order``; each group's offset comes from a ``buckets``-row table of group
    sizes, which is broadcast. The same input always gets the same ids, so a
    recomputed task reproduces them exactly. By default there are as many
    buckets as shuffle partitions (at least 64), so each numbering task holds
    a shuffle partition's worth of rows.
    """
    if buckets is None:
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(MIN_ID_BUCKETS, partitions)
    b = rows.withColumn("_b", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    numbered = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(*order)))
    # Sizes come from the numbered rows, which are already partitioned by bucket, so
    # both branches share one shuffle and the input is evaluated once.
    sizes = numbered.groupBy("_b").agg(F.max("_rn").alias("_n"))
    offsets = sizes.select("_b", F.coalesce(
        F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_b", "inner")
            .withColumn("id", (F.lit(first_id) + F.col("_off") + F.col("_rn") - 1).cast("long"))
            .drop("_b", "_rn", "_off"))


def new_dead_letter_rows(failing_by_table: dict[str, DataFrame], seen: DataFrame | None,
                         run_ts: str | dt.datetime, first_id: int, checkpoint: bool = False) -> DataFrame:
    """Numbered dead-letter rows for every failing line not already quarantined.

    ``seen`` holds ``(source_table, payload_sha)`` of rows quarantined before
    (SHA-256 of the payload); a line already among them is not added again,
    so replaying a batch appends nothing twice. Numbering reads the new rows
    twice (rows and bucket sizes); with ``checkpoint=True`` they are first
    checkpointed to the session's checkpoint folder, so the landed tables are
    validated once instead of once per read.
    """
    parts = [dead_letter_rows(df, t, run_ts) for t, df in failing_by_table.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    fresh = rows
    if seen is not None:
        fresh = (rows.withColumn("payload_sha", F.sha2("payload", 256))
                 .join(seen.select("source_table", "payload_sha").distinct(), ["source_table", "payload_sha"],
                       "left_anti")
                 .drop("payload_sha"))
    if checkpoint:
        fresh = fresh.checkpoint(eager=True)
    numbered = assign_ids(fresh, ["source_table", "source_file", "line_no"], first_id)
    return numbered.select("id", "source_table", "payload", "error", "_loaded_at")
