"""Merging newly landed allowance files into the current allowances table.

The table is kept merge-on-read: each merge writes only the valid lines that
no earlier merge wrote, typed and with their landing position, into a
``delta=<id>`` folder of its own. The current table is, per (installation_id,
year), the row whose line is latest in landing order across all deltas. A
later correction therefore replaces an earlier value, and merging files one at
a time, several at once or in another order gives the same table.
:func:`compact_allowances` folds the deltas into a ``base=<n>`` snapshot that
records which deltas it covers, so reads stay proportional to the table plus
recent merges.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carbonlake.functions import parse_number, truncate_year
from carbonlake.operators.ordering import keep_greatest
from carbonlake.operators.validation import failing_lines, flag_allowances, passing_lines
from carbonlake.plans.ingest import quarantine
from carbonlake.plans.ledger import DEFAULT_RUN_TS
from carbonlake.plans.workspace import dead_letter_for, shared_dir, warehouse_for
from carbonlake.sources.landing import read_source
from carbonlake.sources.warehouse import (
    DeadLetterTable,
    committed_folders,
    list_subdirs,
    logical_name,
    write_once,
)

STORED_COLUMNS = ("installation_id", "year", "allocated_tonnes", "surrendered_tonnes",
                  "_source_file", "_landed_at", "_line_no")
VISIBLE_COLUMNS = STORED_COLUMNS[:5]


def typed_allowances(file_lines: DataFrame) -> DataFrame:
    """Valid allowance lines typed into the stored layout."""
    valid = passing_lines(flag_allowances(file_lines))
    return valid.select(
        "installation_id",
        truncate_year(parse_number("year")).alias("year"),
        parse_number("allocated_tonnes").alias("allocated_tonnes"),
        parse_number("surrendered_tonnes").alias("surrendered_tonnes"),
        F.col("source_file").alias("_source_file"),
        F.col("landed_at").alias("_landed_at"),
        F.col("line_no").alias("_line_no"),
    )


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per (installation_id, year), the stored row whose line is latest in landing order."""
    order = [F.struct(F.col("_landed_at"), F.col("_source_file"), F.col("_line_no"))]
    return keep_greatest(rows.select(*STORED_COLUMNS), ["installation_id", "year"], order)


def merge_allowances(current: DataFrame | None, file_lines: DataFrame) -> DataFrame:
    """Upsert the valid lines of landed files into ``current`` (stored layout) by (installation_id, year)."""
    incoming = typed_allowances(file_lines)
    rows = incoming if current is None else current.select(*STORED_COLUMNS).unionByName(incoming)
    return latest_rows(rows)


def _landed_files(lines: DataFrame) -> DataFrame:
    """Each file in ``lines`` with the number of its lines there and a checksum of which they are."""
    return lines.select("source_file", "line_no").distinct().groupBy("source_file").agg(
        F.count("*").alias("lines"), F.bit_xor(F.xxhash64("line_no")).alias("checksum"))


def _merged(spark: SparkSession, table_dir: str, kind: str, schema: str) -> DataFrame:
    """Rows that merges left in folders of one kind."""
    folders = committed_folders(spark, table_dir, f"{kind}=").values()
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[os.path.join(table_dir, folder) for folder in folders])


def merge_landed(allowance_lines: DataFrame, table_dir: str, dead_letter: DeadLetterTable,
                 run_ts=DEFAULT_RUN_TS) -> int:
    """Merge each landed file that was not merged before; returns the number of valid lines written.

    Every merge leaves a delta with its lines and a short list of the files they came from. Files on an earlier list
    with the same lines are skipped, and other files on one have their lines compared with those merged; a file that
    is on none is taken whole. So a merge reads the new files and the lists, not the table. Invalid lines are quarantined.
    """
    spark = allowance_lines.sparkSession
    shared_dir(spark)
    known = _merged(spark, table_dir, "files", "source_file string, lines bigint, checksum bigint")
    news = _landed_files(allowance_lines).join(known, ["source_file", "lines", "checksum"], "left_anti")
    news = news.join(known.select("source_file", F.lit(True).alias("partly")).distinct(), "source_file", "left").checkpoint()
    if news.isEmpty():
        return 0
    failing = failing_lines(flag_allowances(allowance_lines.join(news, "source_file", "left_semi")))
    quarantine(dead_letter, {"allowances": failing}, run_ts, "merge-allowances")
    rows = typed_allowances(allowance_lines.join(news.where("partly is null"), "source_file", "left_semi"))
    changed = news.where("partly").select("source_file")
    if not changed.isEmpty():
        merged = _merged(spark, table_dir, "delta", "_source_file string, _line_no bigint").join(changed.withColumnRenamed("source_file", "_source_file"), "_source_file", "left_semi")
        more = typed_allowances(allowance_lines.join(changed, "source_file", "left_semi"))
        rows = rows.unionAll(more.join(merged, ["_source_file", "_line_no"], "left_anti").select(rows.columns))
    name = uuid.uuid4().hex
    obs = Observation(f"merged_{name}")
    write_once(rows.select(*STORED_COLUMNS), table_dir, f"delta={name}", observe=obs)
    write_once(news.drop("partly"), table_dir, f"files={name}")
    return int(obs.get["rows"])


def _layout(spark: SparkSession, table_dir: str) -> tuple[dict[str, str], str | None, set[str], int]:
    """Committed deltas (name to folder), the newest base folder, the deltas it covers, the next base number."""
    deltas = committed_folders(spark, table_dir, "delta=")
    bases = {int(n.split("=", 1)[1]): f for n, f in committed_folders(spark, table_dir, "base=").items()}
    every_base = [int(logical_name(d).split("=", 1)[1]) for d in list_subdirs(spark, table_dir)
                  if d.startswith("base=")]
    next_base = max(every_base) + 1 if every_base else 0
    lists = {int(n.split("=", 1)[1]): f for n, f in committed_folders(spark, table_dir, "covered=").items()}
    usable = [n for n in bases if n in lists]
    if not usable:
        return deltas, None, set(), next_base
    newest = max(usable)
    covered = {r.delta for r in spark.read.parquet(os.path.join(table_dir, lists[newest])).collect()}
    return deltas, bases[newest], covered, next_base


def _stored_rows(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, dict[str, str], int]:
    deltas, base, covered, next_base = _layout(spark, table_dir)
    paths = [os.path.join(table_dir, folder) for name, folder in sorted(deltas.items()) if name not in covered]
    if base is not None:
        paths.append(os.path.join(table_dir, base))
    if not paths:
        return None, deltas, next_base
    return spark.read.parquet(*paths).select(*STORED_COLUMNS), deltas, next_base


def current_allowances(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current allowances table: the latest row per (installation_id, year) over the base and newer deltas."""
    rows, _, _ = _stored_rows(spark, table_dir)
    if rows is None:
        return spark.createDataFrame([], "installation_id string, year int, allocated_tonnes double, "
                                         "surrendered_tonnes double, _source_file string")
    return latest_rows(rows).select(*VISIBLE_COLUMNS)


def compact_allowances(spark: SparkSession, table_dir: str) -> int:
    """Fold every committed delta into a new base snapshot; returns its row count (0 when there is nothing).

    The base records the delta names it covers (written after the base, so a
    base without its list is never used); readers skip covered deltas. Nothing
    is removed, and a delta read twice cannot change the result.
    """
    rows, deltas, next_base = _stored_rows(spark, table_dir)
    if rows is None:
        return 0
    obs = Observation(f"compact_{next_base}_{uuid.uuid4().hex[:8]}")
    write_once(latest_rows(rows), table_dir, f"base={next_base}", observe=obs)
    write_once(spark.createDataFrame([(name,) for name in deltas], "delta string"), table_dir,
               f"covered={next_base}")
    return int(obs.get["rows"])


def run_upsert_allowances(spark: SparkSession, root: str) -> DataFrame:
    """Merge the allowance lines that landed since the last run and return the table."""
    wh = warehouse_for(spark, root)
    table_dir = wh.path("raw", "allowances_merged")
    merge_landed(read_source(spark, root, "allowances"), table_dir, dead_letter_for(spark, root, wh))
    return current_allowances(spark, table_dir)
