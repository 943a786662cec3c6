"""Following landed lines through a load: what became of each, and which value broke which rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlake.schemas import LANDED_SCHEMAS

# Longest first, so that a name that begins another never takes its rules.
LANDED_COLUMNS = sorted({c for schema in LANDED_SCHEMAS.values() for c in schema.fieldNames()}, key=len, reverse=True)


def reconcile_files(flagged: DataFrame, latest: DataFrame) -> DataFrame:
    """Per landed file of one table: deliveries, distinct lines, and how many were rejected, loaded or superseded.

    ``flagged`` holds all landed lines with their ``failed_rules``, ``latest`` the lines a load kept. A valid line that
    was not kept is superseded by another of its key. Lines and kept lines are counted per file before they meet, so no
    rows are joined; a file without a kept line still has its row.
    """
    line = flagged.groupBy("source_file", "line_no").agg(
        F.count("*").alias("deliveries"), F.max("landed_at").alias("landed_at"),
        F.max(F.size("failed_rules") > 0).alias("fails"))
    landed = line.groupBy("source_file").agg(
        F.max("landed_at").alias("last_landed_at"), F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("lines"), F.count_if("fails").alias("rejected"))
    kept = latest.groupBy("source_file").agg(F.count("*").alias("loaded"))
    both = landed.unionByName(kept, allowMissingColumns=True).groupBy("source_file").agg(
        F.max("last_landed_at").alias("last_landed_at"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("deliveries", "lines", "rejected", "loaded")])
    return both.withColumn("superseded", F.col("lines") - F.col("rejected") - F.col("loaded"))


def reconcile_tables(flagged: dict[str, DataFrame], latest: dict[str, DataFrame]) -> DataFrame:
    """:func:`reconcile_files` of several tables, with their ``table_name``."""
    return reduce(DataFrame.unionByName, [
        reconcile_files(rows, latest[name]).select(F.lit(name).alias("table_name"), "*") for name, rows in flagged.items()])


def _column_of(rule: Column) -> Column:
    """The landed column that a rule is named after."""
    return F.coalesce(*[F.when(rule.startswith(f"{c}_"), F.lit(c)) for c in LANDED_COLUMNS])


def rejected_values(dead_letter_rows: DataFrame) -> DataFrame:
    """Every failed rule of every rejected line, with the value that broke it exactly as it landed.

    Reads the stored rows alone: the line is in their JSON payload, in which null and empty text differ.
    """
    rules = dead_letter_rows.select(
        "source_table", F.from_json("payload", "map<string,string>").alias("line"),
        F.explode(F.split("error", ", ")).alias("rule")).withColumn("column_name", _column_of(F.col("rule")))
    return rules.select(
        "source_table", F.col("line")["source_file"].alias("source_file"), F.col("line")["line_no"].cast("long").alias("line_no"),
        "rule", "column_name", F.try_element_at("line", "column_name").alias("value"))
