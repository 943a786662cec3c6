"""Undoing plain formatting faults of rejected lines, so that more of them pass their contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlake.operators.validation import FLAGGERS

GROUPED_THOUSANDS = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"
DECIMAL_COMMA = r"^[^,.]*,[^,.]*\z"


def _code(c: str) -> Column:
    return F.upper(F.trim(c))


def _amount(c: str) -> Column:
    return F.when(F.trim(c).rlike(GROUPED_THOUSANDS), F.replace(F.col(c), F.lit(","), F.lit(""))).otherwise(F.col(c))


def _coordinate(c: str) -> Column:
    return F.when(F.col(c).rlike(DECIMAL_COMMA), F.replace(F.col(c), F.lit(","), F.lit("."))).otherwise(F.col(c))


def _date(c: str) -> Column:
    turned = F.regexp_replace(F.trim(c), r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1")
    return F.when((turned != F.trim(c)) & turned.try_cast("date").isNotNull(), turned).otherwise(F.col(c))


REPAIRS = {
    "installation_id": lambda c: F.replace(_code(c), F.lit("-"), F.lit("")),
    "country_code": _code,
    "latitude": _coordinate, "longitude": _coordinate,
    "verified_tonnes": _amount, "allocated_tonnes": _amount, "surrendered_tonnes": _amount,
    "reporting_date": _date,
}


def repair_rejected(table: str, flagged: DataFrame) -> DataFrame:
    """All lines of a landing table, the rejected ones repaired and judged again.

    ``flagged`` holds the lines with their ``failed_rules``. Ids and country codes lose outer spaces (ids hyphens too) and
    become upper case, amounts lose commas that part thousands, coordinates get a point for a decimal comma, and dates
    written dd/MM/yyyy are turned; nothing else changes. Adds ``recovered``, true for lines that pass only now. An installation
    is not recovered if another line of its file has the same id after repair; lines that were valid stay valid.
    """
    rejected = F.size("failed_rules") > 0
    repaired = flagged.withColumns(
        {c: F.when(rejected, repair(c)).otherwise(F.col(c)) for c, repair in REPAIRS.items() if c in flagged.columns}
    ).withColumn("was_valid", ~rejected).drop("failed_rules")
    judged = FLAGGERS[table](repaired)
    passes = F.size("failed_rules") == 0
    return (judged.withColumn("recovered", passes & ~F.col("was_valid"))
            .withColumn("failed_rules", F.when(F.col("was_valid"), F.array().cast("array<string>")).otherwise(F.col("failed_rules")))
            .drop("was_valid"))
