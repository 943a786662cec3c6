"""Cleaning landed lines without validation: units, numbers, encoding, duplicates.

These operators repair and parse what they can and keep every line they are not
told to drop. They work on the raw landed text, so they never throw on dirty
input, and their keep-last rules use landing order so the result is the same
however the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlake.functions import (
    is_blank,
    is_present,
    parse_number,
    repair_encoding,
    report_date,
    truncate_year,
)
from carbonlake.operators.ordering import keep_greatest
from carbonlake.schemas import UNIT_FACTORS
from carbonlake.sources.landing import LANDING_ORDER, distinct_lines, landing_order

# Numeric columns of each landing table, in output order.
NUMERIC_COLUMNS = {
    "emissions": ("year", "verified_tonnes"),
    "allowances": ("year", "allocated_tonnes", "surrendered_tonnes"),
    "installations": ("latitude", "longitude"),
}
ALL_NUMERIC_COLUMNS = (
    "year", "verified_tonnes", "allocated_tonnes", "surrendered_tonnes", "latitude", "longitude",
)


def unit_factor(unit: Column | str) -> Column:
    """Factor converting an amount in ``unit`` to tonnes; 1 for unknown or null units."""
    u = F.col(unit) if isinstance(unit, str) else unit
    expr = None
    for name, factor in UNIT_FACTORS.items():
        expr = (F.when(u == F.lit(name), F.lit(factor)) if expr is None
                else expr.when(u == F.lit(name), F.lit(factor)))
    return expr.otherwise(F.lit(1.0))


def normalize_units(df: DataFrame, value_col: str, unit_col: str = "unit") -> DataFrame:
    """Multiply ``value_col`` by its unit factor and drop the unit column.

    Units match exactly and case-sensitively (``mt``, ``T`` and `` kt`` use 1).
    Without a unit column the frame is returned unchanged.
    """
    if unit_col not in df.columns:
        return df
    return df.withColumn(value_col, F.col(value_col) * unit_factor(unit_col)).drop(unit_col)


def emission_amounts_in_tonnes(emission_lines: DataFrame) -> DataFrame:
    """Every distinct landed emissions line with its amount converted to tonnes."""
    parsed = distinct_lines(emission_lines).select(
        "source_file", "line_no", parse_number("verified_tonnes").alias("verified_tonnes"), "unit")
    return normalize_units(parsed, "verified_tonnes")


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the named text columns as doubles; anything unparsable (NaN included) becomes null."""
    return df.withColumns({c: parse_number(c) for c in columns})


def coerce_landing_numbers(lines_by_table: dict[str, DataFrame]) -> DataFrame:
    """Parsed numeric columns of every distinct landed line of the three tables.

    One row per (table_name, source_file, line_no); columns that do not belong to
    the line's table are null.
    """
    parts = []
    for table, cols in NUMERIC_COLUMNS.items():
        lines = distinct_lines(lines_by_table[table])
        parts.append(lines.select(
            F.lit(table).alias("table_name"), "source_file", "line_no",
            *[(parse_number(c) if c in cols else F.lit(None).cast("double")).alias(c)
              for c in ALL_NUMERIC_COLUMNS],
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coercion_loss(lines_by_table: dict[str, DataFrame]) -> DataFrame:
    """Per (table_name, column_name), how many distinct lines lost a present value to parsing.

    A value is present unless null, blank, or a missing-value token (NaN, n/a, ...).
    Lines that lose nothing are filtered out before the de-duplication shuffle, so
    only the (few) lossy lines move. Every numeric column gets a row, even at zero.
    """
    parts = []
    for table, cols in NUMERIC_COLUMNS.items():
        lines = lines_by_table[table]
        lost = {c: is_present(c) & parse_number(c).isNull() for c in cols}
        any_lost = None
        for cond in lost.values():
            any_lost = cond if any_lost is None else (any_lost | cond)
        lossy = distinct_lines(
            lines.where(any_lost).select("source_file", "line_no",
                                         *[cond.alias(f"lost_{c}") for c, cond in lost.items()])
        )
        counts = lossy.agg(*[F.count_if(F.col(f"lost_{c}")).alias(c) for c in cols])
        stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(cols)}, {stacked}) AS (column_name, lost)",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("lost").cast("long").alias("lost"))


def report_date_order() -> list[Column]:
    """Order of emissions reports by date: undated beats dated, then the latest date."""
    return [is_blank("reporting_date").cast("int"), report_date("reporting_date")]


def latest_report_order() -> list[Column]:
    """Winner order for emissions reports: undated first, then latest date, then latest landing."""
    return [*report_date_order(), landing_order()]


def dedupe_latest_report(emission_lines: DataFrame) -> DataFrame:
    """One landed emissions line per raw (installation_id, year, activity_type).

    An undated report (null or blank date) beats every dated one; otherwise the
    latest valid report date wins, and remaining ties go to the last line in
    landing order. A date that is present but not a valid yyyy-MM-dd ranks below
    every valid date. Key text is compared exactly; null key parts match each other.
    """
    return keep_greatest(emission_lines, ["installation_id", "year", "activity_type"],
                         report_date_order(), LANDING_ORDER)


def clean_installations(lines: DataFrame) -> DataFrame:
    """Last landed line per raw installation_id, name repaired, coordinates parsed.

    No line is dropped for bad values; null ids form one group.
    """
    last = keep_greatest(lines, ["installation_id"], [], LANDING_ORDER)
    return last.select(
        "installation_id",
        repair_encoding("name").alias("name"),
        "country_code",
        "sector",
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        "source_file",
        "line_no",
    )


def clean_emissions(lines: DataFrame) -> DataFrame:
    """Parse, drop incomplete lines, then keep the winning report per key.

    Lines with a null id, or a missing year or amount, are dropped; the year is
    truncated to an integer. The winner per (installation_id, year, activity_type)
    follows :func:`dedupe_latest_report`. ``reporting_date`` stays text.
    """
    parsed = lines.select(
        "installation_id",
        truncate_year(parse_number("year")).alias("year"),
        "activity_type",
        parse_number("verified_tonnes").alias("verified_tonnes"),
        "reporting_date",
        "source_file",
        "line_no",
        "landed_at",
    ).where(F.col("installation_id").isNotNull() & F.col("year").isNotNull()
            & F.col("verified_tonnes").isNotNull())
    kept = keep_greatest(parsed, ["installation_id", "year", "activity_type"], report_date_order(), LANDING_ORDER)
    return kept.drop("landed_at")


def clean_allowances(lines: DataFrame) -> DataFrame:
    """Parse, drop incomplete lines, keep the last line per (installation_id, year).

    Negative amounts are kept; the year is truncated to an integer.
    """
    parsed = lines.select(
        "installation_id",
        truncate_year(parse_number("year")).alias("year"),
        parse_number("allocated_tonnes").alias("allocated_tonnes"),
        parse_number("surrendered_tonnes").alias("surrendered_tonnes"),
        "source_file",
        "line_no",
        "landed_at",
    ).where(F.col("installation_id").isNotNull() & F.col("year").isNotNull()
            & F.col("allocated_tonnes").isNotNull() & F.col("surrendered_tonnes").isNotNull())
    kept = keep_greatest(parsed, ["installation_id", "year"], [], LANDING_ORDER)
    return kept.drop("landed_at")


def repair_names(installation_lines: DataFrame) -> DataFrame:
    """Every distinct landed installation line with its name and repaired name."""
    return distinct_lines(installation_lines).select(
        "source_file", "line_no", "name", repair_encoding("name").alias("repaired_name"))
