"""Ingest contracts: per-line rules for the three landing tables.

Each table's contract is a set of named rules. ``flag_*`` attaches to every
landed line the sorted array of rules it fails (empty when it passes), in one
projection; ``validate_*`` keeps one row per distinct failing line. Collecting
every failure rather than stopping at the first is what lets a whole batch be
reported at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlake.functions import (
    is_blank,
    is_null_or_empty,
    is_valid_installation_id,
    parse_number,
    report_date,
    year_in_range,
)
from carbonlake.schemas import ACCEPTED_COUNTRY_CODES


def _rules(named: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names whose failure condition is true (null counts as false).

    Built with ``concat_ws`` (which skips nulls) rather than array higher-order
    functions, so it stays in generated code. A filter on the rules evaluates every
    mention of a condition anew, so each is mentioned once and parses its value once.
    """
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(named, key=lambda x: x[0])]
    return F.regexp_extract_all(F.concat_ws(",", *flags), F.lit("[^,]+"), F.lit(0))


def _fails(passes: Column) -> Column:
    """True unless ``passes`` is true."""
    return ~F.coalesce(passes, F.lit(False))


def _coordinate_fails(c: str, bound: float) -> Column:
    return ~is_blank(c) & _fails(F.abs(parse_number(c)) <= bound)


def _non_negative_fails(c: str) -> Column:
    return _fails(parse_number(c) >= 0)


def _year_fails(c: str) -> Column:
    return _fails(year_in_range(parse_number(c)))


def flag_installations(lines: DataFrame) -> DataFrame:
    """Attach ``failed_rules`` to every landed installation line.

    Rules: ``installation_id_pattern``; ``installation_id_unique`` (the id is on
    several distinct lines of one source file, and all of them fail);
    ``name_not_null`` and ``sector_not_null`` (null or empty);
    ``country_code_accepted`` (not exactly one of the 30 accepted codes);
    ``latitude_range`` and ``longitude_range`` (non-blank and not a number, or
    outside -90..90 / -180..180). Blank coordinates pass.
    """
    # Ids on several distinct lines of one file: an aggregate (combined map-side,
    # so a file holding many copies of one id stays cheap) joined back null-safely.
    repeated_ids = (lines.groupBy(F.col("source_file").alias("_rf"), F.col("installation_id").alias("_rid"))
                    .agg((F.min("line_no") != F.max("line_no")).alias("_repeated"))
                    .where(F.col("_repeated")))
    cond = [F.col("source_file") == F.col("_rf"), F.col("installation_id").eqNullSafe(F.col("_rid"))]
    lines = (lines.join(repeated_ids, cond, "left")
             .withColumn("_repeated", F.coalesce(F.col("_repeated"), F.lit(False)))
             .drop("_rf", "_rid"))
    repeated = F.col("_repeated")
    return lines.withColumn(
        "failed_rules",
        _rules([
            ("country_code_accepted", ~F.coalesce(F.col("country_code").isin(*ACCEPTED_COUNTRY_CODES), F.lit(False))),
            ("installation_id_pattern", ~is_valid_installation_id("installation_id")),
            ("installation_id_unique", repeated),
            ("latitude_range", _coordinate_fails("latitude", 90.0)),
            ("longitude_range", _coordinate_fails("longitude", 180.0)),
            ("name_not_null", is_null_or_empty("name")),
            ("sector_not_null", is_null_or_empty("sector")),
        ]),
    ).drop("_repeated")


def flag_emissions(lines: DataFrame) -> DataFrame:
    """Attach ``failed_rules`` to every landed emissions line.

    Rules: ``installation_id_pattern``; ``year_range`` (missing, or truncated
    outside 2005..2100); ``activity_type_not_null`` (null or empty);
    ``verified_tonnes_non_negative`` (missing or below 0); ``reporting_date_type``
    (non-blank and not starting with a valid yyyy-MM-dd date). No uniqueness rule.
    """
    return lines.withColumn(
        "failed_rules",
        _rules([
            ("activity_type_not_null", is_null_or_empty("activity_type")),
            ("installation_id_pattern", ~is_valid_installation_id("installation_id")),
            ("reporting_date_type", ~is_blank("reporting_date") & report_date("reporting_date").isNull()),
            ("verified_tonnes_non_negative", _non_negative_fails("verified_tonnes")),
            ("year_range", _year_fails("year")),
        ]),
    )


def flag_allowances(lines: DataFrame) -> DataFrame:
    """Attach ``failed_rules`` to every landed allowances line.

    Rules: ``installation_id_pattern``; ``year_range``;
    ``allocated_tonnes_non_negative`` and ``surrendered_tonnes_non_negative``
    (missing or below 0; zero passes). No uniqueness rule.
    """
    return lines.withColumn(
        "failed_rules",
        _rules([
            ("allocated_tonnes_non_negative", _non_negative_fails("allocated_tonnes")),
            ("installation_id_pattern", ~is_valid_installation_id("installation_id")),
            ("surrendered_tonnes_non_negative", _non_negative_fails("surrendered_tonnes")),
            ("year_range", _year_fails("year")),
        ]),
    )


FLAGGERS = {
    "installations": flag_installations,
    "emissions": flag_emissions,
    "allowances": flag_allowances,
}


def failing_lines(flagged: DataFrame) -> DataFrame:
    """Distinct landed lines that fail at least one rule, all columns kept."""
    return flagged.where(F.size("failed_rules") > 0).dropDuplicates(["source_file", "line_no"])


def passing_lines(flagged: DataFrame) -> DataFrame:
    """Landed lines that pass every rule (repeated deliveries kept; keep-last rules absorb them)."""
    return flagged.where(F.size("failed_rules") == 0).drop("failed_rules")


def _failures(flagged: DataFrame) -> DataFrame:
    return failing_lines(flagged).select("source_file", "line_no", "installation_id", "failed_rules")


def validate_installations(lines: DataFrame) -> DataFrame:
    """One row per distinct failing installation line with its sorted failed rules."""
    return _failures(flag_installations(lines))


def validate_emissions(lines: DataFrame) -> DataFrame:
    """One row per distinct failing emissions line with its sorted failed rules."""
    return _failures(flag_emissions(lines))


def validate_allowances(lines: DataFrame) -> DataFrame:
    """One row per distinct failing allowances line with its sorted failed rules."""
    return _failures(flag_allowances(lines))


def validation_report(failures_by_table: dict[str, DataFrame]) -> DataFrame:
    """Failure counts per (table_name, rule) over the tables' ``validate_*`` outputs.

    A line failing two rules counts under both. Rules without failures are absent,
    so a table passes when it has no rows here.
    """
    parts = [
        df.select(F.lit(name).alias("table_name"), F.explode("failed_rules").alias("rule"))
        for name, df in failures_by_table.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("failures"))
