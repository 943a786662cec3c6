"""Data-quality assertions over the loaded, staging and mart tables.

A check returns its violating rows and passes when there are none. The
summary folds every assertion on one table into a single aggregate, so the 36
assertions cost one pass per table plus the key-count and anti-join shuffles
that uniqueness and orphan checks need, not 36 separate jobs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlake.schemas import ACCEPTED_COUNTRY_CODES

# Columns declared not-null, per table, in declaration order.
NOT_NULL_TARGETS: dict[str, tuple[str, ...]] = {
    "raw.installations": ("installation_id", "country_code", "sector"),
    "raw.emissions": ("installation_id", "year", "verified_tonnes"),
    "raw.allowances": ("installation_id", "year"),
    "raw.country_codes": ("country_code",),
    "stg_installations": ("installation_id", "country_code", "sector"),
    "stg_emissions": ("emission_id", "installation_id", "year", "verified_tonnes"),
    "stg_allowances": ("allowance_id", "installation_id", "year"),
    "mart_country_emissions": ("country_code", "year"),
    "mart_sector_trends": ("sector", "year"),
    "mart_top_emitters": ("installation_id", "rank_in_year"),
    "mart_compliance_gap": ("country_code",),
}

# Columns declared unique, as (table, column).
UNIQUE_TARGETS: tuple[tuple[str, str], ...] = (
    ("raw.installations", "installation_id"),
    ("raw.country_codes", "country_code"),
    ("stg_installations", "installation_id"),
    ("stg_emissions", "emission_id"),
    ("stg_allowances", "allowance_id"),
)

# Plausible range of a verified emission amount, bounds inclusive.
VALUE_RANGE = (0.0, 100_000_000.0)
EARLIEST_YEAR = 2005


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _date_lit(as_of: str | dt.date | dt.datetime) -> Column:
    return F.lit(str(as_of)).cast("timestamp")


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (table_name, column_name, failures) in a single pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"'{table}' AS table_name",
                             f"stack({len(columns)}, {stacked}) AS (column_name, failures)")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every declared not-null column, with ``passed`` when it is 0."""
    parts = [null_counts(tables[t], t, cols) for t, cols in NOT_NULL_TARGETS.items()]
    out = _union(parts)
    return out.select("table_name", "column_name", F.col("failures").cast("long").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their counts."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "occurrences"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-null values in every declared unique column."""
    return _union([repeated_values(tables[t], t, c) for t, c in UNIQUE_TARGETS])


def check_accepted_values(stg_installations: DataFrame,
                          accepted: Sequence[str] = ACCEPTED_COUNTRY_CODES) -> DataFrame:
    """Country codes outside the accepted list, with their counts; null passes."""
    return (stg_installations.where(F.col("country_code").isNotNull()
                                    & ~F.col("country_code").isin(*accepted))
            .groupBy("country_code").agg(F.count(F.lit(1)).alias("occurrences")))


def _outside_range(c: Column) -> Column:
    return (c < F.lit(VALUE_RANGE[0])) | (c > F.lit(VALUE_RANGE[1]))


def check_value_range(stg_emissions: DataFrame) -> DataFrame:
    """Emission rows with verified tonnes outside 0..100,000,000 (inclusive; null passes)."""
    return stg_emissions.where(_outside_range(F.col("verified_tonnes"))).select("emission_id", "verified_tonnes")


def check_non_negative(stg_emissions: DataFrame) -> DataFrame:
    """Emission rows with negative verified tonnes; zero and null pass."""
    return stg_emissions.where(F.col("verified_tonnes") < 0).select("emission_id", "verified_tonnes")


def check_orphans(stg_emissions: DataFrame, stg_installations: DataFrame) -> DataFrame:
    """The installation_id of every emission row with no matching installation (not de-duplicated)."""
    return stg_emissions.select("installation_id").join(
        stg_installations.select("installation_id"), "installation_id", "left_anti")


def _year_out_of_range(year: Column, as_of) -> Column:
    return (year < F.lit(EARLIEST_YEAR)) | (year > F.year(_date_lit(as_of)) + 1)


def check_year_range(stg_emissions: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Emission rows whose year is before 2005 or after the year following ``as_of``."""
    return stg_emissions.where(_year_out_of_range(F.col("year"), as_of)).select("emission_id", "year")


def check_freshness(lines_by_table: dict[str, DataFrame], as_of: str | dt.datetime,
                    warn_after_days: int = 7, error_after_days: int = 30) -> DataFrame:
    """Per landing table: latest ``landed_at`` and ``pass`` / ``warn`` / ``error`` by its age at ``as_of``."""
    parts = [df.agg(F.max("landed_at").alias("last_landed_at"))
             .select(F.lit(name).alias("table_name"), "last_landed_at")
             for name, df in lines_by_table.items()]
    age_us = F.unix_micros(_date_lit(as_of)) - F.unix_micros(F.col("last_landed_at"))
    day_us = 86_400 * 1_000_000
    status = (F.when(age_us > F.lit(error_after_days * day_us), F.lit("error"))
              .when(age_us > F.lit(warn_after_days * day_us), F.lit("warn"))
              .otherwise(F.lit("pass")))
    return _union(parts).select("table_name", "last_landed_at", status.alias("status"))


def quality_summary(tables: dict[str, DataFrame], as_of: str | dt.date) -> DataFrame:
    """Every declared assertion in one result: (check_name, table_name, column_name, failures, passed).

    36 rows: 26 not-null, 5 unique, accepted values on the staged country code,
    value range and non-negativity of staged tonnes, orphans and year range of
    staged emissions.
    """
    not_null = check_not_null(tables).select(
        F.lit("not_null").alias("check_name"), "table_name", "column_name", "failures")

    unique_parts = []
    for t, c in UNIQUE_TARGETS:
        n = repeated_values(tables[t], t, c).agg(F.count(F.lit(1)).alias("failures"))
        unique_parts.append(n.select(F.lit("unique").alias("check_name"), F.lit(t).alias("table_name"),
                                     F.lit(c).alias("column_name"), "failures"))

    stg_i, stg_e = tables["stg_installations"], tables["stg_emissions"]
    accepted = check_accepted_values(stg_i).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("accepted_values").alias("check_name"), F.lit("stg_installations").alias("table_name"),
        F.lit("country_code").alias("column_name"), "failures")
    row_checks = stg_e.agg(
        F.count_if(_outside_range(F.col("verified_tonnes"))).alias("value_range"),
        F.count_if(F.col("verified_tonnes") < 0).alias("non_negative"),
        F.count_if(_year_out_of_range(F.col("year"), as_of)).alias("year_range"),
    ).selectExpr(
        "'stg_emissions' AS table_name",
        "stack(3, 'value_range', 'verified_tonnes', value_range, "
        "'non_negative', 'verified_tonnes', non_negative, "
        "'year_range', 'year', year_range) AS (check_name, column_name, failures)",
    ).select("check_name", "table_name", "column_name", "failures")
    orphans = check_orphans(stg_e, stg_i).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("orphans").alias("check_name"), F.lit("stg_emissions").alias("table_name"),
        F.lit("installation_id").alias("column_name"), "failures")

    out = _union([not_null, *unique_parts, accepted, row_checks, orphans])
    return out.select("check_name", "table_name", "column_name",
                      F.col("failures").cast("long").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


def _row_violations(df: DataFrame, table: str, required: Sequence[str], **broken: Column) -> DataFrame:
    """Null required columns and other broken row constraints (name to condition), found in one pass."""
    broken = {f"{c}_not_null": F.col(c).isNull() for c in required} | broken
    names = F.array(*[F.when(condition, F.lit(name)) for name, condition in broken.items()])
    return df.select(F.lit(table).alias("table_name"), "source_file", "line_no",
                     F.explode(F.array_compact(names)).alias("constraint_name"))


def _key_violations(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    dup_keys = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    cond = [df[k].eqNullSafe(dup_keys[k]) for k in key]
    return df.join(dup_keys, cond, "left_semi").select(
        F.lit(table).alias("table_name"), "source_file", "line_no", F.lit("key_unique").alias("constraint_name"))


def constraint_violations(clean_installations: DataFrame, clean_emissions: DataFrame,
                          clean_allowances: DataFrame) -> DataFrame:
    """Rows the cleaners would load that break a stored table's not-null, key or type constraint."""
    from carbonlake.functions import is_blank, report_date

    bad_date = ~is_blank("reporting_date") & report_date("reporting_date").isNull()
    return _union([
        _row_violations(clean_installations, "installations", ("installation_id", "name", "country_code", "sector")),
        _key_violations(clean_installations, "installations", ["installation_id"]),
        _row_violations(clean_emissions, "emissions", ("installation_id", "year", "activity_type", "verified_tonnes"),
                        reporting_date_type=bad_date),
        _key_violations(clean_emissions, "emissions", ["installation_id", "year", "activity_type"]),
        _row_violations(clean_allowances, "allowances", ("installation_id", "year", "allocated_tonnes", "surrendered_tonnes")),
        _key_violations(clean_allowances, "allowances", ["installation_id", "year"]),
    ])
