"""Report queries behind the dashboards, as DataFrames.

Parameters follow the dashboards: an inclusive year range (``None`` means
unbounded), lists of countries and sectors where an empty list means no
restriction, and single selectors for a year or a country. A selector left as
``None`` takes the dashboard's default (the latest year, the first country)
computed inside the plan, so no value crosses to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Year bounds offered when there is no data at all.
DEFAULT_YEAR_BOUNDS = (2013, 2023)


def in_year_range(year: Column, yr_min: int | None, yr_max: int | None) -> Column:
    cond = F.lit(True)
    if yr_min is not None:
        cond = cond & (year >= F.lit(yr_min))
    if yr_max is not None:
        cond = cond & (year <= F.lit(yr_max))
    return cond


def _in_list(c: Column, values: Sequence[str] | None) -> Column:
    return c.isin(*values) if values else F.lit(True)


def filter_options(country_rows: DataFrame, sector_rows: DataFrame) -> DataFrame:
    """Selectable years, countries and sectors, plus ``year_min`` / ``year_max`` bounds."""
    years = country_rows.select(F.lit("year").alias("kind"), F.col("year").cast("string").alias("value"))
    countries = country_rows.select(F.lit("country").alias("kind"), F.col("country_code").alias("value"))
    sectors = sector_rows.select(F.lit("sector").alias("kind"), F.col("sector").alias("value"))
    options = years.unionByName(countries).unionByName(sectors).distinct()
    bounds = country_rows.agg(
        F.coalesce(F.min("year"), F.lit(DEFAULT_YEAR_BOUNDS[0])).cast("string").alias("year_min"),
        F.coalesce(F.max("year"), F.lit(DEFAULT_YEAR_BOUNDS[1])).cast("string").alias("year_max"),
    ).selectExpr("stack(2, 'year_min', year_min, 'year_max', year_max) AS (kind, value)")
    return options.unionByName(bounds)


def overview_kpis(country_rows: DataFrame, yr_min: int | None = None, yr_max: int | None = None) -> DataFrame:
    """Headline figures for the latest year in range; no row when the range is empty.

    ``pct_change`` compares with the calendar year before the latest, only if
    that year is in range, and is 0.0 when it is absent or zero.
    """
    r = country_rows.where(in_year_range(F.col("year"), yr_min, yr_max))
    per_year = r.groupBy("year").agg(
        F.sum("total_emissions_tonnes").alias("_total"),
        F.countDistinct("country_code").alias("country_count"),
        F.sum("installation_count").alias("installation_count"),
    )
    latest = per_year.agg(F.max("year").alias("year"))
    current = per_year.join(latest, "year", "inner")
    prev = per_year.select((F.col("year") + 1).alias("year"), F.col("_total").alias("_prev"))
    joined = current.join(prev, "year", "left")
    pct = F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), F.lit(0.0)).otherwise(
        (F.col("_total") - F.col("_prev")) / F.col("_prev") * F.lit(100.0))
    return joined.select(
        F.col("year").cast("int").alias("year"),
        (F.col("_total") / F.lit(1_000_000.0)).alias("total_mt"),
        pct.alias("pct_change"),
        F.col("country_count").cast("long").alias("country_count"),
        F.col("installation_count").cast("long").alias("installation_count"),
    )


def latest_year_by_country(country_rows: DataFrame, yr_min: int | None = None,
                           yr_max: int | None = None) -> DataFrame:
    """Country rows of the greatest year present in range (the data behind a map)."""
    r = country_rows.where(in_year_range(F.col("year"), yr_min, yr_max))
    latest = r.agg(F.max("year").alias("year"))
    return r.join(latest, "year", "left_semi").select(*country_rows.columns)


def sector_series(sector_rows: DataFrame, yr_min: int | None = None, yr_max: int | None = None,
                  countries: Sequence[str] | None = None, sectors: Sequence[str] | None = None) -> DataFrame:
    """Per (sector, year): totals and installation counts summed over the selected countries."""
    r = sector_rows.where(in_year_range(F.col("year"), yr_min, yr_max)
                          & _in_list(F.col("country_code"), countries)
                          & _in_list(F.col("sector"), sectors))
    return r.groupBy("sector", "year").agg(
        F.sum("total_emissions_tonnes").alias("total_emissions_tonnes"),
        F.sum("installation_count").cast("long").alias("installation_count"),
    )


def top_emitters_for_year(top_rows: DataFrame, year: int | None = None, limit: int = 20) -> DataFrame:
    """Ranks 1..``limit`` of one year (default: the latest year present)."""
    top = top_rows.where(F.col("rank_in_year") <= limit)
    if year is not None:
        return top.where(F.col("year") == F.lit(year))
    latest = top_rows.agg(F.max("year").alias("year"))
    return top.join(latest, "year", "left_semi").select(*top_rows.columns)


def compliance_slice(gap_rows: DataFrame, yr_min: int | None = None, yr_max: int | None = None,
                     countries: Sequence[str] | None = None) -> DataFrame:
    """Compliance-gap rows in range and countries, with the parity-chart extent on every row.

    ``parity_extent`` is the greatest allocated or surrendered value over the
    output rows, attached through a one-row aggregate.
    """
    r = gap_rows.where(in_year_range(F.col("year"), yr_min, yr_max)
                       & _in_list(F.col("country_code"), countries))
    extent = r.agg(F.max(F.greatest("allocated_tonnes", "surrendered_tonnes")).alias("parity_extent"))
    return (r.withColumn("_k", F.lit(0))
            .join(F.broadcast(extent.withColumn("_k", F.lit(0))), "_k", "inner")
            .select(*gap_rows.columns, "parity_extent"))


def country_outlook(country_rows: DataFrame, forecast_rows: DataFrame, anomaly_rows: DataFrame,
                    country: str | None = None) -> DataFrame:
    """Actuals, forecast with band and flagged anomalies of one country as one result.

    ``country`` defaults to the first country code present.
    """
    null = F.lit(None).cast("double")
    actual = country_rows.select("country_code", F.lit("actual").alias("series"), "year",
                                 F.col("total_emissions_tonnes").alias("value"),
                                 null.alias("lower_band"), null.alias("upper_band"), null.alias("z_score"),
                                 F.lit(None).cast("string").alias("severity"))
    fc = forecast_rows.select("country_code", F.lit("forecast").alias("series"), "year",
                              F.col("forecast_tonnes").alias("value"), "lower_band", "upper_band",
                              null.alias("z_score"), F.lit(None).cast("string").alias("severity"))
    an = anomaly_rows.select("country_code", F.lit("anomaly").alias("series"), "year",
                             F.col("total_emissions_tonnes").alias("value"), null.alias("lower_band"),
                             null.alias("upper_band"), "z_score", "severity")
    allrows = actual.unionByName(fc).unionByName(an)
    if country is not None:
        chosen = allrows.where(F.col("country_code") == F.lit(country))
    else:
        first = country_rows.agg(F.min("country_code").alias("country_code"))
        chosen = allrows.join(first, "country_code", "left_semi")
    return chosen.select("series", F.col("year").cast("int").alias("year"), "value",
                         "lower_band", "upper_band", "z_score", "severity")


def recent_rejections(rejected_rows: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` most recently quarantined rows, ties by ascending id (a top-k, planned as one)."""
    return rejected_rows.orderBy(F.desc("_loaded_at"), F.asc("id")).limit(limit)


def rejection_summary(rejected_rows: DataFrame) -> DataFrame:
    """Quarantined rows per (source_table, error) with their first and last quarantine time."""
    return rejected_rows.groupBy("source_table", "error").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
