"""Staging views, joins and the emission marts.

Every mart that works at installation-year grain or coarser starts from one
pre-aggregation: verified tonnes summed per (installation_id, year). The sum is
combined map-side, so an installation with a large share of the rows (a pooled
permit with thousands of activities) collapses before any shuffle, and the join
with the installation registry then sees one row per installation-year instead
of one per report. Because a loaded installation_id determines its name,
country and sector, distinct-installation counts become plain row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.functions import pct_change_or_null, pct_change_signed, safe_divide, surrogate_key


# ---------------------------------------------------------------- staging views

def stg_installations(installations: DataFrame) -> DataFrame:
    """Loaded installations with analyst-facing names; ``_source_file`` dropped."""
    return installations.select(
        "installation_id",
        F.col("name").alias("installation_name"),
        "country_code",
        "sector",
        "latitude",
        "longitude",
        F.col("_loaded_at").alias("loaded_at"),
    )


def stg_emissions(emissions: DataFrame) -> DataFrame:
    """Loaded emissions with ``emission_id`` = MD5 of installation-year-activity."""
    return emissions.select(
        surrogate_key("installation_id", "year", "activity_type").alias("emission_id"),
        "installation_id",
        "year",
        "activity_type",
        "verified_tonnes",
        "reporting_date",
        F.col("_loaded_at").alias("loaded_at"),
    )


def stg_allowances(allowances: DataFrame) -> DataFrame:
    """Loaded allowances with ``allowance_id`` = MD5 of installation-year."""
    return allowances.select(
        surrogate_key("installation_id", "year").alias("allowance_id"),
        "installation_id",
        "year",
        "allocated_tonnes",
        "surrendered_tonnes",
        F.col("_loaded_at").alias("loaded_at"),
    )


# ---------------------------------------------------------------- joins

def emissions_joined(emissions: DataFrame, installations: DataFrame, countries: DataFrame) -> DataFrame:
    """Every loaded emission row of a registered installation, with its attributes.

    Inner join to installations (emissions of unknown installations vanish), left
    join to the country lookup (an unknown country keeps its rows). Spark broadcasts
    the smaller sides where their measured size allows it; otherwise adaptive execution
    splits the partition of an installation that holds many reports.
    """
    inst = installations.select(
        "installation_id", F.col("name").alias("installation_name"), "sector", "country_code")
    joined = emissions.join(inst, "installation_id", "inner")
    joined = joined.join(countries.select("country_code", "country_name", "population"),
                         "country_code", "left")
    return joined.select(
        surrogate_key("installation_id", "year", "activity_type").alias("emission_id"),
        "installation_id", "installation_name", "sector", "country_code", "country_name",
        "population", "year", "activity_type", "verified_tonnes",
    )


def allowances_net(allowances: DataFrame, installations: DataFrame) -> DataFrame:
    """Loaded allowances of registered installations with country, sector and net position."""
    inst = installations.select("installation_id", "country_code", "sector")
    return allowances.join(inst, "installation_id", "inner").select(
        surrogate_key("installation_id", "year").alias("allowance_id"),
        "installation_id", "country_code", "sector", "year",
        "allocated_tonnes", "surrendered_tonnes",
        (F.col("allocated_tonnes") - F.col("surrendered_tonnes")).alias("net_position"),
    )


def country_net_position(allowances_net_rows: DataFrame) -> DataFrame:
    """Per (country_code, year): allocated, surrendered and net allowances of registered installations.

    Net position is allocated minus surrendered (positive means allowances left
    over), the figure the allowance join computes per row.
    """
    return allowances_net_rows.groupBy("country_code", "year").agg(
        F.sum("allocated_tonnes").alias("allocated_tonnes"),
        F.sum("surrendered_tonnes").alias("surrendered_tonnes"),
        F.sum("net_position").alias("net_position"),
        F.count(F.lit(1)).alias("installation_count"),
    )


def installation_year_totals(emissions: DataFrame) -> DataFrame:
    """Verified tonnes summed per (installation_id, year) over all activities."""
    return emissions.groupBy("installation_id", "year").agg(
        F.sum("verified_tonnes").alias("total_emissions_tonnes"))


def installation_years(emissions: DataFrame, installations: DataFrame, countries: DataFrame) -> DataFrame:
    """Installation-year totals of registered installations with their attributes.

    Equivalent to summing :func:`emissions_joined` per (installation_id, year),
    but the sum runs before the join.
    """
    inst = installations.select(
        "installation_id", F.col("name").alias("installation_name"), "sector", "country_code")
    joined = installation_year_totals(emissions).join(inst, "installation_id", "inner")
    return joined.join(countries.select("country_code", "country_name", "population"),
                       "country_code", "left")


# ---------------------------------------------------------------- marts

def country_emissions(installation_year_rows: DataFrame) -> DataFrame:
    """Per (country_code, year): total, installations, per-capita and change from the previous year present.

    ``yoy_pct_change`` compares with the country's nearest earlier year present
    (gaps are skipped, not filled) and is null without one or when it was 0.
    """
    totals = installation_year_rows.groupBy("country_code", "country_name", "population", "year").agg(
        F.sum("total_emissions_tonnes").alias("total_emissions_tonnes"),
        F.count(F.lit(1)).alias("installation_count"),
    )
    return with_yoy_change(totals.select(
        "country_code", "country_name", "population", "year", "total_emissions_tonnes", "installation_count",
        safe_divide(F.col("total_emissions_tonnes"), F.col("population")).alias("emissions_per_capita")))


def with_yoy_change(country_rows: DataFrame) -> DataFrame:
    """Add ``yoy_pct_change``, the percent change of a country's total from its previous row, or replace it."""
    prev = F.lag("total_emissions_tonnes").over(Window.partitionBy("country_code").orderBy("year"))
    return country_rows.withColumn("yoy_pct_change", pct_change_or_null(F.col("total_emissions_tonnes"), prev))


def sector_trends(installation_year_rows: DataFrame) -> DataFrame:
    """Per (sector, country_code, year): total tonnes and emitting installations."""
    return installation_year_rows.groupBy("sector", "country_code", "year").agg(
        F.sum("total_emissions_tonnes").alias("total_emissions_tonnes"),
        F.count(F.lit(1)).alias("installation_count"),
    )


def sector_rollup(rows: DataFrame, value: str = "verified_tonnes") -> DataFrame:
    """Sum ``value`` per (sector, year); rows with a null key are dropped, an all-null group sums to 0.

    A plain grouping: no subtotal or grand-total rows.
    """
    return (rows.where(F.col("sector").isNotNull() & F.col("year").isNotNull())
            .groupBy("sector", "year")
            .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(value)))


def top_emitters(installation_year_rows: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` largest installations per year by total tonnes.

    Ranked descending with ties broken by ascending installation_id, so ranks
    are never shared. The rank filter sits directly on the window, which lets
    Spark keep only the top rows of each year on both sides of the shuffle.
    """
    w = Window.partitionBy("year").orderBy(F.desc("total_emissions_tonnes"), F.asc("installation_id"))
    ranked = installation_year_rows.withColumn("rank_in_year", F.row_number().over(w))
    return ranked.where(F.col("rank_in_year") <= limit).select(
        "installation_id", "installation_name", "country_code", "sector", "year",
        "total_emissions_tonnes", F.col("rank_in_year").cast("long").alias("rank_in_year"),
    )


def installation_compliance(allowances_net_rows: DataFrame, emissions: DataFrame) -> DataFrame:
    """Per allowance row: allocated, surrendered, the installation-year's verified tonnes and the gap.

    Emissions are summed per installation-year before the join, so several
    activities never multiply an allowance; installations with no emissions
    that year count 0. Positive gap means a surplus.
    """
    totals = installation_year_totals(emissions).withColumnRenamed(
        "total_emissions_tonnes", "verified_tonnes")
    joined = allowances_net_rows.join(totals, ["installation_id", "year"], "left")
    verified = F.coalesce(F.col("verified_tonnes"), F.lit(0.0))
    return joined.select(
        "installation_id", "country_code", "sector", "year", "allocated_tonnes",
        "surrendered_tonnes", verified.alias("verified_tonnes"),
        (F.col("allocated_tonnes") - verified).alias("compliance_gap_tonnes"),
    )


def compliance_gap(allowances_net_rows: DataFrame, emissions: DataFrame) -> DataFrame:
    """Per (country_code, year) of the allowance holders: allocated, surrendered, verified and the gap.

    Emissions without an allowance row are left out, so verified tonnes can be
    lower than the country's total.
    """
    rows = installation_compliance(allowances_net_rows, emissions)
    sums = rows.groupBy("country_code", "year").agg(
        F.sum("allocated_tonnes").alias("allocated_tonnes"),
        F.sum("surrendered_tonnes").alias("surrendered_tonnes"),
        F.sum("verified_tonnes").alias("verified_tonnes"),
    )
    return sums.withColumn("compliance_gap_tonnes", F.col("allocated_tonnes") - F.col("verified_tonnes"))


def add_yoy(df: DataFrame, group: str | list[str], value: str, year_col: str = "year") -> DataFrame:
    """Add ``{value}_yoy_pct``: percent change from the previous row of the group, ordered by year.

    Null for a group's first row and for 0 to 0; a rise from 0 is +Infinity.
    """
    keys = [group] if isinstance(group, str) else list(group)
    prev = F.lag(value).over(Window.partitionBy(*keys).orderBy(year_col))
    return df.withColumn(f"{value}_yoy_pct", pct_change_signed(F.col(value), prev))


def installation_yoy(installation_year_rows: DataFrame) -> DataFrame:
    """Per (installation_id, year): total tonnes and percent change from the previous year present."""
    base = installation_year_rows.select("installation_id", "year", "total_emissions_tonnes")
    out = add_yoy(base, "installation_id", "total_emissions_tonnes")
    return out.withColumnRenamed("total_emissions_tonnes_yoy_pct", "total_yoy_pct")


def add_per_capita(df: DataFrame, value: str, population: str = "population", out: str | None = None) -> DataFrame:
    """Add ``value / population`` as ``out`` (default ``{value}_per_capita``); null for 0 or null population."""
    return df.withColumn(out or f"{value}_per_capita", safe_divide(F.col(value), F.col(population)))


def emissions_per_capita(country_rows: DataFrame) -> DataFrame:
    """Country-year totals with the per-person value."""
    base = country_rows.select("country_code", "year", "total_emissions_tonnes", "population")
    return add_per_capita(base, "total_emissions_tonnes")


def approx_installation_count(joined_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct emitting installations per (country_code, year).

    With ``rsd`` = 1% the estimate stays well within 5% of the exact count.
    """
    return joined_rows.groupBy("country_code", "year").agg(
        F.approx_count_distinct("installation_id", rsd).cast("double").alias("approx_installations"))
