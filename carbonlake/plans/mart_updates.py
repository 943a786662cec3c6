"""Keeping the four marts up to date with newly landed lines, without a full rebuild.

``mart/maintained`` is a series of versions, each published whole. A version holds the four marts and the
installation registry as they stand, and only what was new to it of the tables that grow: registry lines,
winning reports, installation-year totals and allowances. An update works from keys to the rows that depend
on them:

* new lines are reduced to one per key and compared with the stored winners of the same installation-years;
* installation-years with a new winner are summed again, the others keep their totals;
* a country and year is rebuilt if such an installation-year lies in it, or if one of its installations was
  registered, renamed or moved; the hundred largest emitters are ranked again for years with such a place.

Lines can arrive in any order and division. Lines that change no winner write nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.operators import loading, marts
from carbonlake.operators.ordering import keep_greatest
from carbonlake.plans.refresh import MART_NAMES
from carbonlake.plans.workspace import shared_dir, warehouse_for, written_once
from carbonlake.schemas import LANDED_SCHEMAS
from carbonlake.sources.landing import distinct_lines, read_country_codes, read_source
from carbonlake.sources.warehouse import Warehouse

TABLE = ("mart", "maintained")

INSTALLATION_YEAR = ["installation_id", "year"]
PLACE = ["country_code", "year"]

_POSITION = "source_file string, line_no bigint, landed_at timestamp"
# Parts that grow: each version holds only the rows that were new to it.
GROWING = {
    "registry_lines": LANDED_SCHEMAS["installations"],
    "reports": f"installation_id string, year int, activity_type string, verified_tonnes double, reporting_date string, {_POSITION}",
    "allowances": f"installation_id string, year int, allocated_tonnes double, surrendered_tonnes double, {_POSITION}",
    "totals": "installation_id string, year int, total_emissions_tonnes double, version int",
}


def _grown(warehouse: Warehouse, part: str) -> DataFrame:
    """A growing part's rows of all versions."""
    paths = [f"{version}/{part}" for version in warehouse.version_paths(*TABLE)]
    if not paths:
        return warehouse.spark.createDataFrame([], GROWING[part])
    return warehouse.spark.read.schema(GROWING[part]).parquet(*paths)


def _in_years(rows: DataFrame, years: Sequence[int]) -> DataFrame:
    return rows.where(F.col("year").isin(*years))


def _years(rows: DataFrame) -> list[int]:
    """The years in ``rows``: at most as many as the contracts accept."""
    return [r.year for r in rows.select("year").distinct().collect()]


def _winners(new: DataFrame, stored: DataFrame, latest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The winning rows of all installation-years in ``new``; ``is_new`` marks those that are not stored yet."""
    new = written_once(latest(new))
    before = _in_years(stored, _years(new)).join(new.select(INSTALLATION_YEAR).distinct(), INSTALLATION_YEAR, "left_semi")
    # The flag is the last column compared, so a stored line wins over a second delivery of itself.
    both = before.withColumn("was_stored", F.lit(True)).unionByName(new.withColumn("was_stored", F.lit(False)))
    return written_once(latest(both).withColumn("is_new", ~F.col("was_stored")).drop("was_stored"))


def _registry(new_lines: DataFrame, stored_lines: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines not stored yet, the registry with them, and the ids whose name, country or sector differs from before.

    An id listed twice in one file is invalid, so ids are judged on all their lines, not only on new ones.
    """
    line = ["source_file", "line_no"]
    new_lines = distinct_lines(new_lines.where("installation_id is not null")).join(
        stored_lines.select(line), line, "left_anti").select(new_lines.columns).checkpoint()
    ids = new_lines.select("installation_id").distinct()
    listed = loading.latest_installations(stored_lines.join(ids, "installation_id", "left_semi").unionByName(new_lines))
    registry = (before.join(ids, "installation_id", "left_anti")
                .unionByName(listed.drop(*loading.LANDING_POSITION)).checkpoint())
    attributes = ["name", "country_code", "sector"]
    differs = ~F.struct(*[f"a.{c}" for c in attributes]).eqNullSafe(F.struct(*[f"b.{c}" for c in attributes]))
    changed = (ids.join(before.alias("b"), "installation_id", "left").join(registry.alias("a"), "installation_id", "left")
               .where(differs).select("installation_id").checkpoint())
    return new_lines, registry, changed


def stored_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """One of the maintained marts as of the last update."""
    return warehouse.read(*TABLE, part=name)


def update_marts(spark: SparkSession, warehouse: Warehouse, lines: dict[str, DataFrame], countries: DataFrame) -> bool:
    """Bring the maintained marts up to date with landed ``lines``; returns whether anything changed.

    ``lines`` holds landing tables by name; tables without news can be left out. ``countries`` is the
    country lookup, the same for all updates. The first update builds the marts.
    """
    shared_dir(spark)
    version = len(warehouse.version_paths(*TABLE))
    lines = {name: lines.get(name, spark.createDataFrame([], schema)) for name, schema in LANDED_SCHEMAS.items()}
    stored = {part: _grown(warehouse, part) for part in GROWING}
    registered = "installation_id string, name string, country_code string, sector string, latitude double, longitude double"
    before = warehouse.read(*TABLE, part="registry") if version else spark.createDataFrame([], registered)

    new_lines, registry, changed = _registry(lines["installations"], stored["registry_lines"], before)
    reports = _winners(loading.typed_emissions(lines["emissions"]), stored["reports"], loading.latest_emissions)
    allowances = _winners(loading.typed_allowances(lines["allowances"]), stored["allowances"], loading.latest_allowances)
    new_reports, new_allowances = (rows.where("is_new").drop("is_new") for rows in (reports, allowances))

    to_sum = new_reports.select(INSTALLATION_YEAR).distinct()
    totals = written_once(marts.installation_year_totals(reports.join(to_sum, INSTALLATION_YEAR, "left_semi"))
                          .withColumn("version", F.lit(version)))
    touched = totals.select(INSTALLATION_YEAR).unionByName(new_allowances.select(INSTALLATION_YEAR))
    for part in ("totals", "allowances"):
        touched = touched.unionByName(stored[part].join(changed, "installation_id", "left_semi").select(INSTALLATION_YEAR))
    located = before.unionByName(registry).select("installation_id", "country_code").distinct()
    places = touched.distinct().join(located, "installation_id").select(PLACE).distinct().checkpoint()
    if version and places.isEmpty() and all(rows.isEmpty() for rows in (new_lines, new_reports, new_allowances)):
        return False

    years = _years(places)
    totals_now = keep_greatest(_in_years(stored["totals"].unionByName(totals), years), INSTALLATION_YEAR, [F.col("version")])
    allowances_now = loading.latest_allowances(_in_years(stored["allowances"].unionByName(new_allowances), years))
    rebuilt = _rebuilt(totals_now.withColumnRenamed("total_emissions_tonnes", "verified_tonnes"), allowances_now,
                       registry, countries, places)
    if version:
        for name, rows in rebuilt.items():
            kept = stored_mart(warehouse, name)
            kept = (kept.where(~F.col("year").isin(*years)) if name == "mart_top_emitters"
                    else kept.join(places, PLACE, "left_anti"))
            rebuilt[name] = kept.unionByName(rows)
    country = "mart_country_emissions"
    rebuilt[country] = marts.with_yoy_change(rebuilt[country])
    grown = {"registry_lines": new_lines, "reports": new_reports, "allowances": new_allowances, "totals": totals}
    # Sorted by year, so that a reader of some years skips the other pages of each file.
    grown = {part: rows.select(stored[part].columns).sortWithinPartitions("year") if "year" in rows.columns else rows
             for part, rows in grown.items()}
    warehouse.replace_together({**rebuilt, "registry": registry, **grown}, *TABLE)
    return True


def _rebuilt(totals: DataFrame, allowances: DataFrame, registry: DataFrame, countries: DataFrame,
             places: DataFrame) -> dict[str, DataFrame]:
    """The mart rows of some places (country and year) and the largest emitters of their years."""
    rows = written_once(marts.installation_years(totals, registry, countries))
    here = rows.join(places, PLACE, "left_semi")
    net = marts.allowances_net(allowances, registry).join(places, PLACE, "left_semi")
    return dict(zip(MART_NAMES, (marts.country_emissions(here), marts.sector_trends(here), marts.top_emitters(rows),
                                 marts.compliance_gap(net, totals))))


def mart_rows(warehouse: Warehouse) -> DataFrame:
    """All maintained marts in one table: ``mart`` and the columns they share, null where a mart lacks one."""
    tagged = [stored_mart(warehouse, name).withColumnsRenamed({"total_emissions_tonnes": "emissions_tonnes",
                                                               "verified_tonnes": "emissions_tonnes"})
              .withColumn("mart", F.lit(name)) for name in MART_NAMES]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    return both.select("mart", "country_code", "sector", "installation_id", "year", "emissions_tonnes", "installation_count",
                       "yoy_pct_change", "rank_in_year", "allocated_tonnes", "surrendered_tonnes")


def replay_landings(spark: SparkSession, root: str, warehouse: Warehouse, first_until: int = 2024) -> None:
    """Build the maintained marts from the lines landed before the year ``first_until``, then update them year by year."""
    tables = {name: read_source(spark, root, name) for name in LANDED_SCHEMAS}
    countries = read_country_codes(spark, root)
    landed = reduce(DataFrame.unionAll, [df.select(F.year("landed_at").alias("year")) for df in tables.values()])
    later = sorted(_years(landed.where(F.col("year") >= first_until)))
    for start, end in [(1, first_until), *((y, y + 1) for y in later)]:
        span = (F.col("landed_at") >= F.make_timestamp(*map(F.lit, (start, 1, 1, 0, 0, 0)))) & (
            F.col("landed_at") < F.make_timestamp(*map(F.lit, (end, 1, 1, 0, 0, 0))))
        update_marts(spark, warehouse, {name: df.where(span) for name, df in tables.items()}, countries)


def run_update_marts(spark: SparkSession, root: str) -> DataFrame:
    """Keep the four marts up to date while lines land year by year, and return their rows."""
    warehouse = warehouse_for(spark, root)
    replay_landings(spark, root, warehouse)
    return mart_rows(warehouse)
