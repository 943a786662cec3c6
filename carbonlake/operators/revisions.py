"""How later news changed yearly emissions: late reports and corrections, and reclassified installations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.operators.cleaning import latest_report_order
from carbonlake.operators.marts import installation_year_totals
from carbonlake.operators.ordering import keep_greatest

REPORT = ["installation_id", "year", "activity_type"]


def emissions_vintages(typed_reports: DataFrame, installations: DataFrame, known_years: Sequence[int]) -> DataFrame:
    """Each country's yearly emissions as known at the end of every calendar year.

    ``typed_reports`` are valid emissions lines, ``known_years`` the calendar years in which lines landed. A report counts
    from the year it landed in until one that beats it lands, so each key is reduced to one line per landing year and then
    to the lines that beat all before them. Their amounts are summed by the span of years in which they counted, and only
    these few sums are repeated for every year of the span. ``revised_count`` counts reports whose amount differs from the
    one known a year before.
    """
    landed = keep_greatest(typed_reports.withColumn("since", F.year("landed_at")), [*REPORT, "since"], latest_report_order())
    by_landing = Window.partitionBy(*REPORT).orderBy("since")
    rank = landed.withColumn("rank", F.struct(*latest_report_order()))
    best = F.max("rank").over(by_landing.rowsBetween(Window.unboundedPreceding, 0))
    winners = rank.withColumn("wins", F.col("rank").eqNullSafe(best)).where("wins")
    spans = winners.select(
        "installation_id", "year", "since", "verified_tonnes", F.lead("since").over(by_landing).alias("until"),
        F.coalesce(F.lag("verified_tonnes").over(by_landing) != F.col("verified_tonnes"), F.lit(False)).alias("revised"))
    sums = [F.sum("tonnes").alias("tonnes"), F.sum("reports").alias("reports"), F.sum("revised").alias("revised")]
    span = ["year", "since", "until"]
    per_installation = spans.groupBy("installation_id", *span).agg(
        F.sum("verified_tonnes").alias("tonnes"), F.count("*").alias("reports"), F.count_if("revised").alias("revised"))
    per_country = (per_installation.join(installations.select("installation_id", "country_code"), "installation_id")
                   .groupBy("country_code", *span).agg(*sums))
    years = F.array(*map(F.lit, sorted(known_years))).cast("array<int>")
    counts = F.filter(years, lambda y: (y >= F.col("since")) & (F.col("until").isNull() | (y < F.col("until"))))
    known = per_country.withColumn("known_year", F.explode(counts)).withColumn(
        "revised", F.when(F.col("known_year") == F.col("since"), F.col("revised")).otherwise(0))
    return known.groupBy("country_code", "year", "known_year").agg(*sums).withColumnsRenamed(
        {"tonnes": "total_emissions_tonnes", "reports": "report_count", "revised": "revised_count"})


def reclassified_emissions(emissions: DataFrame, history: DataFrame) -> DataFrame:
    """Per country, sector and year: emissions by today's registry, and what later reclassification moved in and out.

    The entry of the time is an installation's last version from before the end of the reporting year, or its first.
    An installation's versions travel as one sorted array (at most one per registry extract), so they multiply no rows.
    """
    versions = history.groupBy("installation_id").agg(F.array_sort(F.collect_list(
        F.struct("valid_from", F.struct("country_code", "sector").alias("place")))).alias("versions"))
    year_end = F.make_timestamp(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    then = F.filter("versions", lambda v: v["valid_from"] < year_end)
    placed = installation_year_totals(emissions).join(versions, "installation_id").select(
        "year", F.col("total_emissions_tonnes").alias("tonnes"), F.element_at("versions", -1)["place"].alias("today"),
        F.coalesce(F.try_element_at(then, F.lit(-1)), F.col("versions")[0])["place"].alias("then"))
    moved = F.when(F.col("today") != F.col("then"), F.col("tonnes")).otherwise(0.0)
    none = F.lit(0.0)
    entries = placed.select("year", F.explode(F.array(
        F.struct(F.col("today").alias("place"), F.col("tonnes").alias("total"), moved.alias("moved_in"), none.alias("moved_out")),
        F.struct(F.col("then").alias("place"), none.alias("total"), none.alias("moved_in"), moved.alias("moved_out")))).alias("entry"))
    return entries.groupBy("entry.place.country_code", "entry.place.sector", "year").agg(
        F.sum("entry.total").alias("total_emissions_tonnes"), F.sum("entry.moved_in").alias("moved_in_tonnes"),
        F.sum("entry.moved_out").alias("moved_out_tonnes"))
