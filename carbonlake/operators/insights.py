"""What moved emissions, which reports are missing, and which installations owe allowances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.functions import parse_number, truncate_year
from carbonlake.operators.marts import installation_year_totals

# A balance this little below zero is rounding, not a shortfall.
ROUNDING_TONNES = 0.01


def emissions_drivers(installation_year_rows: DataFrame) -> DataFrame:
    """Per country and year, the change from its previous year with emissions, split by what installations did.

    ``started_tonnes`` sums installations without a row in the previous year, ``stopped_tonnes`` those with a row only there;
    the others rose or fell. Parts add up to ``change_tonnes``, and those of falls are negative. ``largest_driver`` has the
    largest absolute change, on ties the smallest id.

    Every installation-year counts once for its own year and once for the country's next one, so an installation's two years
    meet by grouping, and a country's years are looked up in a table with one row per country and year.
    """
    rows = installation_year_rows.select("country_code", "year", "installation_id", F.col("total_emissions_tonnes").alias("tonnes"))
    by_year = Window.partitionBy("country_code").orderBy("year")
    years = rows.select("country_code", "year").distinct().withColumns(
        {"previous_year": F.lag("year").over(by_year), "next_year": F.lead("year").over(by_year)})
    entries = rows.join(years, ["country_code", "year"]).select("country_code", "installation_id", F.explode(F.array(
        F.struct("year", "previous_year", F.col("tonnes").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct(F.col("next_year").alias("year"), F.col("year").alias("previous_year"), F.lit(None).cast("double").alias("now"),
                 F.col("tonnes").alias("before")))).alias("entry")).select("country_code", "installation_id", "entry.*")
    pairs = entries.where("year is not null and previous_year is not null").groupBy(
        "country_code", "year", "previous_year", "installation_id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    changes = pairs.withColumn("change", F.coalesce("now", F.lit(0.0)) - F.coalesce("before", F.lit(0.0)))

    def part(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("change")).otherwise(0.0))

    both = F.col("now").isNotNull() & F.col("before").isNotNull()
    return changes.groupBy("country_code", "year", "previous_year").agg(
        F.sum("change").alias("change_tonnes"), part(F.col("before").isNull()).alias("started_tonnes"),
        part(F.col("now").isNull()).alias("stopped_tonnes"), part(both & (F.col("change") > 0)).alias("increase_tonnes"),
        part(both & (F.col("change") < 0)).alias("decrease_tonnes"),
        F.min(F.struct(-F.abs("change"), "installation_id"))["installation_id"].alias("largest_driver"))


def surrender_shortfall(allowances: DataFrame, emissions: DataFrame, installations: DataFrame) -> DataFrame:
    """Every registered installation's surrendered allowances against its verified emissions, carried over the years.

    ``balance_tonnes`` sums surrendered minus verified up to the year. A row below zero is short, and ``short_since`` is the first
    year of its unbroken run of short rows; years without a row break none.
    """
    key = ["installation_id", "year"]
    both = allowances.groupBy(*key).agg(F.sum("surrendered_tonnes").alias("surrendered")).join(
        installation_year_totals(emissions), key, "full")
    years = both.join(installations.select("installation_id", "country_code"), "installation_id").select(
        "installation_id", "country_code", "year", F.coalesce("surrendered", F.lit(0.0)).alias("surrendered_tonnes"),
        F.coalesce("total_emissions_tonnes", F.lit(0.0)).alias("verified_tonnes"))
    so_far = Window.partitionBy("installation_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    balances = years.withColumn("balance_tonnes", F.sum(F.col("surrendered_tonnes") - F.col("verified_tonnes")).over(so_far))
    short = F.col("balance_tonnes") < -ROUNDING_TONNES
    runs = balances.withColumn("last_level", F.max(F.when(~short, F.col("year"))).over(so_far))
    first = F.min(F.when(short, F.col("year"))).over(Window.partitionBy("installation_id", "last_level"))
    return runs.withColumn("short_since", F.when(short, first)).drop("last_level")


def missing_reports(emissions: DataFrame, flagged_lines: DataFrame, installations: DataFrame) -> DataFrame:
    """Years without a report between two years with one of the same installation and activity, with an estimate and a cause.

    The estimate lies on the straight line between the two reports. ``cause`` is ``respelled`` if the installation reported an
    activity that year that differs only in case or outer spaces, else ``rejected`` if a landed line for that very report fails
    its contract, else ``not landed``. ``flagged_lines`` are the landed lines with their ``failed_rules``.
    """
    stream = ["installation_id", "activity_type"]
    by_year = Window.partitionBy(*stream).orderBy("year")
    gaps = emissions.select(*stream, "year", "verified_tonnes", F.lead("year").over(by_year).alias("next_year"),
                            F.lead("verified_tonnes").over(by_year).alias("next_tonnes")).where("next_year > year + 1")
    share = (F.col("missing") - F.col("year")) / (F.col("next_year") - F.col("year"))
    missing = gaps.withColumn("missing", F.explode(F.sequence(F.col("year") + 1, F.col("next_year") - 1))).select(
        *stream, F.col("missing").alias("year"),
        (F.col("verified_tonnes") + (F.col("next_tonnes") - F.col("verified_tonnes")) * share).alias("estimated_tonnes"))

    def spelling(activity: str) -> Column:
        return F.lower(F.trim(F.col(activity)))

    reported = emissions.select("installation_id", "year", spelling("activity_type").alias("spelling")).distinct().withColumn("respelled", F.lit(True))
    rejected = (flagged_lines.where(F.size("failed_rules") > 0).select(*stream, truncate_year(parse_number("year")).alias("year"))
                .where("year is not null").distinct().withColumn("rejected", F.lit(True)))
    cause = F.when(F.col("respelled"), "respelled").when(F.col("rejected"), "rejected").otherwise("not landed")
    return (missing.withColumn("spelling", spelling("activity_type"))
            .join(reported, ["installation_id", "year", "spelling"], "left").join(rejected, [*stream, "year"], "left")
            .join(installations.select("installation_id", "country_code"), "installation_id", "left")
            .select(*stream, "year", "country_code", "estimated_tonnes", cause.alias("cause")))
