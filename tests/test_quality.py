"""Quality checks on rows made up to break each rule, beside rows that just keep it."""

from __future__ import annotations

from pyspark.sql import functions as F

from carbonlake.operators import quality
from carbonlake.plans.ledger import Ledger
from tests.landed import emission, lines


def test_nulls_are_counted_per_column(spark):
    tables = {}
    for number, (table, columns) in enumerate(quality.NOT_NULL_TARGETS.items()):
        schema = ", ".join(f"{c} string" for c in columns)
        tables[table] = spark.createDataFrame(
            [("x",) * len(columns)] + [(None,) * len(columns)] * (number % 3), schema)
    got = {(r.table_name, r.column_name): (r.failures, r.passed) for r in quality.check_not_null(tables).collect()}
    assert got == {(table, c): (number % 3, number % 3 == 0)
                   for number, (table, columns) in enumerate(quality.NOT_NULL_TARGETS.items()) for c in columns}


def test_repeated_values_are_listed(spark):
    tables = {}
    for table, column in quality.UNIQUE_TARGETS:
        tables[table] = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,)], f"{column} string")
    got = sorted(tuple(r) for r in quality.check_unique(tables).collect())
    assert got == sorted((table, column, "a", 2) for table, column in quality.UNIQUE_TARGETS)


def test_values_outside_their_bounds_are_listed(spark):
    known = quality.ACCEPTED_COUNTRY_CODES[0]
    countries = spark.createDataFrame([(known,), ("ZZ",), ("ZZ",), (None,)], "country_code string")
    assert [tuple(r) for r in quality.check_accepted_values(countries).collect()] == [("ZZ", 2)]

    amounts = {"zero": 0.0, "most": 1e8, "below": -0.5, "above": 1e8 + 1, "none": None}
    emissions = spark.createDataFrame(list(amounts.items()), "emission_id string, verified_tonnes double")
    assert {r.emission_id for r in quality.check_value_range(emissions).collect()} == {"below", "above"}
    assert {r.emission_id for r in quality.check_non_negative(emissions).collect()} == {"below"}

    years = spark.createDataFrame([(str(y), y) for y in (2004, 2005, 2026, 2027)], "emission_id string, year int")
    assert {r.year for r in quality.check_year_range(years, "2025-07-01").collect()} == {2004, 2027}


def test_emissions_without_an_installation_are_listed(spark):
    emissions = spark.createDataFrame([("a",), ("b",), ("b",)], "installation_id string")
    known = emissions.where(F.col("installation_id") == "a")
    assert [r[0] for r in quality.check_orphans(emissions, known).collect()] == ["b", "b"]


def test_stored_tables_are_reused_until_other_lines_land(spark, tmp_path):
    root = str(tmp_path / "landing")
    lines(spark, "emissions", [emission(year="2019")]).write.parquet(f"{root}/emissions.parquet")
    first, second = (Ledger(spark, root, reuse={"emissions"}).emissions for _ in range(2))
    assert first.inputFiles() == second.inputFiles()
    lines(spark, "emissions", [emission(year="2020", source_file="landing/f1.csv")]).write.mode("append").parquet(f"{root}/emissions.parquet")
    third = Ledger(spark, root, reuse={"emissions"}).emissions
    assert (first.count(), third.count()) == (1, 2)
