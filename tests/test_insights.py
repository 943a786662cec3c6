"""Drivers of change, allowance shortfalls and missing reports on small made-up tables."""

from __future__ import annotations

import pytest

from carbonlake.operators import insights, loading
from carbonlake.operators.validation import FLAGGERS
from tests.landed import allowance, emission, installation, lines


def _registry(spark, *ids):
    return loading.latest_installations(lines(spark, "installations", [installation(i) for i in ids]))


def test_drivers_split_a_change(spark):
    rows = [("DE", "A", 2010, 100.0), ("DE", "B", 2010, 50.0), ("DE", "A", 2013, 80.0), ("DE", "C", 2013, 30.0),
            ("DE", "C", 2014, 30.0), ("DE", "A", 2014, 80.0), ("DE", "D", 2014, 0.0), ("FR", "E", 2013, 1.0)]
    table = spark.createDataFrame(rows, "country_code string, installation_id string, year int, total_emissions_tonnes double")
    got = [tuple(r) for r in insights.emissions_drivers(table).orderBy("year").collect()]
    assert got == [("DE", 2013, 2010, -40, 30, -50, 0, -20, "B"), ("DE", 2014, 2013, 0, 0, 0, 0, 0, "A")]


def test_shortfall_runs_pass_over_years_without_rows(spark):
    surrendered = {2010: 5, 2012: 13, 2013: 3, 2014: 6}
    verified = {2010: 10, 2012: 10, 2014: 10}
    allowances = loading.load_allowances(lines(spark, "allowances", [
        allowance("EU000001", str(y), surrendered=str(t)) for y, t in surrendered.items()] + [allowance("EU000009")]), "2025-01-01")
    emissions = loading.load_emissions(lines(spark, "emissions", [emission("EU000001", str(y), tonnes=str(t)) for y, t in verified.items()]), "2025-01-01")
    rows = insights.surrender_shortfall(allowances, emissions, _registry(spark, "EU000001", "EU000002")).orderBy("year").collect()
    assert [(r.year, r.balance_tonnes, r.short_since) for r in rows] == [
        (2010, -5, 2010), (2012, -2, 2010), (2013, 1, None), (2014, -3, 2014)]


def test_missing_reports_are_estimated_and_explained(spark):
    landed = lines(spark, "emissions", [
        emission(year="2010", tonnes="100"), emission(year="2014", tonnes="180"),
        emission(year="2011", activity=" Combustion"), emission(year="2012.0", tonnes="-1"),
        emission(year="2011", tonnes="-1"), emission(year="2013", activity="COMBUSTION ", tonnes="-1")])
    flagged = FLAGGERS["emissions"](landed)
    emissions = loading.load_emissions(landed, "2025-01-01", flagged)
    rows = insights.missing_reports(emissions, flagged, _registry(spark, "EU000002")).orderBy("year").collect()
    assert [(r.year, r.estimated_tonnes, r.cause) for r in rows] == [
        (2011, pytest.approx(120), "respelled"), (2012, pytest.approx(140), "rejected"), (2013, pytest.approx(160), "not landed")]
    assert {r.country_code for r in rows} == {None}
