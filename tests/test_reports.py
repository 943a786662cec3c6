"""Report filters against brute-force Python over small hand-made marts."""

from __future__ import annotations

import itertools

import pytest

from carbonlake.operators import reports

SECTOR_ROWS = [(s, c, y, float(10 * i + 1), i % 3 + 1)
               for i, (s, c, y) in enumerate(itertools.product(["Cement", "Lime", "Steel "], ["DE", "FR", "PL"],
                                                               [2019, 2020, 2021, 2022]))]


@pytest.fixture(scope="module")
def sector_rows(spark):
    return spark.createDataFrame(SECTOR_ROWS, "sector string, country_code string, year int, "
                                              "total_emissions_tonnes double, installation_count bigint")


@pytest.mark.parametrize("yr_min,yr_max,countries,sectors", [
    (None, None, [], []), (2020, 2021, ["DE"], []), (2019, 2022, [], ["Steel "]), (2021, 2021, ["FR", "PL"], ["Lime"]),
    (2030, 2031, [], []), (None, None, ["XX"], []),
])
def test_sector_series_filters(spark, sector_rows, yr_min, yr_max, countries, sectors):
    got = {(r.sector, r.year): (r.total_emissions_tonnes, r.installation_count) for r in
           reports.sector_series(sector_rows, yr_min, yr_max, countries, sectors).collect()}
    want: dict = {}
    for s, c, y, t, n in SECTOR_ROWS:
        if (yr_min is None or y >= yr_min) and (yr_max is None or y <= yr_max) \
                and (not countries or c in countries) and (not sectors or s in sectors):
            a, b = want.get((s, y), (0.0, 0))
            want[(s, y)] = (a + t, b + n)
    assert got == want


def test_compliance_slice_extent_over_output_rows(spark):
    rows = [("DE", 2019, 100.0, 300.0, 50.0, 50.0), ("DE", 2020, 500.0, 90.0, 10.0, 490.0),
            ("FR", 2020, 900.0, 10.0, 1.0, 899.0)]
    gap = spark.createDataFrame(rows, "country_code string, year int, allocated_tonnes double, "
                                      "surrendered_tonnes double, verified_tonnes double, compliance_gap_tonnes double")
    out = reports.compliance_slice(gap, 2019, 2020, ["DE"]).collect()
    assert sorted((r.year, r.parity_extent) for r in out) == [(2019, 500.0), (2020, 500.0)]
    assert reports.compliance_slice(gap, 2030, 2031).count() == 0


def test_top_emitters_for_a_year_and_the_latest(spark):
    rows = [(f"EU{i:06d}", "n", "DE", "s", y, float(100 - i), i) for y in (2020, 2021) for i in range(1, 31)]
    top = spark.createDataFrame(rows, "installation_id string, installation_name string, country_code string, "
                                      "sector string, year int, total_emissions_tonnes double, rank_in_year bigint")
    assert reports.top_emitters_for_year(top, 2020).count() == 20
    assert {r.year for r in reports.top_emitters_for_year(top).collect()} == {2021}
    assert reports.top_emitters_for_year(top, 1999).count() == 0


def test_country_outlook_unknown_country_is_empty(spark):
    country = spark.createDataFrame([("DE", 2020, 1.0)], "country_code string, year int, total_emissions_tonnes double")
    fc = spark.createDataFrame([], "country_code string, year int, forecast_tonnes double, lower_band double, "
                                   "upper_band double, model string")
    an = spark.createDataFrame([], "country_code string, year int, total_emissions_tonnes double, yoy_pct double, "
                                   "z_score double, severity string")
    assert reports.country_outlook(country, fc, an, "XX").count() == 0
    assert [r.series for r in reports.country_outlook(country, fc, an).collect()] == ["actual"]
