"""Marts, year-over-year rules, ranking, trends, forecasts and anomaly scores on hand-made series."""

from __future__ import annotations

import math

import pytest

from carbonlake.operators import marts, reports, timeseries


def _country_rows(spark, series: dict[str, list[tuple[int, float]]]):
    rows = [(c, f"{c} land", 1_000_000, y, v) for c, pts in series.items() for y, v in pts]
    return spark.createDataFrame(rows, "country_code string, country_name string, population bigint, "
                                       "year int, total_emissions_tonnes double")


def _installation_years(spark, rows):
    return spark.createDataFrame(rows, "installation_id string, installation_name string, sector string, "
                                       "country_code string, country_name string, population bigint, year int, "
                                       "total_emissions_tonnes double")


GAPPY = [(2019, 100.0), (2021, 150.0), (2022, 0.0), (2023, 10.0)]


def test_country_change_skips_gaps_and_nulls_zero_base(spark):
    iy = _installation_years(spark, [("EU000001", "a", "s", "DE", "D", 0, y, v) for y, v in GAPPY])
    out = marts.country_emissions(iy).orderBy("year").collect()
    assert [r.yoy_pct_change for r in out] == [None, 50.0, -100.0, None]
    assert all(r.emissions_per_capita is None for r in out)  # population 0


def test_installation_change_is_infinite_from_zero(spark):
    df = spark.createDataFrame([("EU000001", y, v) for y, v in GAPPY],
                               "installation_id string, year int, total_emissions_tonnes double")
    out = marts.add_yoy(df, "installation_id", "total_emissions_tonnes").orderBy("year").collect()
    assert [r.total_emissions_tonnes_yoy_pct for r in out] == [None, 50.0, -100.0, math.inf]


def test_overview_change_needs_previous_calendar_year(spark):
    rows = _country_rows(spark, {"DE": GAPPY}).withColumn("installation_count", marts.F.lit(1).cast("long"))
    out = reports.overview_kpis(rows, 2019, 2021).collect()
    assert len(out) == 1 and out[0].year == 2021 and out[0].pct_change == 0.0
    assert out[0].total_mt == pytest.approx(150.0 / 1e6)
    assert reports.overview_kpis(rows, 2000, 2001).count() == 0


def test_compliance_gap_sums_before_joining(spark):
    net = spark.createDataFrame(
        [("a1", "EU000001", "DE", "s", 2020, 100.0, 90.0, 10.0), ("a2", "EU000002", "DE", "s", 2020, 50.0, 50.0, 0.0)],
        "allowance_id string, installation_id string, country_code string, sector string, year int, "
        "allocated_tonnes double, surrendered_tonnes double, net_position double")
    em = spark.createDataFrame(
        [("EU000001", 2020, "x", 30.0), ("EU000001", 2020, "y", 40.0), ("EU000003", 2020, "x", 999.0)],
        "installation_id string, year int, activity_type string, verified_tonnes double")
    (row,) = marts.compliance_gap(net, em).collect()
    assert (row.allocated_tonnes, row.verified_tonnes, row.compliance_gap_tonnes) == (150.0, 70.0, 80.0)


def test_top_emitters_break_ties_by_id(spark):
    rows = [(f"EU{i:06d}", "n", "s", "DE", "D", 1, 2020, 5.0) for i in range(101, 0, -1)]
    out = marts.top_emitters(_installation_years(spark, rows)).collect()
    assert len(out) == 100
    assert {r.installation_id for r in out} == {f"EU{i:06d}" for i in range(1, 101)}
    assert sorted(r.rank_in_year for r in out) == list(range(1, 101))


def test_trend_and_forecast_values(spark):
    rows = _country_rows(spark, {"XX": [(1, 10.0), (2, 8.0), (3, 7.0), (4, 3.0)]})
    (fit,) = timeseries.country_trend(rows).collect()
    assert fit.slope == pytest.approx(-2.2) and fit.stderr == pytest.approx(0.948683, abs=1e-6)
    fc = timeseries.emissions_forecast(rows, horizon_years=3).orderBy("year").collect()
    assert [r.forecast_tonnes for r in fc] == pytest.approx([1.5, 0.0, 0.0])
    assert [r.lower_band for r in fc] == [0.0, 0.0, 0.0]
    assert [r.upper_band for r in fc] == pytest.approx([3.359419, 1.929616, 0.320609], abs=1e-6)


def test_forecast_linear_series_and_history_minimum(spark):
    de = [(2015 + i, 100.0 + 10 * i) for i in range(5)]
    fr2 = [(2015, 100.0), (2016, 110.0)]
    out = timeseries.emissions_forecast(_country_rows(spark, {"DE": de}), horizon_years=3).orderBy("year").collect()
    assert len(out) == 3 and out[0].forecast_tonnes == pytest.approx(150.0, abs=1e-6)
    assert all(r.lower_band <= r.forecast_tonnes <= r.upper_band for r in out)
    assert timeseries.emissions_forecast(_country_rows(spark, {"FR": fr2})).count() == 0
    fr5 = [(2015 + i, 200.0 - 5 * i) for i in range(5)]
    both = timeseries.emissions_forecast(_country_rows(spark, {"DE": de, "FR": fr5}), horizon_years=2)
    assert both.count() == 4
    assert timeseries.emissions_forecast(_country_rows(spark, {"DE": de}), horizon_years=0).count() == 0


SPIKE = [100.0, 102.0, 101.0, 103.0, 102.0, 500.0, 105.0]
STEADY = [100.0, 101.0, 102.0, 103.0, 104.0, 105.0]


def _series(spark, values):
    return _country_rows(spark, {"DE": [(2015 + i, v) for i, v in enumerate(values)]})


def test_rolling_zscores(spark):
    z = {r.year: r.z_score for r in timeseries.country_zscores(_series(spark, SPIKE)).collect()}
    assert [z[y] for y in (2015, 2016, 2017)] == [None, None, None]
    assert [z[y] for y in (2018, 2019, 2020, 2021)] == pytest.approx(
        [0.697711, -1.149131, 228.639629, -0.930702], abs=1e-6)
    z = {r.year: r.z_score for r in timeseries.country_zscores(_series(spark, STEADY)).collect()}
    assert [z[y] for y in (2018, 2019, 2020)] == pytest.approx([-2.093591, -1.967541, -1.967854], abs=1e-6)


def test_anomaly_flags(spark):
    flagged = timeseries.flag_anomalies(timeseries.country_zscores(_series(spark, SPIKE)), threshold=2.0).collect()
    assert [r.year for r in flagged] == [2020] and flagged[0].severity == "critical"
    assert timeseries.emissions_anomalies(_series(spark, STEADY)).count() == 0
    assert timeseries.emissions_anomalies(_series(spark, [100.0, 100.0, 100.0, 100.0, 500.0])).count() == 0


def test_sector_rollup_drops_null_keys_and_sums_nulls_to_zero(spark):
    df = spark.createDataFrame([("a", 2020, None), ("a", 2020, None), (None, 2020, 5.0), ("b", 2020, 2.0)],
                               "sector string, year int, verified_tonnes double")
    out = {(r.sector, r.year): r.verified_tonnes for r in marts.sector_rollup(df).collect()}
    assert out == {("a", 2020): 0.0, ("b", 2020): 2.0}


def test_approx_count_within_five_percent(spark):
    rows = [("DE", 2020, f"EU{i:06d}") for i in range(3000)] * 2
    df = spark.createDataFrame(rows, "country_code string, year int, installation_id string")
    (r,) = marts.approx_installation_count(df).collect()
    assert abs(r.approx_installations - 3000) / 3000 < 0.05


def test_sector_totals_add_up_to_country_totals(spark, sf001):
    from carbonlake.plans.ledger import Ledger

    ledger = Ledger(spark, sf001)
    sectors = {}
    for r in ledger.sector_trends.collect():
        sectors[(r.country_code, r.year)] = sectors.get((r.country_code, r.year), 0.0) + r.total_emissions_tonnes
    countries = {(r.country_code, r.year): r.total_emissions_tonnes for r in ledger.country_emissions.collect()}
    assert sectors.keys() == countries.keys()
    assert all(sectors[k] == pytest.approx(countries[k]) for k in countries)


def test_compliance_rows_add_up_to_the_gap_mart(spark, sf001):
    from carbonlake.plans.ledger import Ledger

    ledger = Ledger(spark, sf001)
    sums = {}
    for r in ledger.installation_compliance.collect():
        a, v = sums.get((r.country_code, r.year), (0.0, 0.0))
        sums[(r.country_code, r.year)] = (a + r.allocated_tonnes, v + r.verified_tonnes)
    gap = {(r.country_code, r.year): (r.allocated_tonnes, r.verified_tonnes) for r in ledger.compliance_gap.collect()}
    assert sums.keys() == gap.keys()
    assert all(sums[k] == pytest.approx(gap[k]) for k in gap)


def test_approx_counts_track_exact_counts_on_real_tables(spark, sf001):
    from carbonlake.plans import marts as jobs

    exact = {(r.country_code, r.year): r.installation_count
             for r in jobs.run_country_emissions(spark, sf001).collect()}
    approx = {(r.country_code, r.year): r.approx_installations
              for r in jobs.run_approx_installation_count(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("job", ["country_emissions", "top_emitters", "emissions_anomalies"])
def test_marts_do_not_depend_on_partitioning(spark, odd_dir, job):
    from carbonlake.plans.ledger import Ledger

    def rows(partitions: str):
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            out = getattr(Ledger(spark, odd_dir), job).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
        rounded = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in out]
        return sorted(rounded, key=lambda r: tuple((v is None, str(v)) for v in r))

    assert rows("1") == rows("7")
