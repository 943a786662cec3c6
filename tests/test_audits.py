"""Lines followed through a load, yearly totals at past dates, reclassified emissions and tested forecasts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carbonlake.operators import loading, reconciliation, revisions, timeseries
from carbonlake.operators.history import snapshot_installations
from carbonlake.operators.quarantine import dead_letter_rows
from carbonlake.operators.validation import FLAGGERS, failing_lines
from tests.landed import T0, emission, installation, lines


def _totals(spark, rows):
    return spark.createDataFrame(rows, "country_code string, year int, total_emissions_tonnes double")


def test_backtest_of_five_years(spark):
    series = [("DE", 2010 + i, t) for i, t in enumerate((100.0, 110.0, 120.0, 130.0, 150.0))]
    (row,) = timeseries.forecast_backtest(_totals(spark, series)).collect()
    assert (row.country_code, row.horizon, row.comparisons, row.in_band) == ("DE", 1, 1, 0)
    assert row.mean_abs_error_tonnes == pytest.approx(10)


def test_backtest_skips_gaps_and_never_looks_ahead(spark):
    # The fifth row is two years after the fourth; the sixth differs between the countries.
    years = (2010, 2011, 2012, 2013, 2015, 2016)
    rows = [(c, y, v) for c, last in (("DE", 1.0), ("FR", 900.0)) for y, v in zip(years, (10.0, 20.0, 25.0, 40.0, 55.0, last))]
    got = {(r.country_code, r.horizon): r for r in timeseries.forecast_backtest(_totals(spark, rows)).collect()}
    assert sorted(h for c, h in got if c == "DE") == [1, 2, 3]
    assert got["DE", 2].mean_abs_error_tonnes == got["FR", 2].mean_abs_error_tonnes
    assert [got["DE", h].comparisons for h in (1, 2, 3)] == [1, 1, 1]


def test_every_line_has_one_fate(spark):
    late = dict(source_file="landing/late.csv", landed_at=T0 + dt.timedelta(days=1))
    landed = lines(spark, "emissions", [
        emission(line_no=2), emission(line_no=2), emission(line_no=3, tonnes="-1"), emission(line_no=4, activity="gas"),
        emission(line_no=2, **late), emission(line_no=3, year="", **late),
        emission(line_no=2, tonnes="x", source_file="landing/bad.csv")])
    flagged = FLAGGERS["emissions"](landed)
    rows = reconciliation.reconcile_tables({"emissions": flagged}, {"emissions": loading.LATEST["emissions"](landed, flagged)}).collect()
    counts = {r.source_file: (r.deliveries, r.lines, r.rejected, r.loaded, r.superseded) for r in rows}
    assert counts == {"landing/f0.csv": (4, 3, 1, 1, 1), "landing/late.csv": (2, 2, 1, 1, 0), "landing/bad.csv": (1, 1, 1, 0, 0)}


def test_rejected_values_come_back_as_they_landed(spark):
    landed = lines(spark, "emissions", [emission(tonnes=' -1,5 "x"\n', activity=None, year=""), emission(activity="")])
    stored = dead_letter_rows(failing_lines(FLAGGERS["emissions"](landed)), "emissions", "2025-01-01")
    got = {(r.line_no, r.rule): (r.column_name, r.value) for r in reconciliation.rejected_values(stored).collect()}
    assert got == {
        (2, "activity_type_not_null"): ("activity_type", None), (2, "year_range"): ("year", ""),
        (2, "verified_tonnes_non_negative"): ("verified_tonnes", ' -1,5 "x"\n'), (3, "activity_type_not_null"): ("activity_type", "")}


def test_vintages_equal_the_tables_of_past_years(spark):
    # Made-up reports of a few keys, so that they correct one another often.
    pick = random.Random(5)
    reports = [emission(iid=f"EU00000{pick.randint(1, 3)}", year=str(pick.choice((2018, 2019))), tonnes=str(pick.randint(1, 4)),
                        date=pick.choice((None, "2020-03-31", "2021-03-31", "2022-03-31")), source_file=f"landing/{i}.csv", line_no=2,
                        landed_at=dt.datetime(pick.randint(2019, 2023), 5, 1 + i % 28)) for i in range(60)]
    landed = lines(spark, "emissions", reports)
    registry = loading.latest_installations(lines(spark, "installations", [installation("EU000001"), installation("EU000002", cc="FR")]))
    rows = revisions.emissions_vintages(loading.typed_emissions(landed), registry, range(2019, 2024)).collect()
    got = {(r.country_code, r.year, r.known_year): (r.total_emissions_tonnes, r.report_count, r.revised_count) for r in rows}

    def order(r):
        return r["reporting_date"] is None, r["reporting_date"] or "", r["landed_at"], r["source_file"]

    want, before = {}, {}
    for known in range(2019, 2024):
        best = {}
        for r in sorted((r for r in reports if r["landed_at"].year <= known), key=order):
            best[r["installation_id"], int(r["year"])] = float(r["verified_tonnes"])
        for (iid, year), tonnes in best.items():
            if country := {"EU000001": "DE", "EU000002": "FR"}.get(iid):
                total, n, revised = want.get((country, year, known), (0.0, 0, 0))
                want[country, year, known] = total + tonnes, n + 1, revised + (before.get((iid, year), tonnes) != tonnes)
        before = best
    assert got == want


def test_reclassified_emissions_balance(spark):
    extracts = [
        [installation("EU000001"), installation("EU000002", name="Old"), installation("EU000003", sector="Steel")],
        [installation("EU000001", cc="FR"), installation("EU000002", name="New"), installation("EU000003", sector="Power")],
    ]
    landed = [dict(r, line_no=i + 2, source_file=f"landing/{y}.csv", landed_at=dt.datetime(y, 2, 1))
              for y, rows in zip((2015, 2019), extracts) for i, r in enumerate(rows)]
    history = snapshot_installations(lines(spark, "installations", landed))
    emissions = loading.load_emissions(lines(spark, "emissions", [
        emission(f"EU00000{i}", year=str(y), tonnes=str(10 ** i)) for i in (1, 2, 3) for y in (2010, 2018, 2019)]), "2025-01-01")
    got = {(r.country_code, r.sector, r.year): (r.total_emissions_tonnes, r.moved_in_tonnes, r.moved_out_tonnes)
           for r in revisions.reclassified_emissions(emissions, history).collect()}
    for year in (2010, 2018):
        assert got["FR", "Power", year] == (10, 10, 0)
        assert got["DE", "Power", year] == (1100, 1000, 10)
        assert got["DE", "Steel", year] == (0, 0, 1000)
    assert {k: v for k, v in got.items() if k[2] == 2019} == {("FR", "Power", 2019): (10, 0, 0), ("DE", "Power", 2019): (1100, 0, 0)}
