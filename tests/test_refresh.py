"""The whole refresh over the smallest test tables: stored tables round-trip to the derived ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from carbonlake.plans import refresh
from carbonlake.plans.ledger import Ledger
from carbonlake.schemas import COUNTRY_CODES_SCHEMA
from carbonlake.sources.warehouse import Warehouse
from tests.landed import allowance, emission, installation, lines


@pytest.fixture(scope="module")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_refresh_stores_what_the_jobs_derive(spark, sf0001, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    counts = {r.name: r.row_count for r in refresh.refresh_all(spark, sf0001, wh).collect()}
    ledger = Ledger(spark, sf0001)
    for table in ("installations", "emissions", "allowances"):
        assert counts[table] == ledger.loaded(table).count()
        assert _rows(wh.read("raw", table)) == _rows(ledger.loaded(table))
    marts = {"mart_country_emissions": ledger.country_emissions, "mart_sector_trends": ledger.sector_trends,
             "mart_top_emitters": ledger.top_emitters, "mart_compliance_gap": ledger.compliance_gap}
    for name, df in marts.items():
        assert _rows(wh.read("mart", name)) == _rows(df)
    gate_passed = "forecast" in counts
    summary = refresh.quality.quality_summary(refresh.stored_quality_tables(wh), ledger.as_of)
    assert gate_passed == (summary.where(~F.col("passed")).count() == 0)
    published = {r.table_name: r.row_count for r in refresh.publish_forecast(spark, wh).collect()}
    assert published["mart_emissions_forecast"] == ledger.emissions_forecast.count()
    assert published["mart_emissions_anomalies"] == ledger.emissions_anomalies.count()
    stored = wh.read("mart", "emissions_outlook", part="mart_emissions_forecast")
    assert stored.where(F.col("_source_file") != "forecast_task").count() == 0
    again = {r.name: r.row_count for r in refresh.refresh_all(spark, sf0001, wh).collect()}
    assert again == counts


def test_failed_gate_is_reported(spark, sf0001, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    counts = {r.name for r in refresh.refresh_all(spark, sf0001, wh).collect()}
    stored = wh.read("mart", "quality_summary")
    assert stored.count() == 36
    failed = stored.where(~F.col("passed")).count()
    assert ("forecast" in counts) == (failed == 0)
    if failed:
        with pytest.raises(refresh.QualityGateFailed) as err:
            refresh.refresh_all(spark, sf0001, wh, raise_on_failure=True)
        assert len(err.value.failed) == failed


def test_clean_tables_pass_the_gate_and_forecasts_are_published(spark, tmp_path):
    # Made-up registry, reports and allowances that break no rule; nothing was rejected before.
    root, wh = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "warehouse"))
    years = [str(y) for y in range(2012, 2024)]
    landed = {
        "installations": [installation(iid=f"EU00000{i}") for i in (1, 2)],
        "emissions": [emission(iid=f"EU00000{i}", year=y, tonnes=str(100 * i + int(y) % 7)) for i in (1, 2) for y in years],
        "allowances": [allowance(iid=f"EU00000{i}", year=y) for i in (1, 2) for y in years],
    }
    for table, rows in landed.items():
        lines(spark, table, rows).write.parquet(f"{root}/{table}.parquet")
    spark.createDataFrame([("DE", "Germany", 83_000_000)], COUNTRY_CODES_SCHEMA).write.parquet(f"{root}/country_codes.parquet")
    counts = {r.name: r.row_count for r in refresh.refresh_all(spark, root, wh, raise_on_failure=True).collect()}
    assert [counts[t] for t in landed] == [2, 24, 24]
    forecast = wh.read("mart", "emissions_outlook", part="mart_emissions_forecast")
    assert counts["forecast"] == forecast.count() > 0
    assert counts["anomalies"] == wh.read("mart", "emissions_outlook", part="mart_emissions_anomalies").count()
