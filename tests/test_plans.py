"""Physical-plan properties: no Python in the plans, top-k limited per group, lookups broadcast, scans pruned."""

from __future__ import annotations

import pytest

from carbonlake.operators.validation import FLAGGERS, failing_lines, passing_lines
from carbonlake.plans import marts, quality, reports
from carbonlake.plans.ledger import Ledger


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    marts.run_country_emissions, marts.run_sector_trends, marts.run_top_emitters, marts.run_compliance_gap,
    marts.run_emissions_forecast, marts.run_emissions_anomalies, marts.run_installation_anomalies,
     quality.run_quality_summary,
    reports.run_country_outlook,
])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_top_emitters_limit_each_year_before_the_shuffle(spark, sf001):
    plan = _plan(marts.run_top_emitters(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_country_lookup_is_broadcast(spark, sf001):
    df = marts.run_emissions_joined(spark, sf001)
    assert "BroadcastExchange" in _plan(df)


def test_emission_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(marts.run_country_emissions(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "activity_type" in line][0]
    assert "report_ref" not in scan and "unit" not in scan.split("ReadSchema")[0]


def test_emission_lines_are_sorted_only_after_they_meet_by_key(spark, sf001):
    above, below = _plan(Ledger(spark, sf001).emissions).split("Exchange", 1)
    assert "Aggregate" in above
    assert "Aggregate" not in below


@pytest.mark.parametrize("table, patterns", [("installations", 3), ("emissions", 4), ("allowances", 4)])
def test_contract_filters_match_every_value_once(spark, sf001, table, patterns):
    flagged = FLAGGERS[table](Ledger(spark, sf001).lines(table))
    for lines in (failing_lines(flagged), passing_lines(flagged)):
        conditions = [line for line in _plan(lines).splitlines() if "Filter " in line and "concat_ws" in line]
        assert [line.count("RLIKE") for line in conditions] == [patterns]
