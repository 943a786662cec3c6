"""Rejected lines that a repair makes valid are loaded; a registry copy follows its change events in any order."""

from __future__ import annotations

import datetime as dt
import itertools

from carbonlake.operators.repair import repair_rejected
from carbonlake.operators.validation import FLAGGERS
from carbonlake.plans import recovery, replica
from carbonlake.sources.warehouse import DeadLetterTable, Warehouse
from tests.landed import emission, installation, lines


def _recovered(spark, table, rows):
    judged = repair_rejected(table, FLAGGERS[table](lines(spark, table, rows)))
    return {r.line_no: r for r in judged.where("recovered").collect()}


def test_only_plain_formatting_faults_are_repaired(spark):
    got = _recovered(spark, "emissions", [
        emission(" eu-000001 "), emission(tonnes=" 1,234.5"), emission(tonnes="1,23"), emission(tonnes="1,234,567"),
        emission(date="31/03/2021"), emission(date="31/02/2021"), emission(year="20l9"), emission()])
    assert sorted(got) == [2, 3, 5, 6]
    assert (got[2].installation_id, got[3].verified_tonnes.strip(), got[5].verified_tonnes, got[6].reporting_date) == (
        "EU000001", "1234.5", "1234567", "2021-03-31")


def test_an_id_that_another_line_has_after_repair_is_not_recovered(spark):
    got = _recovered(spark, "installations", [
        installation("EU000001"), installation("eu000001"), installation("EU-000002", lat="50,5", cc=" de"), installation("eu000003", lat="1,2.3")])
    assert {n: (r.installation_id, r.latitude, r.country_code) for n, r in got.items()} == {4: ("EU000002", "50.5", "DE")}


def test_recovered_lines_are_loaded_and_the_rest_quarantined_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    dead = DeadLetterTable(spark, wh.path("raw", "rejected_rows"))
    landed = lines(spark, "emissions", [emission(tonnes="5", date="2021-03-31"), emission(tonnes="1,000", date="2021-04-30"),
                                        emission("eu000001", date="2020-01-01"), emission(tonnes="n/a")])
    for _ in range(2):
        rows = recovery.recover_table("emissions", landed, wh, dead).orderBy("line_no").collect()
        assert [(r.line_no, r.installation_id, r.loaded) for r in rows] == [(3, "EU000001", True), (4, "EU000001", False)]
        assert [r.verified_tonnes for r in wh.read("raw", "emissions").collect()] == [1000.0]
        assert dead.read().count() == 1


def test_registry_copy_does_not_depend_on_the_order_of_events(spark, tmp_path):
    days = [dt.datetime(2020, 1, day) for day in range(1, 6)]
    # Made-up events: one installation is renamed twice, one deleted, one deleted and registered again.
    events = [("A", "insert", days[0], "a"), ("A", "update", days[1], "b"), ("A", "update", days[3], "c"),
              ("B", "insert", days[0], "b"), ("B", "delete", days[2], None),
              ("C", "insert", days[0], "c"), ("C", "delete", days[1], None), ("C", "insert", days[4], "d")]
    schema = "installation_id string, event string, changed_at timestamp, name string, country_code string, sector string, latitude string, longitude string"
    files = [spark.createDataFrame([(*e, None, None, None, None) for e in events[i::3]], schema) for i in range(3)]
    for n, order in enumerate(itertools.islice(itertools.permutations(range(3)), 1, None, 2)):
        folder = str(tmp_path / str(n))
        assert all([replica.apply_events(files[i], folder) for i in order])
        assert not replica.apply_events(files[order[0]], folder)
        got = sorted((r.installation_id, r.name, r.changed_at, r.event_count) for r in replica.registry_copy(spark, folder).collect())
        assert got == [("A", "c", days[3], 3), ("C", "d", days[4], 3)]
