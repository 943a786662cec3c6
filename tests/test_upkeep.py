"""Upkeep removes superseded copies of this run only, and leaves every table readable wherever it stops."""

from __future__ import annotations

import pytest

from carbonlake.plans import upkeep, upsert
from carbonlake.sources import warehouse as stored
from carbonlake.sources.warehouse import DeadLetterTable, Warehouse
from tests.landed import allowance, lines


def _filled(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    dead = DeadLetterTable(spark, wh.path("raw", "rejected_rows"))
    for n in (5, 7, 9):
        wh.replace(spark.range(n), "raw", "emissions")
        wh.replace_together({"history": spark.range(n + 1), "batches": spark.range(2)}, "history", "snap_installations")
    for year in ("2019", "2020"):
        landed = lines(spark, "allowances", [allowance(year=y, source_file=f"landing/{year}.csv") for y in ("2018", year)])
        upsert.merge_landed(landed, wh.path("raw", "allowances_merged"), dead)
    return wh, dead, str(tmp_path / "stream")


def _report(spark, wh, dead, stream):
    return {r.table_name: (r.row_count, r.stored_rows) for r in upkeep.compact_storage(spark, wh, dead, stream).collect()}


def test_superseded_copies_go_and_batches_stay(spark, tmp_path):
    wh, dead, stream = _filled(spark, tmp_path)
    want = {"raw.emissions": (9, 9), "snap_installations": (10, 10), "raw.rejected_rows": (0, 0), "upsert_allowances": (3, 3)}
    assert _report(spark, wh, dead, stream) == want
    assert _report(spark, wh, dead, stream) == want
    assert spark.read.parquet(*[f"{v}/batches" for v in wh.version_paths("history", "snap_installations")]).count() == 6
    assert wh.replace(spark.range(4), "raw", "emissions") == 4 and wh.read("raw", "emissions").count() == 4


def test_copies_of_other_runs_stay_and_are_counted(spark, tmp_path, monkeypatch):
    wh, dead, stream = _filled(spark, tmp_path)
    monkeypatch.setattr(stored, "_own_folders", set())
    got = _report(spark, wh, dead, stream)
    assert got["raw.emissions"] == (9, 21) and got["upsert_allowances"][0] == 3


def test_tables_are_complete_when_the_upkeep_stops_midway(spark, tmp_path, monkeypatch):
    wh, dead, stream = _filled(spark, tmp_path)
    for steps in range(3):
        calls = []

        def stopping(session, folders, calls=calls, steps=steps):
            if len(calls) == steps:
                raise KeyboardInterrupt
            calls.append(folders)
            return stored.remove_own(session, folders)

        monkeypatch.setattr(upkeep, "remove_own", stopping)
        with pytest.raises(KeyboardInterrupt):
            upkeep.compact_storage(spark, wh, dead, stream)
        assert wh.read("raw", "emissions").count() == 9
        assert wh.read("history", "snap_installations", part="history").count() == 10
        assert upsert.current_allowances(spark, wh.path("raw", "allowances_merged")).count() == 3
