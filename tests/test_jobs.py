"""Contracts, quarantine, ingest reruns, history replay, file merges and freshness."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carbonlake.operators import history, quality, validation
from carbonlake.plans import ingest, upsert
from carbonlake.plans.history import snapshot_into
from carbonlake.schemas import REJECTED_ROWS_SCHEMA
from carbonlake.sources.warehouse import DeadLetterTable, Warehouse
from tests.landed import T0, allowance, emission, installation, lines


def _landing(spark, root, tables: dict[str, list[dict]]):
    for name, rows in tables.items():
        lines(spark, name, rows).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    spark.createDataFrame([(1, "raw.emissions", "{}", "earlier", T0)], REJECTED_ROWS_SCHEMA).write.mode(
        "overwrite").parquet(os.path.join(root, "rejected_rows.parquet"))


def test_installation_rules(spark):
    df = lines(spark, "installations", [
        installation(iid="EU000001"),
        installation(iid="EU000002", cc="ZZ"),
        installation(iid="eu000003", name="", sector=None, lat="n/a", lon="200"),
        installation(iid="EU000004", lat="", lon=None),
        installation(iid="EU000005", line_no=10), installation(iid="EU000005", line_no=11),
    ])
    out = {r.installation_id: r.failed_rules for r in validation.validate_installations(df).collect()}
    assert out == {
        "EU000002": ["country_code_accepted"],
        "eu000003": ["installation_id_pattern", "latitude_range", "longitude_range", "name_not_null",
                     "sector_not_null"],
        "EU000005": ["installation_id_unique"],
    }


def test_emission_rules(spark):
    df = lines(spark, "emissions", [
        emission(iid="EU000001"), emission(iid="EU000002", tonnes="-1"), emission(iid="EU000003", tonnes="0"),
        emission(iid="EU000004", year="2004"), emission(iid="EU000005", year="2100.9"),
        emission(iid="EU000006", date="31/03/2021", activity=""),
    ])
    out = {r.installation_id: r.failed_rules for r in validation.validate_emissions(df).collect()}
    assert out == {
        "EU000002": ["verified_tonnes_non_negative"],
        "EU000004": ["year_range"],
        "EU000006": ["activity_type_not_null", "reporting_date_type"],
    }


def test_ingest_quarantines_once_and_reruns_identically(spark, tmp_path):
    root = str(tmp_path / "landing")
    rows = [emission(iid="EU000001", tonnes="10"), emission(iid="EU999999", year="9999", tonnes="5"),
            emission(iid="EU000002", tonnes="-3")]
    rows.append(dict(rows[1]))  # a line delivered twice
    rows[-1]["line_no"] = 3
    _landing(spark, root, {"emissions": rows})
    wh = Warehouse(spark, str(tmp_path / "wh"))
    dead = DeadLetterTable(spark, wh.path("raw", "rejected_rows"), (os.path.join(root, "rejected_rows.parquet"),))
    n1 = ingest.ingest_table(spark, root, "emissions", wh, dead, run_ts="2025-01-06 06:00:00")
    first = sorted(wh.read("raw", "emissions").collect())
    rejected = dead.read().orderBy("id").collect()
    assert n1 == 1 and len(rejected) == 3
    assert [r.source_table for r in rejected[1:]] == ["raw.emissions", "raw.emissions"]
    assert {r.error for r in rejected[1:]} == {"year_range", "verified_tonnes_non_negative"}
    assert len({r.id for r in rejected}) == 3 and min(r.id for r in rejected[1:]) > 1
    n2 = ingest.ingest_table(spark, root, "emissions", wh, dead, run_ts="2025-01-06 06:00:00")
    assert n2 == n1 and sorted(wh.read("raw", "emissions").collect()) == first
    assert dead.read().count() == 3
    ingest.ingest_table(spark, root, "emissions", wh, dead, run_ts="2025-01-13 06:00:00")
    assert dead.read().count() == 3


def test_strict_ingest_refuses_the_batch(spark, tmp_path):
    import pytest

    root = str(tmp_path / "landing")
    _landing(spark, root, {"allowances": [allowance(), allowance(iid="EU000002", allocated="pending"),
                                          allowance(iid="bad", surrendered="-1")]})
    wh = Warehouse(spark, str(tmp_path / "wh"))
    dead = DeadLetterTable(spark, str(tmp_path / "rejected"))
    with pytest.raises(ingest.ContractViolation) as err:
        ingest.ingest_table(spark, root, "allowances", wh, dead, on_invalid="raise")
    assert err.value.failures == {"allocated_tonnes_non_negative": 1, "installation_id_pattern": 1,
                                  "surrendered_tonnes_non_negative": 1}
    assert not os.path.exists(wh.path("raw", "allowances"))


def test_history_replay(spark):
    b1, b2 = dt.datetime(2018, 2, 5), dt.datetime(2021, 2, 1)
    rows = [
        installation(iid="EU000001", sector="Cement", landed_at=b1, source_file="x1"),
        installation(iid="EU000002", lat="1.0", landed_at=b1, source_file="x1"),
        installation(iid="EU000003", landed_at=b1, source_file="x1"),
        installation(iid="EU000001", sector="Lime", landed_at=b2, source_file="x2"),
        installation(iid="EU000002", lat="2.0", landed_at=b2, source_file="x2"),
        installation(iid="EU000004", landed_at=b2, source_file="x2"),
    ]
    df = lines(spark, "installations", rows)
    out = sorted(history.snapshot_installations(df).collect(), key=lambda r: (r.installation_id, r.valid_from))
    got = [(r.installation_id, r.sector, r.latitude, r.valid_from, r.valid_to) for r in out]
    assert got == [
        ("EU000001", "Cement", 50.0, b1, b2), ("EU000001", "Lime", 50.0, b2, None),
        ("EU000002", "Power", 1.0, b1, None),
        ("EU000003", "Power", 50.0, b1, None),
        ("EU000004", "Power", 50.0, b2, None),
    ]
    first = history.apply_batches(None, history.registry_batches(df.where(F.col("landed_at") == b1)))
    incremental = history.apply_batches(first, history.registry_batches(df.where(F.col("landed_at") == b2)))
    assert sorted(incremental.collect()) == sorted(out)
    replayed = history.snapshot_installations(df.unionByName(df.where(F.col("landed_at") == b2)))
    assert sorted(replayed.collect()) == sorted(out)


def test_stored_history_takes_batches_in_any_order(spark, tmp_path):
    times = [dt.datetime(2015 + 2 * i, 2, 2) for i in range(4)]
    sectors = {"EU000001": ["Cement", "Lime", "Cement", "Cement"], "EU000002": ["Power", "Power", "Steel", "Power"]}
    df = lines(spark, "installations", [
        installation(iid=iid, sector=sector, landed_at=at, source_file=f"x{at.year}")
        for iid, values in sectors.items() for at, sector in zip(times, values)])
    want = sorted(history.snapshot_installations(df).collect(), key=str)
    for turn, order in enumerate([(0, 2, 1, 3), (2, 2, 3, 1, 0, 3)]):
        wh = Warehouse(spark, str(tmp_path / str(turn)))
        for i in order:
            stored = snapshot_into(spark, df.where(F.col("landed_at") == times[i]), wh)
        assert sorted(stored.collect(), key=str) == want
        assert sorted(snapshot_into(spark, df, wh).collect(), key=str) == want
        assert len(wh.version_paths("history", "snap_installations")) == 4


def test_tables_published_together_stay_together_after_a_failure(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    one, two = spark.range(1), spark.range(2)
    assert wh.replace_together({"a": one, "b": two}, "mart", "pair") == {"a": 1, "b": 2}
    broken = spark.range(1).select(F.raise_error(F.concat(F.lit("no "), F.col("id"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="no 0"):
        wh.replace_together({"a": two, "b": broken}, "mart", "pair")
    assert [wh.read("mart", "pair", part=p).count() for p in "ab"] == [1, 2]
    wh.replace_together({"a": two, "b": one}, "mart", "pair")
    assert [wh.read("mart", "pair", part=p).count() for p in "ab"] == [2, 1]


def test_registry_changes_list_each_replacement(spark):
    b1, b2, b3 = dt.datetime(2015, 2, 2), dt.datetime(2018, 2, 5), dt.datetime(2021, 2, 1)
    df = lines(spark, "installations", [
        installation(iid="EU000001", sector="Cement", landed_at=b1, source_file="x1"),
        installation(iid="EU000001", sector="Lime", landed_at=b2, source_file="x2"),
        installation(iid="EU000001", sector="Lime", name="Works", cc="FR", landed_at=b3, source_file="x3"),
        installation(iid="EU000002", lat="3.0", landed_at=b3, source_file="x3"),
    ])
    out = sorted(history.registry_changes(history.snapshot_installations(df)).collect(),
                 key=lambda r: r.changed_at)
    assert [(r.changed_at, r.old_sector, r.new_sector, r.changed) for r in out] == [
        (b2, "Cement", "Lime", ["sector"]),
        (b3, "Lime", "Lime", ["installation_name", "country_code"]),
    ]


def test_merging_files_matches_full_ingest(spark, tmp_path):
    t1, t2 = dt.datetime(2020, 5, 4), dt.datetime(2021, 5, 3)
    rows = [allowance(iid="EU000001", allocated="100", landed_at=t1, source_file="a"),
            allowance(iid="EU000002", allocated="50", landed_at=t1, source_file="a"),
            allowance(iid="EU000001", allocated="120", landed_at=t2, source_file="b"),
            allowance(iid="EU000003", allocated="pending", landed_at=t2, source_file="b")]
    df = lines(spark, "allowances", rows)
    step = upsert.merge_allowances(None, df.where(F.col("source_file") == "a"))
    step = upsert.merge_allowances(step, df.where(F.col("source_file") == "b"))
    again = upsert.merge_allowances(step, df.where(F.col("source_file") == "a"))
    at_once = upsert.merge_allowances(None, df)
    vis = list(upsert.VISIBLE_COLUMNS)
    assert sorted(step.select(vis).collect()) == sorted(again.select(vis).collect())
    assert sorted(step.select(vis).collect()) == sorted(at_once.select(vis).collect())
    assert {(r.installation_id, r.allocated_tonnes) for r in step.collect()} == {("EU000001", 120.0),
                                                                                ("EU000002", 50.0)}


def test_a_file_merged_in_parts_loses_no_line(spark, tmp_path):
    df = lines(spark, "allowances", [allowance(f"EU00000{i}", line_no=i) for i in range(1, 7)])
    table, dead = str(tmp_path / "merged"), DeadLetterTable(spark, str(tmp_path / "rejected"))
    parts = [df.where("line_no <= 3"), df.where("line_no > 3"), df.where("line_no <= 3"), df]
    assert [upsert.merge_landed(part, table, dead) for part in parts] == [3, 3, 0, 0]
    assert upsert.current_allowances(spark, table).count() == 6


def test_file_merges_are_idempotent_and_quarantine_once(spark, tmp_path):
    t1, t2 = dt.datetime(2020, 5, 4), dt.datetime(2021, 5, 3)
    df = lines(spark, "allowances", [
        allowance(iid="EU000001", allocated="100", landed_at=t1, source_file="a"),
        allowance(iid="EU000001", allocated="120", landed_at=t2, source_file="b"),
        allowance(iid="EU000009", allocated="-5", landed_at=t2, source_file="b"),
    ])
    table = str(tmp_path / "allowances")
    dead = DeadLetterTable(spark, str(tmp_path / "rejected"))
    file_a, file_b = (df.where(F.col("source_file") == name) for name in "ab")
    assert [upsert.merge_landed(f, table, dead) for f in (file_b, file_a, file_b, df)] == [1, 1, 0, 0]
    out = upsert.current_allowances(spark, table).collect()
    assert [(r.installation_id, r.allocated_tonnes, r._source_file) for r in out] == [("EU000001", 120.0, "b")]
    assert dead.read().count() == 1
    assert upsert.compact_allowances(spark, table) == 1
    assert upsert.current_allowances(spark, table).collect() == out
    late = lines(spark, "allowances", [allowance(iid="EU000002", allocated="7", landed_at=t2, source_file="c")])
    assert upsert.merge_landed(df.unionByName(late), table, dead) == 1
    assert sorted((r.installation_id, r.allocated_tonnes) for r in upsert.current_allowances(spark, table).collect()) \
        == [("EU000001", 120.0), ("EU000002", 7.0)]


def test_freshness_grades(spark):
    as_of = dt.datetime(2025, 7, 1)
    tables = {name: spark.createDataFrame([(as_of - dt.timedelta(days=d),)], "landed_at timestamp")
              for name, d in (("installations", 1), ("emissions", 8), ("allowances", 31))}
    out = {r.table_name: r.status for r in quality.check_freshness(tables, "2025-07-01 00:00:00").collect()}
    assert out == {"installations": "pass", "emissions": "warn", "allowances": "error"}


def test_landed_csv_keeps_text_and_file_order(spark, tmp_path):
    from carbonlake.sources.landing import read_landed_csv

    path = tmp_path / "landing" / "submissions.csv"
    path.parent.mkdir()
    # Made-up submission lines: a doubled quote, an empty field and a padded number.
    path.write_text(
        "installation_id,year,activity_type,verified_tonnes,unit,reporting_date,report_ref\n"
        'EU000001,2020,"coal ""A"" boiler", 12.5 ,kt,2021-03-31,r1\n'
        "EU000002,2020.0,gas,,,,r2\n",
        encoding="utf-8",
    )
    df = read_landed_csv(spark, str(path.parent), "emissions")
    rows = df.orderBy("line_no").collect()
    assert [r.activity_type for r in rows] == ['coal "A" boiler', "gas"]
    assert rows[0].verified_tonnes == " 12.5 " and rows[1].year == "2020.0"
    assert rows[1].verified_tonnes is None
    assert [r.line_no for r in rows] == [2, 3] and rows[0].source_file.endswith("submissions.csv")


def test_landed_csv_columns_follow_each_files_header(spark, tmp_path):
    from carbonlake.sources.landing import read_landed_csv

    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text("installation_id,year,allocated_tonnes,surrendered_tonnes\nEU000001,2020,1,2\n")
    (folder / "b.csv").write_text("year,surrendered_tonnes,installation_id,extra\n2021,4,EU000002,x\n")
    rows = sorted(read_landed_csv(spark, str(folder), "allowances").collect())
    assert [(r.installation_id, r.year, r.allocated_tonnes, r.surrendered_tonnes) for r in rows] == [
        ("EU000001", "2020", "1", "2"), ("EU000002", "2021", None, "4")]


def test_landed_csv_line_numbers_are_exact_across_splits(spark, tmp_path):
    from carbonlake.sources.landing import read_landed_csv

    folder = tmp_path / "landing"
    folder.mkdir()
    header = "installation_id,year,allocated_tonnes,surrendered_tonnes\n"
    for f in range(2):
        body = "".join(f"EU{i:06d},20{f}{i % 10},{i}.5,{i}\n" for i in range(300))
        (folder / f"registry-{f}.csv").write_text(header + body, encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        df = read_landed_csv(spark, str(folder), "allowances")
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 600
    assert {r.source_file.rsplit("/", 1)[1] for r in rows} == {"registry-0.csv", "registry-1.csv"}
    for r in rows:
        assert r.line_no == int(r.installation_id[2:]) + 2
        assert r.allocated_tonnes == f"{int(r.installation_id[2:])}.5"
