"""Reading landing tables: declared schemas, refused names, every delivered row kept."""

from __future__ import annotations

import csv

import pytest

from carbonlake.plans import ingest
from carbonlake.plans.workspace import dead_letter_for
from carbonlake.schemas import LANDED_SCHEMAS
from carbonlake.sources.landing import read_landed_csv, read_source
from carbonlake.sources.warehouse import Warehouse
from tests.landed import allowance, emission, installation, lines


def test_unknown_table_is_refused(spark, sf001):
    with pytest.raises(ValueError):
        read_source(spark, sf001, "orders")


@pytest.mark.parametrize("name", sorted(LANDED_SCHEMAS))
def test_landed_rows_arrive_as_text_with_lineage(spark, odd_dir, name):
    df = read_source(spark, odd_dir, name)
    assert df.schema == LANDED_SCHEMAS[name]
    raw = spark.read.parquet(f"{odd_dir}/{name}.parquet")
    assert df.count() == raw.count()
    lines = df.select("source_file", "line_no").distinct().count()
    assert lines <= df.count()


def test_fallback_root_is_used_only_when_the_table_is_missing(spark, sf001, odd_dir, tmp_path):
    missing = str(tmp_path / "nothing-landed-here")
    assert read_source(spark, missing, "allowances", fallback_root=odd_dir).count() == \
        read_source(spark, odd_dir, "allowances").count()
    assert read_source(spark, sf001, "allowances", fallback_root=odd_dir).count() == \
        read_source(spark, sf001, "allowances").count()


def _write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])


def test_csv_and_parquet_landings_load_the_same_tables(spark, tmp_path):
    # Made-up lines; the registry has 70 more columns than declared, before those that are.
    more = [f"extra{i}" for i in range(70)]
    tables = {
        "emissions": [emission(iid="EU000001", activity='coal, "A"\nboiler'), emission(iid="EU000002", tonnes="-1"),
                      emission(iid="EU000003", tonnes="7", ref=None)],
        "installations": [installation(iid="EU000001", name="Plant\n\nNorth"), installation(iid="EU000002", name='"Q"')],
    }
    as_csv, as_parquet = tmp_path / "csv", tmp_path / "parquet"
    as_csv.mkdir()
    loaded = {}
    for table, rows in tables.items():
        names = [f.name for f in LANDED_SCHEMAS[table].fields][:-3]
        extra = more if table == "installations" else []
        _write_csv(as_csv / f"{table}.csv", extra + names, [["x"] * len(extra) + [r[c] for c in names] for r in rows])
        lines(spark, table, rows).write.parquet(str(as_parquet / f"{table}.parquet"))
        for root in (as_csv, as_parquet):
            wh = Warehouse(spark, str(tmp_path / f"warehouse-{root.name}"))
            n = ingest.ingest_table(spark, str(tmp_path / "nothing-landed-here"), table, wh, dead_letter_for(spark, str(root), wh),
                                    fallback_root=str(root))
            stored = wh.read("raw", table)
            own = [c for c in stored.columns if c in names]
            loaded[root.name, table] = n, sorted(map(str, stored.select(own).collect()))
        assert loaded["csv", table] == loaded["parquet", table]
        assert loaded["csv", table][0] == 2


def test_records_over_several_lines_keep_the_line_they_start_on(spark, tmp_path):
    header = ["installation_id", "year", "allocated_tonnes", "surrendered_tonnes"]
    rows = [[f"EU{i:06d}", "2020\n" * (i % 4), '"' * (i % 3), "x,y" if i % 5 else ""] for i in range(400)]
    _write_csv(tmp_path / "allowances.csv", header, rows)
    with open(tmp_path / "allowances.csv", "a", encoding="utf-8") as f:
        f.write('EU900000,"never closed,1,2\nEU900001,2021,3,4\n')
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = read_landed_csv(spark, str(tmp_path / "allowances.csv"), "allowances").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    line = 2
    for row, (iid, year, allocated, surrendered) in zip(got, rows):
        assert tuple(row)[:4] == (iid, year or None, allocated or None, surrendered or None)
        assert row.line_no == line
        line += 1 + year.count("\n")
    # Nothing after a quote that is never closed is lost: the record holds it, and fails its contract.
    assert [(r.installation_id, r.line_no) for r in got[400:]] == [("EU900000", line)]
    assert got[-1].year.strip('"') == "never closed,1,2\nEU900001,2021,3,4\n"


def test_stray_quotes_inside_fields_join_no_lines(spark, tmp_path):
    cells = {3: 'Werk 5" Nord', 40: '"two\nlines, and ""more"""', 70: 'x"', 150: '"a\n\nb"', 180: 'Werk 7" Ost'}
    values = {40: 'two\nlines, and "more"', 150: "a\n\nb"}
    with open(tmp_path / "allowances.csv", "w", encoding="utf-8") as f:
        f.write("installation_id,year,allocated_tonnes,surrendered_tonnes\n")
        f.writelines(f"EU{i:06d},{cells.get(i, i)},1,2\n" for i in range(200))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("512", previous):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = read_landed_csv(spark, str(tmp_path / "allowances.csv"), "allowances").orderBy("line_no").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        assert [tuple(r)[:4] for r in got] == [(f"EU{i:06d}", values.get(i, cells.get(i, str(i))), "1", "2") for i in range(200)]


def test_lineage_columns_and_exact_text_of_csv_files_are_kept(spark, tmp_path):
    # Made-up fields: every character that CSV treats specially, and both kinds of line break.
    odd = [' padded ', 'a\r\nb', 'a\nb', '"', 'x,"y",z', "back\\slash", "NA", "", None]
    rows = [allowance(iid=f"EU{i:06d}", year=text, line_no=7 * i + 2, source_file=f"landing/{i % 2}.csv") for i, text in enumerate(odd)]
    want = lines(spark, "allowances", rows)
    names = want.columns
    records = [[str(v) if v is not None else "" for v in r] for r in want.collect()]
    folder = tmp_path / "allowances.csv"
    folder.mkdir()
    _write_csv(folder / "a.csv", names, records[:4])
    _write_csv(folder / "b.csv", names[::-1], [r[::-1] for r in records[4:]])
    got = sorted(tuple(r) for r in read_source(spark, str(tmp_path), "allowances").collect())
    assert got == sorted(tuple(None if v == "" else v for v in r) for r in want.collect())
