"""Parsing, encoding repair, unit conversion and keep-one-per-key rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carbonlake.functions import parse_number, repair_encoding, report_date
from carbonlake.operators import cleaning
from carbonlake.operators.ordering import keep_greatest
from tests.landed import emission, installation, lines


def test_repair_encoding_cases(spark):
    # Deliberately garbled names, made up for the test.
    values = ["KÃ¶ln", "Köln", "a – b", "â€“", "Ã¶ –", "plain", "", None, "â\u0080\u0093"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(repair_encoding("c")).collect()]
    assert got == ["Köln", "Köln", "a – b", "â€“", "Ã¶ –", "plain", "", None, "–"]


def test_repair_is_idempotent_on_clean_names(spark):
    df = spark.createDataFrame([("Köln",), ("Zakład – Unit 3",), ("plain",)], "c string")
    once = df.select(repair_encoding("c").alias("c"))
    twice = once.select(repair_encoding("c").alias("c"))
    assert once.collect() == twice.collect()


def test_parse_number_cases(spark):
    values = ["1", "2", "oops", "NaN", "1d", "1,000", " 1e3 ", "-2.5", "", None, "n/a", "12\n"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(parse_number("c")).collect()]
    assert got == [1.0, 2.0, None, None, None, None, 1000.0, -2.5, None, None, None, None]


NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.eE+- ,dNa", max_size=8), min_size=1, max_size=20))
def test_parse_number_agrees_with_pattern(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(parse_number("c")).collect()]
    for text, value in zip(texts, got):
        trimmed = text.strip(" ")
        if NUMBER.fullmatch(trimmed):
            assert value == float(trimmed)
        else:
            assert value is None


def test_report_date(spark):
    df = spark.createDataFrame([("2023-03-31",), (" 2023-03-31T10:00 ",), ("31/03/2023",), ("2023-02-30",),
                                ("",), (None,)], "c string")
    got = [r[0] for r in df.select(report_date("c")).collect()]
    assert got == [dt.date(2023, 3, 31), dt.date(2023, 3, 31), None, None, None, None]


def test_normalize_units(spark):
    df = spark.createDataFrame([(1.0, "kt"), (2.0, "t"), (2.0, "Mt"), (2.0, "mt"), (2.0, None), (2.0, " kt")],
                               "verified_tonnes double, unit string")
    out = cleaning.normalize_units(df, "verified_tonnes")
    assert out.columns == ["verified_tonnes"]
    assert [r[0] for r in out.collect()] == [1000.0, 2.0, 2_000_000.0, 2.0, 2.0, 2.0]
    assert cleaning.normalize_units(df.drop("unit"), "verified_tonnes").columns == ["verified_tonnes"]


def test_latest_report_wins(spark):
    df = lines(spark, "emissions", [emission(tonnes="100", date="2023-01-01"),
                                    emission(tonnes="200", date="2023-06-01")])
    assert [r.verified_tonnes for r in cleaning.dedupe_latest_report(df).collect()] == ["200"]


def test_undated_report_beats_dated(spark):
    df = lines(spark, "emissions", [emission(tonnes="100", date="2023-06-01"),
                                    emission(tonnes="300", date=None),
                                    emission(tonnes="200", date="2024-01-01")])
    assert [r.verified_tonnes for r in cleaning.dedupe_latest_report(df).collect()] == ["300"]


def test_date_tie_goes_to_last_landed(spark):
    later = dt.datetime(2021, 1, 1)
    df = lines(spark, "emissions", [emission(tonnes="100", date="2023-06-01", landed_at=later),
                                    emission(tonnes="200", date="2023-06-01")])
    assert [r.verified_tonnes for r in cleaning.dedupe_latest_report(df).collect()] == ["100"]


def test_clean_emissions_drops_incomplete_lines(spark):
    df = lines(spark, "emissions", [emission(iid="EU000001", tonnes="100"), emission(iid="EU000002", tonnes=None)])
    out = cleaning.clean_emissions(df).collect()
    assert [(r.installation_id, r.verified_tonnes) for r in out] == [("EU000001", 100.0)]


def test_clean_emissions_keeps_earlier_report_when_later_is_incomplete(spark):
    df = lines(spark, "emissions", [emission(tonnes="100", date="2023-01-01"),
                                    emission(tonnes="n/a", date="2023-06-01")])
    assert [r.verified_tonnes for r in cleaning.clean_emissions(df).collect()] == [100.0]


def test_clean_emissions_truncates_year(spark):
    df = lines(spark, "emissions", [emission(year="2019.0", tonnes="1", date="2020-01-01"),
                                    emission(year=" 2019", tonnes="2", date="2020-02-01")])
    out = cleaning.clean_emissions(df).collect()
    assert [(r.year, r.verified_tonnes) for r in out] == [(2019, 2.0)]


def test_keep_last_does_not_depend_on_partitioning(spark):
    rows = [installation(iid=f"EU00000{i % 3}", name=f"n{i}", line_no=i) for i in range(2, 40)]
    df = lines(spark, "installations", rows)
    a = sorted(cleaning.clean_installations(df.repartition(1)).collect())
    b = sorted(cleaning.clean_installations(df.repartition(7)).collect())
    assert a == b
    assert {r.name for r in a} == {"n39", "n38", "n37"}


def test_coercion_loss_counts_present_values_only(spark):
    em = lines(spark, "emissions", [emission(tonnes="oops"), emission(tonnes="NaN"), emission(tonnes="1,000"),
                                    emission(tonnes=None), emission(year="20l9")])
    em = em.unionByName(em)  # every line delivered twice counts once
    empty_inst = lines(spark, "installations", []).where(F.lit(False))
    empty_all = lines(spark, "allowances", []).where(F.lit(False))
    out = {(r.table_name, r.column_name): r.lost for r in cleaning.coercion_loss(
        {"emissions": em, "installations": empty_inst, "allowances": empty_all}).collect()}
    assert out[("emissions", "verified_tonnes")] == 2
    assert out[("emissions", "year")] == 1
    assert out[("installations", "latitude")] == 0
    assert len(out) == 7


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["EU000001", "EU000002", None]),
                          st.sampled_from(["2020-01-01", "2020-06-01", "", None, "01/02/2020", " 2021-01-01 "]),
                          st.integers(0, 3), st.integers(2, 9)),
                min_size=1, max_size=25))
def test_keep_latest_report_matches_brute_force(spark, rows):
    base = dt.datetime(2021, 1, 4)
    lines_ = [emission(iid=i, tonnes=str(n), date=d, landed_at=base + dt.timedelta(days=day), line_no=n,
                       source_file=f"f{day}") for n, (i, d, day, _) in enumerate(rows)]
    df = lines(spark, "emissions", lines_)
    got = {r.installation_id: r.line_no for r in cleaning.dedupe_latest_report(df.repartition(3)).collect()}

    def rank(r):
        text = r["reporting_date"]
        undated = text is None or text.strip() == ""
        head = (text or "").strip()[:10]
        try:
            day = dt.date.fromisoformat(head) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head) else None
        except ValueError:
            day = None
        return (undated, day is not None, day or dt.date.min, r["landed_at"], r["source_file"], r["line_no"])

    want = {}
    for r in lines_:
        k = r["installation_id"]
        if k not in want or rank(r) > rank(want[k]):
            want[k] = r
    assert got == {k: r["line_no"] for k, r in want.items()}


def test_keep_greatest_compares_named_columns_after_the_order(spark):
    rows = [("a", 1, 5, "x"), ("a", 2, 3, "y"), ("a", 2, 4, "z"), (None, 0, 1, "u"), (None, 0, None, "v")]
    df = spark.createDataFrame(rows, "key string, rank int, line int, value string")
    kept = keep_greatest(df, ["key"], [F.col("rank")], ["line"])
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [("a", 2, 4, "z"), (None, 0, 1, "u")]
