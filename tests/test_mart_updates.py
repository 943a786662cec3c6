"""Updating the marts in steps ends where a full build does, whatever the steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carbonlake.plans import mart_updates, refresh
from carbonlake.plans.ingest import ingest_table, load_country_codes
from carbonlake.schemas import COUNTRY_CODES_SCHEMA, LANDED_SCHEMAS
from carbonlake.sources.landing import read_country_codes
from carbonlake.sources.warehouse import DeadLetterTable, Warehouse
from tests.landed import T0, allowance, emission, installation, lines


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(sorted(df.columns)).collect()),
                  key=str)


def _landed():
    """Made-up lines: corrections, a stale copy, a move to another country, a late registration, an id listed twice."""
    later = dict(landed_at=T0 + dt.timedelta(days=400), source_file="landing/f1.csv")
    emissions = [emission(iid=f"EU00000{i}", year=str(y), activity=a, tonnes=str(10 * i + y % 9))
                 for i in range(1, 6) for y in range(2015, 2020) for a in ("coal", "gas")]
    emissions += [emission(iid="EU000001", year="2016", activity="coal", tonnes="999", date="2022-01-01", **later),
                  emission(iid="EU000002", year="2017", activity="gas", tonnes="1", date="2001-01-01", **later),
                  emission(iid="EU000003", year="2020", activity="gas", tonnes="5", **later)]
    registry = [installation(iid="EU000001"), installation(iid="EU000002", cc="FR"), installation(iid="EU000004", cc="FR"),
                installation(iid="EU000001", cc="AT", **later), installation(iid="EU000003", cc="AT", **later),
                installation(iid="EU000004", name="Listed twice", **later), installation(iid="EU000004", **later),
                installation(iid=None, **later)]
    allowances = [allowance(iid=f"EU00000{i}", year=str(y)) for i in (1, 2, 3) for y in (2016, 2017)]
    allowances.append(allowance(iid="EU000002", year="2016", allocated="7", **later))
    return {"emissions": emissions, "installations": registry, "allowances": allowances}


def _built(spark, tmp_path, tables):
    root, wh = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "built"))
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    countries = [("AT", "Austria", 9_000_000), ("DE", "Germany", 83_000_000), ("FR", "France", None)]
    spark.createDataFrame(countries, COUNTRY_CODES_SCHEMA).write.parquet(f"{root}/country_codes.parquet")
    load_country_codes(spark, root, wh)
    for name in LANDED_SCHEMAS:
        ingest_table(spark, root, name, wh, DeadLetterTable(spark, wh.path("raw", "rejected_rows")))
    refresh.build_marts(spark, wh)
    return root, wh


def test_any_division_of_the_lines_ends_like_a_full_build(spark, tmp_path):
    tables = {name: lines(spark, name, rows) for name, rows in _landed().items()}
    root, built = _built(spark, tmp_path, tables)
    countries = read_country_codes(spark, root)
    by_time = F.when(F.col("landed_at") > F.lit(T0), 1).otherwise(0)
    late_first = 1 - by_time
    by_line = F.pmod("line_no", F.lit(2))  # parts one file's lines
    for n, step in enumerate((by_time, late_first, by_line)):
        wh = Warehouse(spark, str(tmp_path / f"updated{n}"))
        for part in (0, 1):
            new = {name: df.where(step == part) for name, df in tables.items()}
            assert mart_updates.update_marts(spark, wh, new, countries)
        for name in refresh.MART_NAMES:
            assert _rows(mart_updates.stored_mart(wh, name)) == _rows(built.read("mart", name)), (n, name)
        assert not mart_updates.update_marts(spark, wh, new, countries)
        assert len(wh.version_paths(*mart_updates.TABLE)) == 2


def test_only_installation_years_with_news_are_summed_again(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "updated"))
    countries = spark.createDataFrame([("DE", "Germany", 1)], COUNTRY_CODES_SCHEMA)
    first = {"installations": lines(spark, "installations", [installation(iid=f"EU00000{i}") for i in range(1, 5)]),
             "emissions": lines(spark, "emissions", [emission(iid=f"EU00000{i}", year=str(y)) for i in range(1, 5) for y in (2018, 2019)])}
    mart_updates.update_marts(spark, wh, first, countries)
    later = dict(landed_at=T0 + dt.timedelta(days=9), source_file="landing/f1.csv")
    news = [emission(iid="EU000002", year="2019", tonnes="1", date="2022-01-01", **later),
            emission(iid="EU000003", year="2019", tonnes="1", date="2002-01-01", **later)]  # older than the stored report
    mart_updates.update_marts(spark, wh, {"emissions": lines(spark, "emissions", news)}, countries)
    newest = spark.read.parquet(f"{wh.version_paths(*mart_updates.TABLE)[-1]}/totals").collect()
    assert [(r.installation_id, r.year, r.total_emissions_tonnes) for r in newest] == [("EU000002", 2019, 1.0)]
    totals = {r.year: r.total_emissions_tonnes for r in mart_updates.stored_mart(wh, "mart_country_emissions").collect()}
    assert totals == {2018: 400.0, 2019: 301.0}
