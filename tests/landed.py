"""Builders of small landed tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from carbonlake.schemas import LANDED_SCHEMAS

T0 = dt.datetime(2020, 1, 6, 6, 0, 0)


def lines(spark, table: str, rows: list[dict]):
    """A landed table from dicts; missing lineage defaults to one file landed at T0, line numbers in order."""
    schema = LANDED_SCHEMAS[table]
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("source_file", "landing/f0.csv")
        r.setdefault("line_no", i + 2)
        r.setdefault("landed_at", T0)
        out.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)


def emission(iid="EU000001", year="2020", activity="combustion", tonnes="100", unit=None,
             date="2021-03-31", ref="r", **lineage) -> dict:
    return dict(installation_id=iid, year=year, activity_type=activity, verified_tonnes=tonnes, unit=unit,
                reporting_date=date, report_ref=ref, **lineage)


def installation(iid="EU000001", name="Plant", cc="DE", sector="Power", lat="50.0", lon="10.0", **lineage) -> dict:
    return dict(installation_id=iid, name=name, country_code=cc, sector=sector, latitude=lat, longitude=lon,
                **lineage)


def allowance(iid="EU000001", year="2020", allocated="100", surrendered="90", **lineage) -> dict:
    return dict(installation_id=iid, year=year, allocated_tonnes=allocated, surrendered_tonnes=surrendered,
                **lineage)
