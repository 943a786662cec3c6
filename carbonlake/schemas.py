"""Declared schemas and fixed lookup values of the carbon ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 country codes accepted by the installation registry contract, in registry order.
ACCEPTED_COUNTRY_CODES = (
    "AT", "BE", "BG", "HR", "CY", "CZ", "DK", "EE", "FI", "FR",
    "DE", "GR", "HU", "IE", "IT", "LV", "LT", "LU", "MT", "NL",
    "PL", "PT", "RO", "SK", "SI", "ES", "SE", "NO", "IS", "LI",
)

# Multipliers that convert an emission amount in the named unit to tonnes.
# Units match exactly (case-sensitive, untrimmed); any other unit uses 1.
UNIT_FACTORS = {"t": 1.0, "tonnes": 1.0, "kt": 1_000.0, "Mt": 1_000_000.0}

_S = T.StringType()

# Lineage columns the landing system adds to every landed line.
LINEAGE_FIELDS = [
    T.StructField("source_file", _S),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
]

LANDED_SCHEMAS: dict[str, T.StructType] = {
    "installations": T.StructType(
        [T.StructField(c, _S) for c in
         ("installation_id", "name", "country_code", "sector", "latitude", "longitude")]
        + LINEAGE_FIELDS
    ),
    "emissions": T.StructType(
        [T.StructField(c, _S) for c in
         ("installation_id", "year", "activity_type", "verified_tonnes", "unit",
          "reporting_date", "report_ref")]
        + LINEAGE_FIELDS
    ),
    "allowances": T.StructType(
        [T.StructField(c, _S) for c in
         ("installation_id", "year", "allocated_tonnes", "surrendered_tonnes")]
        + LINEAGE_FIELDS
    ),
}

COUNTRY_CODES_SCHEMA = T.StructType([
    T.StructField("country_code", _S),
    T.StructField("country_name", _S),
    T.StructField("population", T.LongType()),
])

REJECTED_ROWS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source_table", _S),
    T.StructField("payload", _S),
    T.StructField("error", _S),
    T.StructField("_loaded_at", T.TimestampType()),
])

LOADED_INSTALLATIONS_SCHEMA = T.StructType([
    T.StructField("installation_id", _S),
    T.StructField("name", _S),
    T.StructField("country_code", _S),
    T.StructField("sector", _S),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("_source_file", _S),
    T.StructField("_loaded_at", T.TimestampType()),
])

LOADED_EMISSIONS_SCHEMA = T.StructType([
    T.StructField("installation_id", _S),
    T.StructField("year", T.IntegerType()),
    T.StructField("activity_type", _S),
    T.StructField("verified_tonnes", T.DoubleType()),
    T.StructField("reporting_date", T.DateType()),
    T.StructField("_source_file", _S),
    T.StructField("_loaded_at", T.TimestampType()),
])

LOADED_ALLOWANCES_SCHEMA = T.StructType([
    T.StructField("installation_id", _S),
    T.StructField("year", T.IntegerType()),
    T.StructField("allocated_tonnes", T.DoubleType()),
    T.StructField("surrendered_tonnes", T.DoubleType()),
    T.StructField("_source_file", _S),
    T.StructField("_loaded_at", T.TimestampType()),
])

FORECAST_SCHEMA = T.StructType([
    T.StructField("country_code", _S),
    T.StructField("year", T.IntegerType()),
    T.StructField("forecast_tonnes", T.DoubleType()),
    T.StructField("lower_band", T.DoubleType()),
    T.StructField("upper_band", T.DoubleType()),
    T.StructField("model", _S),
])

ANOMALY_SCHEMA = T.StructType([
    T.StructField("country_code", _S),
    T.StructField("year", T.IntegerType()),
    T.StructField("total_emissions_tonnes", T.DoubleType()),
    T.StructField("yoy_pct", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("severity", _S),
])

# Names of the landing tables that sources accept.
LANDING_TABLES = tuple(LANDED_SCHEMAS)
