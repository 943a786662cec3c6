"""carbonlake: facility-level carbon accounting on Spark.

Validates, quarantines, cleans and deduplicates landed installation, emission
and allowance lines; builds country, sector, top-emitter and compliance marts;
keeps installation history; runs data-quality checks; fits trends, forecasts
and flags anomalies; and answers report queries. Every step is a DataFrame
transformation, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
