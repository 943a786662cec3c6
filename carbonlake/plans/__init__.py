"""Composed jobs: ingest, marts, refresh, reports over named data roots."""
