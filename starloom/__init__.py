"""Starloom: ingest raw tables, build a sales star schema and run reports on Spark."""

__version__ = "0.1.0"
