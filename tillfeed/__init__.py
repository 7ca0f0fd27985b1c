"""Spark pipelines that load emailed retail sales spreadsheets into a weekly star schema."""

__version__ = "0.1.0"
