"""Tabwright: tabular classification on PySpark, from raw file ingestion to streaming inference."""

__version__ = "0.1.0"
