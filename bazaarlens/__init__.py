"""Marketplace analytics on PySpark: reports, data quality, satisfaction models, order streams."""

__version__ = "0.2.0"
