"""Spark jobs and operators for incident reports with dates and locations."""

__version__ = "0.1.0"
