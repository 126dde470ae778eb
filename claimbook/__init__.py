"""Spark jobs for the quarterly expense filings of health-plan providers."""

__version__ = "0.1.0"
