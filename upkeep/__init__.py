"""Maintenance analytics for electric-vehicle fleets, on Apache Spark."""

__version__ = "0.2.0"
