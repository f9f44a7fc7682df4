"""Injury-absence analytics for football squads, on Apache Spark."""

__version__ = "0.1.0"
