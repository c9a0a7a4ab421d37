"""Sync keyed data lake tables with MySQL tables from a shared change log, using Spark."""

__version__ = "0.1.0"
