"""Readers for the change log, the source catalog, the table list and SQL databases."""
