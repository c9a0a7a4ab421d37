"""Batch jobs: schema sync, loads, validation and change log maintenance."""
