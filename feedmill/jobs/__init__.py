"""Batch jobs that load, enrich, convert, generate and maintain data."""
