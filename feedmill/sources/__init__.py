"""I/O for line-delimited files, schema files, sinks, quarantined records and stored tables."""
