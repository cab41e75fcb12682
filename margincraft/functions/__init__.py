"""Column-level helpers: exact money arithmetic, calendar keys, distributed ranking, lineage."""
