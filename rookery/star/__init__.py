"""Build the star schema from processed tables, by full rebuild or incremental merge."""
