"""Common reports on the star schema, for analysts to run directly or use as templates."""
