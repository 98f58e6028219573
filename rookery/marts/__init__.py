"""The curated layer: five conformed tables and six analytical marts."""
