"""Serving layer for the marts: metric queries, the six dashboard charts and business questions."""
