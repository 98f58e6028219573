"""Data quality: reusable checks, the 50-check suite that gates publishing, and quarantines."""
