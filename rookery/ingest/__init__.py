"""Ingest landed JSON documents into the three processed tables."""
