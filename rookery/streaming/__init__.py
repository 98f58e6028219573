"""Structured Streaming jobs that incrementally update tables as documents and facts arrive.

Corrections can arrive months late, so the streams use no watermarks and never drop late data.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
