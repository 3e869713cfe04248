"""Streaming jobs over the practice log.

:mod:`retention_analytics.streaming.ingest` ingests files as they arrive, with the batch ingest's
validation and deduplication, and survives restarts.
"""
