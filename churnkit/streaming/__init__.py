"""Structured Streaming forms of ingestion, inbox validation and scoring.

Each stream keeps its progress in a checkpoint under the shared work folder,
so a restarted query continues where it stopped; sinks are either the
exactly-once file sink or ``foreachBatch`` writers that are idempotent per
batch id.
"""
