"""Readers and writers: the customer collection, CSV snapshots, the scoring
inbox and the model store."""
