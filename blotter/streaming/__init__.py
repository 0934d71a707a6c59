"""Structured Streaming jobs: file-arrival loads, incident ingest, running reports.

Every stream runs with a checkpoint in the shared checkpoint folder and can
be stopped and restarted at any point: sources remember which files they
have read, stateful operators keep their state in the checkpoint, and every
sink is either exactly-once (the file sink) or idempotent per micro-batch.
``run_until_caught_up`` starts a query with an ``availableNow`` trigger,
which processes everything present and stops.
"""
