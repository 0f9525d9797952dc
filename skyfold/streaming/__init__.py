"""Structured Streaming jobs: continuous ingest, warehouse refresh and served aggregates.

Each job reads files as they arrive with a declared schema, processes every
micro-batch with ``foreachBatch`` into idempotent table writes, and records
progress in a checkpoint folder, so a restarted query continues where the
last committed batch ended and a replayed batch changes nothing.
"""
