"""Structured Streaming jobs that incrementally update warehouse tables.

No job uses a watermark, because carriers report flights weeks late and late data must not be dropped.
Every job is restartable: checkpoints are stored in the warehouse, and micro-batch writes are
idempotent.
"""
