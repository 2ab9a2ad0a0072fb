"""Structured Streaming jobs that incrementally update a store as new files arrive.

Each job owns a ``store`` directory holding its checkpoint and output. When restarted on the same
store, it resumes from the checkpoint with exactly-once results. No job uses a watermark: readings
can be revised years after sampling, so late data must never be dropped.
"""
