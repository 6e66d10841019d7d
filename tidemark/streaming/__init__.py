"""Structured Streaming jobs over order files as they land.

Each job reads landed order files as a stream and keeps its progress in a
checkpoint folder: a stopped job restarted on the same checkpoint resumes where it
stopped, and loses or repeats no file. Per-batch work runs in foreachBatch with the
same skew-safe batch operators as the batch jobs, and every sink write is idempotent
per batch id, so a micro-batch replayed after a failure changes nothing.
"""
from tidemark.streaming.pending import pending_alerts_stream, pending_orders

__all__ = [
    "pending_alerts_stream",
    "pending_orders",
]
