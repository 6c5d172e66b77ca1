"""Structured Streaming jobs that update tables incrementally as files arrive.

Files can arrive weeks late and must still be processed, so no stream uses a watermark. All results
use order-independent, idempotent aggregates and are upserted by key, so they are unaffected by
batch boundaries, redelivered files and restarts.
"""
