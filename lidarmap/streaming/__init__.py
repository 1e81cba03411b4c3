"""Continuous jobs over landing folders: LAS ingest, live request counts and the image cache.

Every job is a Structured Streaming query with a checkpoint location whose
micro-batches are applied with ``foreachBatch`` to tables keyed so that a
replayed batch (after a lost executor or a restart) rewrites exactly what it
wrote before and never adds to it.
"""
