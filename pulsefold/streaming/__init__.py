"""Structured Streaming jobs: ingest, analytics refresh, hourly rollups.

Streams that store something use ``foreachBatch`` with the same upserts as the batch
jobs, so that replayed or re-delivered data never counts twice, and a checkpoint to
resume from.
"""
