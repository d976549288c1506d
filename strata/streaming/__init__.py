"""Structured Streaming versions of the incremental jobs.

Every job reads Parquet files arriving in a source folder, keeps its
progress in a checkpoint folder, and can be stopped and restarted at any
point: a restarted query resumes from the checkpoint and re-runs at most the
batch that was in flight, whose output is written idempotently (each batch
overwrites only its own folder, named by batch id).
"""
