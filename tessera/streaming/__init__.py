"""Structured Streaming versions of the load and report jobs.

Each job reads a table's files as they land (``readStream`` over Parquet with
the declared schema), keeps its progress in a checkpoint folder so a stopped or
failed run resumes where it left off, and writes through a sink that tolerates
a replayed micro-batch: the file sink's commit log, or a ``foreachBatch``
merge that is idempotent by construction.
"""
