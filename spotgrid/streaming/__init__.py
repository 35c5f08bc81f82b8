"""Structured Streaming jobs: incremental ingest and continuously kept analyses.

Every job reads a landing folder with the file stream source and a declared
schema, keeps its progress and state in a checkpoint below the session's
checkpoint folder, and writes its result through ``foreachBatch``.  Restarting
a job with the same checkpoint resumes after the last committed micro-batch,
so no input row is lost or counted twice.
"""
