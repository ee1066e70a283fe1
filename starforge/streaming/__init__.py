"""Structured Streaming jobs.

Each job reads its source table as a file stream with a declared schema,
records its progress in a checkpoint folder, and writes through a sink
that is exactly-once on replay: the file sink's commit log for appends, and
per-batch folders overwritten by batch id for running aggregates.  A
stopped job restarted with the same checkpoint resumes where it stopped,
without losing or repeating a row.
"""
