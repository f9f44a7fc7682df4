"""Structured Streaming jobs. Each monitors a directory for Parquet files and writes to an output directory.

Checkpoints are stored in the output directory too, so a restarted job resumes where it stopped. Every sink either
commits with the stream or keys its writes by micro-batch ID, so replaying a batch is idempotent.
"""
