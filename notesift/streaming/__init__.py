"""Structured Streaming versions of the batch jobs.

Each `start_*` function takes streaming DataFrames, a target table and a `StreamConfig`, and returns
the running query. A job restarted with the same config resumes from its checkpoint. No job sets
a watermark, because late rows must always be processed.
"""
