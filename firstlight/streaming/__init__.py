"""Structured Streaming jobs over observation deliveries.

Each job reads logs as a stream (any streaming DataFrame with the log
schema), keeps its progress and state in a checkpoint folder so a restart
resumes without losing or repeating input, and writes through a sink whose
commits are idempotent per micro-batch.
"""
