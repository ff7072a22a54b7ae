"""Structured Streaming jobs.

Each job reads a warehouse table as a stream of new files, keeps its progress
in a checkpoint folder under the session's checkpoint root, and applies every
micro-batch idempotently, so a stop at any point followed by a restart from
the same checkpoint gives the same final table as one uninterrupted run.
"""
