"""Structured Streaming versions of the jobs, for incremental processing.

Each stream takes a streaming DataFrame and an output folder and returns the running query; ``jobs`` runs
them over an inbox folder. A stream restarted with the same output folder resumes from its checkpoint.
Results are independent of micro-batch boundaries and arrival order. Late data is never dropped, so
there are no watermarks.
"""
