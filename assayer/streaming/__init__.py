"""Structured Streaming versions of the batch jobs.

Each ``start_`` function returns a running query. None sets a watermark, because quality metrics
must include every row, however late it arrives.
"""
