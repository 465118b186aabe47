"""Structured Streaming loads and aggregations that resume from checkpoints.

No query uses a watermark, because late data must always be processed.
"""
