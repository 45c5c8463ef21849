"""Structured Streaming jobs.

Each module provides functions that build a sink from a streaming DataFrame and a store, and jobs that
run such a sink on the data that has arrived since their last run. A ``sink.StoreSink`` processes every
row, however late it arrives. A ``timeline.TimedSink`` emits final results as its watermark advances.
"""
