"""Structured Streaming jobs that incrementally update stored tables.

Most of these jobs must accept arbitrarily late corrections. That rules out a watermark, and without
one the state store grows unbounded. They therefore use the stored table as their state: each
micro-batch appends only changed rows, which are merged on read into one row per key.

Each job owns one directory. Its ``follow`` method returns a stream writer, which the caller starts
with a trigger of their choice or passes to :func:`curbcast.streaming.batches.run_available_now`.
"""
