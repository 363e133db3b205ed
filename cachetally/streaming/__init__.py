"""Structured Streaming jobs.

Each `start_` function takes a streaming DataFrame, its tables and a checkpoint folder, passes any
additional keyword arguments to `DataStreamWriter.trigger`, and returns the running query.

No job uses a watermark, because log lines can arrive weeks late and must still be counted. Without
one, Spark's state store would grow without bound, so jobs keep their state in tables instead, where
the I/O per micro-batch is roughly proportional to the batch size.
"""
