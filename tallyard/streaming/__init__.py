"""Structured Streaming jobs that update tables as events arrive.

Events can arrive weeks late and must still be included, so no job uses a watermark. Results are
independent of input order, micro-batch boundaries and restarts.

Each ``start_*`` function returns the running query. With a trigger interval in ``every``, such as
``"1 minute"``, the query runs indefinitely. Otherwise it processes the available data and stops,
and can later resume from its checkpoint.
"""
