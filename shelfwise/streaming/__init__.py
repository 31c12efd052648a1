"""Streaming jobs that incrementally maintain the same tables as the batch jobs.

Each function takes a streaming DataFrame and returns a ``DataStreamWriter``. The caller either
sets a trigger and starts it, or passes it to ``run_available_now``. Rows can arrive weeks late and
must never be dropped, so watermarks cannot be used to evict state. State that grows with the fact
data is therefore stored in the output tables, and each micro-batch reads only the partitions it
affects.
"""
