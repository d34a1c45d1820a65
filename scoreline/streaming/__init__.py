"""Structured Streaming forms of the jobs.  Each ``start_*`` function returns a running
``StreamingQuery``; each query of ``(spark, data_dir)`` streams a whole table to
completion with ``availableNow`` and returns the final result."""
