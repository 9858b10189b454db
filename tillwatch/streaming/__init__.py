"""Structured Streaming jobs.

Each `stream_` function starts and returns a query. With `every=None`, the query processes the
available data and terminates; with a trigger interval such as `"10 seconds"`, it runs until stopped.
In both modes it resumes from its own checkpoint in the lake, and micro-batch retries are idempotent.

An arrival batch may span multiple micro-batches, so it is never treated as final: when more of
its rows arrive, the results already written for that batch are corrected.
"""
