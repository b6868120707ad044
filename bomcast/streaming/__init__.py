"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a target directory and returns a ``DataStreamWriter``, so
the caller chooses the trigger. Each also has a ``stream_*`` variant that replays a stored table
through the job into a scratch directory and returns the result.
"""
