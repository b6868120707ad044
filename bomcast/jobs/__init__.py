"""Batch jobs that write tables.

Each job has two entry points. One takes explicit inputs and targets. The other takes only a session
and the source location, runs the job against a scratch target and returns the result, allowing a
dry run on real data without modifying published tables.
"""
