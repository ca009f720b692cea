"""Structured Streaming jobs.

Each function returns a ``DataStreamWriter``; set its checkpoint location and trigger, then start it.
Results do not depend on input order or micro-batch boundaries, and replaying a batch is idempotent.
"""
