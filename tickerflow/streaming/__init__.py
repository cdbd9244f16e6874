"""Structured Streaming versions of the continuous jobs.

Each job reads a folder that receives files as a stream, keeps its progress in a
checkpoint folder, and writes idempotently: a micro-batch replayed after a
restart rewrites exactly what it wrote before, so stopping and restarting at any
point gives the same final tables. ``run_available`` processes everything
present and stops, which is how scheduled runs and tests drive these jobs.
"""
