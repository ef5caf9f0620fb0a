"""Streaming jobs that update results incrementally.

Each job starts and returns a Structured Streaming query. With a trigger ``interval`` such as ``"1 minute"``,
the query runs until stopped; without one, it processes the available data and terminates. Checkpoints are stored
with the output, so restarting a job on the same path resumes it. No watermark is set, so late data is never
dropped.
"""
