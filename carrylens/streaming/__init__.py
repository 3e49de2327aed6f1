"""The collector and the radar as Structured Streaming jobs.

Rows can arrive more than a day late or be replaced by a backfill, and none may be dropped, so no
job sets a watermark. The collector appends to the history. The watchers consume its commit log,
re-read the affected time spans from the history, and store only results.
"""
