"""Structured Streaming jobs.

Each ``start_`` function takes a streaming DataFrame and an output folder and returns the running query. The checkpoint
is stored in that folder, so a restarted query resumes without losing or duplicating rows. Late data is always
processed, so none of the jobs sets a watermark.
"""
