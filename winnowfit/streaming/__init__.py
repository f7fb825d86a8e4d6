"""Structured Streaming jobs that incrementally update statistics, models and reports.

Each job stores its checkpoint and tables under one output directory and resumes from the checkpoint
when restarted with that directory. No job uses a watermark, because late data must not be dropped.
"""
