"""Structured Streaming jobs that update tables incrementally as data arrives.

Filings can arrive months late and must not be dropped, so no job uses a watermark. Each job stores its
checkpoint and tables under one location, and resumes from the checkpoint when restarted with that location.
"""
