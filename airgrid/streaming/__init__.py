"""Structured Streaming jobs: lake ingestion, serving, dedup, upserts, windows.

Every job runs with ``trigger(availableNow=True)``: it processes what has
arrived and stops, and a rerun resumes from its checkpoint, so it can be
scheduled as a batch job while keeping streaming progress and state.
"""
