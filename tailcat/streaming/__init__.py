"""Structured Streaming jobs: live catalog ingestion and revision-feed state.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted at any point without losing or double-counting input.
"""
