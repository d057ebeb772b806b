"""Structured Streaming jobs: the lake fed continuously instead of once a day.

Every job keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off; outputs go through exactly-once file sinks or
idempotent per-batch writes.
"""
