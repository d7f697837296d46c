"""Structured Streaming jobs over landed files: incremental loads, continuous
dedup, running daily totals and late-file alerts. Every job keeps its progress
in a checkpoint, so a stop and restart neither loses nor repeats a file."""
