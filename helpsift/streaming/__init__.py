"""Structured Streaming jobs that process new files in an input directory.

Each job checkpoints to its output directory and resumes from there on restart.
Results are independent of micro-batch boundaries, and late data is never dropped.
"""
