"""Structured Streaming jobs that update tables incrementally as rows, files and releases arrive.

Each job stores its checkpoints and tables in its output folder, and resumes from there on restart.
Spark replays an unfinished batch after an interruption, and every write here is idempotent, so no
input is lost or counted twice.
"""
