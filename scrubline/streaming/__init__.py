"""Incremental jobs over landed files with Structured Streaming.

Every job keeps its progress (and any de-duplication state) in a checkpoint
folder, so a stopped job restarts where it left off without losing or
repeating rows.
"""
