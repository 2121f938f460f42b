"""Structured Streaming jobs over landing folders of raw files.

Each job reads a landing folder with the table's declared schema, keeps its
progress in a checkpoint folder and writes through an idempotent sink, so a
restart from the checkpoint neither loses nor repeats output.
"""
