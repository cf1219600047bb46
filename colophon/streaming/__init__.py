"""Streaming jobs that incrementally process a landing directory.

Each job processes the files that have arrived since its last run and then stops. Its checkpoint
tracks processed files, so a restart neither loses nor duplicates data. There are no watermarks,
because catalogue records must be counted however late they arrive.
"""
