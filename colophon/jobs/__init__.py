"""Batch jobs that read and write tables. Each job documents what happens when it is rerun."""
