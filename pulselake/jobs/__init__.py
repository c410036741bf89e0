"""Batch jobs that read and write a warehouse.

Each job persists its results before marking the work complete, and all writes are idempotent.
To recover from an interruption, rerun the job with the same arguments.
"""
