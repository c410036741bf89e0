"""Structured Streaming jobs that keep warehouse tables up to date.

Readings can be corrected or arrive months late, so only the append-only rollup uses a watermark;
the other jobs never drop late data. Batch writes are idempotent, and Spark replays any unfinished
batch from its checkpoint on restart, which gives exactly-once semantics.
"""
