"""Models fitted on daily values. Results are independent of input partitioning."""
