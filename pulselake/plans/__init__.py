"""Query plan helpers that keep partitions balanced under heavy key skew."""
