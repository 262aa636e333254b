"""Column expressions: cell parsing, calendar buckets, category text and scores."""
