"""Column-level helpers shared by the operators: dates, buckets, ratios,
text, Student-t p-values and repeatable hash-based random draws."""
