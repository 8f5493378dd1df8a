"""Data quality checks, profiling and comparisons for orders."""
