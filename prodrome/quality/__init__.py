"""Data-quality checks. Each returns its findings as a DataFrame instead of dropping invalid rows or raising."""
