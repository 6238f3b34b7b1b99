"""Data quality checks across all input tables, intended to run before training."""
