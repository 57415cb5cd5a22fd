"""Incremental bucket features and predictions over arriving snapshot files."""
