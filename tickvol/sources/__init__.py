"""Declared-schema scans and sinks."""
