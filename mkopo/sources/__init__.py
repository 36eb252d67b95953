"""Readers and writers: declared-schema scans, sinks and dataset listings."""
